"""Validation and alignment of feed message bodies."""

from __future__ import annotations

import json
from decimal import Decimal
from forecourt.sources.feed_schema import infer_documents


# Made-up feed bodies for the tests.
def _doc(**trans):
    base = {"type": "sale", "trHeader": {"date": "2026-01-01T10:00:00-05:00",
                                          "trTickNum": {"trSeq": 12}, "duration": 30}}
    base.update(trans)
    return json.dumps({"_id": "abc", "site_id": "site7", "trans": base})


def inferred(spark, *bodies):
    feed = spark.createDataFrame(list(enumerate(bodies)), "feed_key bigint, body string")
    return {r.feed_key: r for r in infer_documents(feed).collect()}


def test_fields_are_found_under_other_spellings_and_kinds(spark):
    found = inferred(
        spark,
        _doc(trHeader={"trTickNum": {"trSeq": " 12 "}, "DURATION": 12.5}, trLines={"trLine": {"type": "plu"}}),
        _doc(trLines={"TRLINE": [{"TRLQTY": "1.250", "type": 5}, None, 7]}, new={"deep": [1]}),
        _doc(trLines={"trLine": [{"trlQty": 2, "trlLineTot": True}]}, trPayLines={"trPayline": []}, trPaylines=None),
        '{"_id": 5, "site_id": null, "trans": "text"}',
        '{"_ID": "own", "_id": ',
        _doc() + " and more",
        "[1, 2]",
        None,
    )
    first, second, third = (found[i].trans for i in range(3))
    assert (first.trHeader.trTickNum.trSeq, first.trHeader.duration, first.trLines.trLine) == (12, None, None)
    assert (found[0]._id, first.type, first.trPaylines) == ("abc", "sale", None)
    assert [x and (x.trlQty, x.type) for x in second.trLines.trLine] == [(Decimal("1.250"), None), None, None]
    assert (third.trLines.trLine[0].trlQty, third.trLines.trLine[0].trlLineTot, third.trPaylines.trPayline) == (2, None, [])
    assert all(tuple(found[i])[1:] == (None, None, None) for i in range(3, 8))


def test_no_spelling_is_lost(spark):
    bodies = [_doc(trPayLines={"trPayline": []}), _doc(trPaylines={"TRPAYLINE": []}), _doc(TRPAYLINES={"trPayLine": []})]
    assert [r.trans.trPaylines.trPayline for r in inferred(spark, *bodies * 20).values()] == [[]] * 60


def test_no_feed_documents(spark):
    assert inferred(spark, "{}")[0].trans is None
    assert inferred(spark, "no json")[0].trans is None


def test_discovered_schema_agrees_with_strict_ingest_on_valid_messages(spark, sf_small):
    from forecourt.functions.columns import trans_json
    from forecourt.plans import jobs
    from forecourt.sources.feed import ingest_feed

    feed = jobs.txn_feed(spark, sf_small)
    valid, _ = ingest_feed(feed)
    strict = valid.select("feed_key", "_id", trans_json().alias("t"))
    aligned = infer_documents(feed).select("feed_key", "_id", trans_json().alias("t")).distinct()
    joined = strict.join(aligned, "feed_key")
    assert joined.count() == strict.count()
    assert joined.where(~strict["t"].eqNullSafe(aligned["t"])).count() == 0
