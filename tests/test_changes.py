"""Change history, feed structure, pseudonyms and the one-site report book."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from forecourt.operators.feed_changes import document_change_history, json_structure
from forecourt.operators.pseudonyms import ACCOUNTS, pseudonymise
from forecourt.plans import jobs
from forecourt.schema import TRANS


def _doc(**parts):
    return json.dumps({"type": "sale", "trLines": {"trLine": [{"trlUPC": "1", "trlQty": 1.5}]}} | parts)


def test_history_compares_each_version_with_the_one_before(spark):
    # Made-up documents: "a" is stored and changes twice, "b" only comes by feed, "c" is never mentioned.
    def typed(rows, columns):
        return spark.createDataFrame(rows, columns).withColumn("trans", F.from_json("trans", TRANS))

    stored = typed([("a", "s1", _doc()), ("c", "s1", _doc())], "_id string, site_id string, trans string")
    messages = typed(
        [
            (3, "2026-01-03 00:00:00", "a", "s2", _doc(type="void", trLines={"trLine": []})),
            (2, "2026-01-02 00:00:00", "a", "s1", _doc(type="void", trLines={"trLine": [{"trlUPC": "1", "trlQty": 1.50}]})),
            (4, "2026-01-03 00:00:00", "a", "s2", None),
            (5, "2026-01-01 00:00:00", "b", "s1", _doc()),
            (6, "2026-01-02 00:00:00", "b", "s1", _doc()),
        ],
        "feed_key bigint, received_at string, _id string, site_id string, trans string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp"))
    rows = document_change_history(stored, messages).collect()
    got = {(r._id, r.feed_key, r.part): (r.old_json, r.new_json) for r in rows}
    assert len(rows) == len(got)
    assert set(got) == {("a", 2, "type"), ("a", 3, "site_id"), ("a", 3, "trLine"), ("a", 4, "type"), ("a", 4, "trLine")}
    assert got["a", 2, "type"] == ('"sale"', '"void"')
    assert got["a", 4, "type"] == ('"void"', None)
    old, new = got["a", 3, "trLine"]
    assert json.loads(old)[0]["trlQty"] == 1.5 and json.loads(old)[0]["trlDesc"] is None and new == "[]"


def test_structure_of_json():
    body = '{"a": {"b": [1, "x", {"c": null}], "a": true}, "e": []}'
    assert json_structure(body) == [
        ("a", "object"), ("a.a", "boolean"), ("a.b", "array"), ("a.b[]", "number"), ("a.b[]", "object"),
        ("a.b[]", "string"), ("a.b[].c", "null"), ("e", "array"),
    ]
    assert json_structure("[1]") == json_structure("{") == json_structure(None) == []


def test_feed_structure_counts_messages_once(spark, sf_small):
    bodies = {r.feed_key: r.body for r in jobs.txn_feed(spark, sf_small).collect()}
    want: dict = {}
    for body in bodies.values():
        for found in json_structure(body):
            want[found] = want.get(found, 0) + 1
    got = {(r.path, r.kind): r.messages for r in jobs.discover_feed_schema(spark, sf_small).collect()}
    assert got == want and want


def test_tokens_follow_accounts(spark, sf_small):
    txns = jobs.txn_docs(spark, sf_small)
    # Made-up secrets.
    copies = [pseudonymise(txns, s).select("_id", F.col(ACCOUNTS).alias("t")) for s in (b"one", b"one", b"two")]
    accounts = {r._id: r.a for r in txns.select("_id", F.col(ACCOUNTS).alias("a")).collect()}
    first, again, other = ({r._id: r.t for r in c.collect()} for c in copies)
    assert first == again and first.keys() == accounts.keys()
    pairs = {(a, t) for k in accounts if accounts[k] for a, t in zip(accounts[k], first[k], strict=True)}
    assert len({a for a, _ in pairs}) == len({t for _, t in pairs}) == len(pairs) > 1
    assert all((a is None) == (t is None) for a, t in pairs)
    tokens = {t for row in first.values() for t in row or [] if t}
    assert tokens.isdisjoint(t for row in other.values() for t in row or [])
    rest = txns.withColumn("trans", F.col("trans").dropFields("trPaylines"))
    copied = pseudonymise(txns, b"one").withColumn("trans", F.col("trans").dropFields("trPaylines"))
    assert rest.exceptAll(copied).count() == 0
