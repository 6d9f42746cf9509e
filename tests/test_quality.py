"""Data-quality jobs against brute-force answers."""

from __future__ import annotations

import pytest

from forecourt.operators import quality as V
from forecourt.plans import jobs
from oracle import assert_same_rows


@pytest.mark.parametrize("block", [1, 3, 1000, 100_000])
def test_gap_search_in_blocks_matches_whole_sort(spark, sf_small, block):
    txns = jobs.txn_docs(spark, sf_small)
    assert_same_rows(V.ticket_sequence_gaps(txns, block=block), V.TICKET_SEQUENCE_GAPS_SQL, sf_small)


def test_dedup_keeps_one_per_content_and_is_idempotent(spark, sf_small):
    from forecourt.schema import TRANS
    from pyspark.sql import functions as F

    txns = jobs.txn_docs(spark, sf_small)
    once = V.dedup_txn_docs(txns)
    again = V.dedup_txn_docs(
        once.select("_id", "site_id", F.from_json("trans_json", TRANS).alias("trans"))
    )
    assert sorted(once.collect()) == sorted(again.collect())
    groups = txns.groupBy("site_id", V.content_fingerprint().alias("fp")).count().count()
    assert once.count() == groups
