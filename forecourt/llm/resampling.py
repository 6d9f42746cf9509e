"""Selecting documents that resemble a target corpus by importance resampling.

Two generative models give each word and word pair, hashed into buckets, a
probability: one counted on the target, one on the raw corpus. A document's
importance weight is the ratio of its probabilities under the two. Adding Gumbel
noise to the log weights and taking the largest sums samples documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import AS_IS, Block, ngram_hashes, text_blocks, words
from forecourt.llm.tables import documents, rows_out, saved

#: Buckets of the hashed n-gram models.
BUCKETS = 10_000
#: The most labelled documents that stand for the target.
TARGET_DOCUMENTS = 20_000

_COUNTS = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])
_WEIGHTS = pa.schema([("id", pa.int64()), ("log_weight", pa.float64()), ("n_grams", pa.int64())])


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a block's words and word pairs, and the document of each."""
    found = words(block, letters=AS_IS)
    buckets, owners = [], []
    for width in (1, 2):
        hashes, bounds = ngram_hashes(found, width)
        buckets.append((hashes % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
    return np.concatenate(buckets), np.concatenate(owners)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            total += np.bincount(_grams(block)[0], minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield rows_out(_COUNTS, bucket=some, n=total[some])


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts."""
    counts = texts.select(text_col).mapInArrow(_count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS)
    total[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return total


def _weigh(ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, counts = [np.zeros(0)], [np.zeros(0, np.int64)]
            for block in text_blocks(batch.column(1)):
                buckets, owners = _grams(block)
                n = len(block.offsets) - 1
                sums.append(np.bincount(owners, ratio[buckets], n))
                counts.append(np.bincount(owners, minlength=n))
            yield rows_out(_WEIGHTS, id=batch.column(0), log_weight=np.concatenate(sums), n_grams=np.concatenate(counts))

    return run


def largest(rows: DataFrame, by: str, k: int, fine: int = 10_000) -> Column:
    """A condition that the ``k`` rows with the largest ``by`` meet.

    The cut is found by counting rows in ever narrower ranges, so that no more
    than ``fine`` values are ever looked at in one place. Equal values at the cut
    are all taken or all left, whichever comes nearer to ``k``.
    """
    low, high = rows.agg(F.min(by), F.max(by)).first()
    if low is None or k <= 0:
        return F.lit(False)
    above, steps = 0, 1024
    while True:
        width = (high - low) / steps
        inside = rows.where(F.col(by).between(low, high))
        if width <= abs(high) * 1e-15 or inside.count() <= fine:
            break
        step = F.least(F.floor((F.col(by) - low) / width), F.lit(steps - 1)).alias("step")
        counts = dict(inside.groupBy(step).count().collect())
        for at in sorted(counts, reverse=True):
            if above + counts[at] >= k:
                low, high = low + at * width, min(high, low + (at + 1) * width)
                break
            above += counts[at]
        else:
            return F.lit(True)
        above = rows.where(F.col(by) > high).count()
    values = np.sort(np.array([r[0] for r in inside.select(by).collect()]))[::-1] if width > abs(high) * 1e-15 else np.array([low])
    at = min(k - above, len(values))
    return F.col(by) >= float(values[at - 1]) if at > 0 else F.col(by) > high


def resample(
    raw: DataFrame, target: DataFrame, fraction: float, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Samples ``fraction`` of the raw documents, preferring those that resemble the target texts.

    Returns one row per sampled document: ``id_col``, ``log_weight``, ``n_grams``
    and ``sample_key`` (log weight plus Gumbel noise, the same in every run with
    the same ``seed``). Null and wordless texts have weight 1. An empty target
    gives all documents nearly the same weight. Other columns are ignored.
    """
    goal, base = bucket_counts(target, text_col), bucket_counts(raw, text_col)
    ratio = np.log((goal + 1) / (goal.sum() + BUCKETS)) - np.log((base + 1) / (base.sum() + BUCKETS))
    texts = raw.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    weights = texts.mapInArrow(_weigh(ratio), "id bigint, log_weight double, n_grams bigint")
    even = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = saved(weights.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(even))), "importance")
    chosen = keyed.where(largest(keyed, "sample_key", round(fraction * keyed.count())))
    return chosen.withColumnRenamed("id", id_col)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 85% of all documents that are sampled for their likeness to documents labelled as good."""
    docs = documents(spark, data_dir)
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select("doc_id")
    some = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    return resample(docs, docs.join(F.broadcast(some), "doc_id", "left_semi"), 0.85)
