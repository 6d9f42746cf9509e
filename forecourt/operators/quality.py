"""Data-quality checks on stored transaction documents.

Re-sent copies, late inserts, broken rules, ticket number gaps and spelling
variants all distort the daily reports; these jobs find and count them so a
team can decide what the reports can trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import business_date, is_iso_date, padded_code, trans_json
from forecourt.functions.text import normal_description, trimmed_upper

# Header dates that carry a zone: local time with an offset, or UTC with Z.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2}|Z)$"
# Header dates written as local time with an offset (no Z).
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}$"
# Ticket numbers carry the register in the digits above this divisor.
REGISTER_DIVISOR = 10_000_000


def content_fingerprint(col: str = "trans") -> F.Column:
    """SHA-256 of the transaction as JSON with NULLs written out.

    Two documents have the same fingerprint exactly when their content is
    equal (NULL equal to NULL, array order significant), so equality can be
    tested without shuffling whole documents. A NULL transaction gives NULL.
    """
    return F.sha2(trans_json(col), 256)


def resent_transactions(txns: DataFrame) -> DataFrame:
    """Site and ticket numbers stored under more than one document id."""
    seq = F.col("trans.trHeader.trTickNum.trSeq")
    # Fingerprints are taken before grouping, which would else sort whole documents.
    fingerprint = F.coalesce(content_fingerprint(), F.lit(""))
    return (
        txns.where(seq.isNotNull())
        .select("_id", "site_id", seq.alias("TxnNum"), fingerprint.alias("_fp"))
        .groupBy("site_id", "TxnNum")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("_fp").alias("distinct_versions"),
            F.min("_id").alias("first_id"),
        )
        .where(F.col("copies") > 1)
    )


def dedup_txn_docs(txns: DataFrame) -> DataFrame:
    """One document per site and content: the copy with the smallest ``_id``.

    Documents are dealt out by site and fingerprint before they are grouped.
    Otherwise every task that reads them would also sort all of its documents.
    """
    return (
        txns.select("_id", "site_id", trans_json().alias("trans_json"))
        .withColumn("_fp", F.sha2("trans_json", 256))
        .repartition("site_id", "_fp")
        .groupBy("site_id", "_fp")
        .agg(F.min_by("trans_json", "_id").alias("trans_json"), F.min("_id").alias("_id"))
        .select("_id", "site_id", "trans_json")
    )


def late_documents(txns: DataFrame, max_lag_seconds: int = 86_400) -> DataFrame:
    """Documents inserted more than ``max_lag_seconds`` after their business instant.

    The insertion time is the epoch-seconds prefix of the document id; the
    business instant is the header date when it is ISO 8601 with a zone.
    """
    date = F.col("trans.trHeader.date")
    inserted = F.timestamp_seconds(F.conv(F.substring("_id", 1, 8), 16, 10).cast("bigint"))
    business = F.when(date.rlike(ISO_WITH_ZONE), F.try_to_timestamp(date))
    lag_micros = F.unix_micros(inserted) - F.unix_micros(business)
    return (
        txns.select(
            "_id",
            "site_id",
            business_date().alias("Date"),
            inserted.alias("inserted_at"),
            lag_micros.alias("_lag"),
        )
        .where(F.col("_lag") > max_lag_seconds * 1_000_000)
        .select(
            "_id",
            "site_id",
            "Date",
            "inserted_at",
            F.floor(F.col("_lag") / 1_000_000).cast("bigint").alias("lag_seconds"),
        )
    )


def txn_validation_summary(txns: DataFrame) -> DataFrame:
    """Per site, documents and how many break each data rule."""
    t = F.col("trans")
    date10 = business_date()

    def broken(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, 1))

    def empty(arr: F.Column) -> F.Column:
        return arr.isNull() | (F.size(arr) == 0)

    return txns.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("docs"),
        broken(t.getField("type").isNull()).alias("null_type"),
        broken(date10.isNull() | ~F.coalesce(is_iso_date(date10), F.lit(False))).alias(
            "bad_date"
        ),
        broken(F.col("trans.trHeader.trTickNum.trSeq").isNull()).alias("null_ticket"),
        broken(empty(F.col("trans.trLines.trLine"))).alias("no_lines"),
        broken(empty(F.col("trans.trPaylines.trPayline"))).alias("no_payments"),
        broken(F.col("trans.trValue.trTotWTax").isNull()).alias("null_total"),
    )


def ticket_sequence_gaps(txns: DataFrame, block: int = 100_000) -> DataFrame:
    """Runs of missing running numbers per site and register.

    A busy register can hold a large share of all tickets, so its numbers
    are not sorted in one task. They are split into fixed blocks of
    ``block`` consecutive numbers: gaps inside a block come from a window
    over that block alone, and gaps that cross block boundaries come from
    each block's smallest and largest number, a few rows per block.
    """
    seq = F.col("trans.trHeader.trTickNum.trSeq")
    numbers = (
        txns.where(seq.isNotNull())
        .select(
            "site_id",
            F.floor(seq / REGISTER_DIVISOR).cast("bigint").alias("register"),
            F.pmod(seq, F.lit(REGISTER_DIVISOR)).cast("bigint").alias("num"),
        )
        .distinct()
        .withColumn("_block", F.floor(F.col("num") / block).cast("bigint"))
    )
    within = Window.partitionBy("site_id", "register", "_block").orderBy("num")
    inner = numbers.withColumn("_prev", F.lag("num").over(within))
    bounds = numbers.groupBy("site_id", "register", "_block").agg(
        F.min("num").alias("_first"), F.max("num").alias("_last")
    )
    across = Window.partitionBy("site_id", "register").orderBy("_block")
    outer = bounds.select(
        "site_id",
        "register",
        F.col("_first").alias("num"),
        F.lag("_last").over(across).alias("_prev"),
    )
    steps = inner.select("site_id", "register", "num", "_prev").unionByName(outer)
    return steps.where(F.col("num") - F.col("_prev") > 1).select(
        "site_id",
        "register",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("num") - 1).alias("gap_end"),
    )


def cashier_name_variants(txns: DataFrame) -> DataFrame:
    """Cashier names per site that differ only in case or surrounding white space."""
    name = F.col("trans.trHeader.cashier.value")
    return (
        txns.where(name.isNotNull())
        .groupBy("site_id", trimmed_upper(name).alias("normal_name"))
        .agg(F.count_distinct(name).alias("spellings"), F.count(F.lit(1)).alias("documents"))
        .where(F.col("spellings") >= 2)
    )


def upc_description_variants(lines: DataFrame) -> DataFrame:
    """Per normalised product code: stored codes, descriptions and normal descriptions.

    ``lines`` are item lines with ``UPCNum`` and ``UPCDesc``. Lines are first
    counted per distinct (code, description) pair, so the Unicode
    normalisation runs once per pair rather than once per line.
    """
    pairs = (
        lines.where(F.col("UPCNum").isNotNull())
        .groupBy("UPCNum", "UPCDesc")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .withColumn("upc", padded_code(F.col("UPCNum")))
        .withColumn("_normal", normal_description(F.col("UPCDesc")))
    )
    return pairs.groupBy("upc").agg(
        F.count_distinct("UPCNum").alias("raw_codes"),
        F.count_distinct("UPCDesc").alias("raw_descs"),
        F.count_distinct("_normal").alias("normal_descs"),
        F.sum("_lines").alias("lines"),
    )


RESENT_TRANSACTIONS_SQL = """
SELECT site_id, trans.trHeader.trTickNum.trSeq AS TxnNum, count(*)::BIGINT AS copies,
       count(DISTINCT trans)::BIGINT AS distinct_versions, min(_id) AS first_id
FROM txn_docs WHERE trans.trHeader.trTickNum.trSeq IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

TXN_VALIDATION_SUMMARY_SQL = r"""
SELECT site_id, count(*)::BIGINT AS docs,
  count(*) FILTER (WHERE trans.type IS NULL)::BIGINT AS null_type,
  count(*) FILTER (WHERE trans.trHeader.date IS NULL
    OR NOT regexp_full_match(substr(trans.trHeader.date, 1, 10), '\d{4}-\d{2}-\d{2}')
    OR try_strptime(substr(trans.trHeader.date, 1, 10), '%Y-%m-%d') IS NULL)::BIGINT AS bad_date,
  count(*) FILTER (WHERE trans.trHeader.trTickNum.trSeq IS NULL)::BIGINT AS null_ticket,
  count(*) FILTER (WHERE coalesce(len(trans.trLines.trLine), 0) = 0)::BIGINT AS no_lines,
  count(*) FILTER (WHERE coalesce(len(trans.trPaylines.trPayline), 0) = 0)::BIGINT AS no_payments,
  count(*) FILTER (WHERE trans.trValue.trTotWTax IS NULL)::BIGINT AS null_total
FROM txn_docs GROUP BY 1
"""

TICKET_SEQUENCE_GAPS_SQL = """
SELECT site_id, register, prev + 1 AS gap_start, num - 1 AS gap_end FROM (
  SELECT site_id, register, num, lag(num) OVER (PARTITION BY site_id, register ORDER BY num) AS prev
  FROM (SELECT DISTINCT site_id, (trans.trHeader.trTickNum.trSeq // 10000000)::BIGINT AS register,
               (trans.trHeader.trTickNum.trSeq % 10000000)::BIGINT AS num
        FROM txn_docs WHERE trans.trHeader.trTickNum.trSeq IS NOT NULL))
WHERE num - prev > 1
"""

CASHIER_NAME_VARIANTS_SQL = r"""
SELECT site_id, upper(regexp_replace(c, '^\s+|\s+$', '', 'g')) AS normal_name,
       count(DISTINCT c)::BIGINT AS spellings, count(*)::BIGINT AS documents
FROM (SELECT site_id, trans.trHeader.cashier.value AS c FROM txn_docs)
WHERE c IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT c) >= 2
"""

LATE_DOCUMENTS_SQL = r"""
SELECT _id, site_id, Date, inserted_at, lag_seconds FROM (
  SELECT _id, site_id, substr(trans.trHeader.date, 1, 10) AS Date,
         make_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) * 1000000) AS inserted_at,
         epoch_us(make_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) * 1000000))
           - epoch_us(CAST(replace(trans.trHeader.date, 'Z', '+00:00') AS TIMESTAMPTZ)) AS lag_us,
         floor(lag_us / 1000000)::BIGINT AS lag_seconds
  FROM txn_docs
  WHERE regexp_full_match(trans.trHeader.date,
        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2}|Z)'))
WHERE lag_us > 86400000000
"""

UPC_DESCRIPTION_VARIANTS_SQL = r"""
SELECT lpad(l.trlUPC, 12, '0') AS upc, count(DISTINCT l.trlUPC)::BIGINT AS raw_codes,
       count(DISTINCT l.trlDesc)::BIGINT AS raw_descs,
       count(DISTINCT upper(trim(regexp_replace(nfc_normalize(l.trlDesc), '\s+', ' ', 'g'))))::BIGINT
         AS normal_descs,
       count(*)::BIGINT AS lines
FROM (SELECT unnest(trans.trLines.trLine) AS l FROM txn_docs)
WHERE l.trlUPC IS NOT NULL GROUP BY 1
"""
