"""Secret scans over every version of a corpus, with a ledger of what was scanned before.

Texts are addressed by the SHA-256 hash of their content (their "blob"). The
ledger notes which rules, in which version, have seen a blob and what they
found. A scan looks only at pairs of blob and rule version that are new, once
however many paths share the text, and joins all findings back to the paths.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forecourt.llm.spans import match_positions, matches
from forecourt.llm.tables import documents, saved
from forecourt.session import new_work_dir, path_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if their group ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}:{self.version}"


_KEY = "[A-Z ]*PRIVATE KEY(?: BLOCK)?"
#: Findings are listed in this order where they start at the same place.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    # A key's lines go on to its END line, whatever headers it has. Without one within 64 KB, they are the runs of 16 or more such characters that follow.
    Rule("private_key", rf"-----BEGIN {_KEY}-----(?:[\s\S]{{0,65536}}?-----END {_KEY}-----|(?:\s*+[A-Za-z0-9+/=]{{16,}}+){{0,2000}}+)", version=2),
    Rule("code_host_token", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,})"),
    Rule("chat_token", r"\bxox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,100}:[^\s:/@]{3,100}@"),
)
BASE = ("assign", "access", "hex")

_FOUND = "blob binary, rule string, version int, start bigint, end bigint"
_SCANNED = "blob binary, rules array<string>"


def blob_of(text: Column) -> Column:
    """The address of a text; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in ``texts`` (``blob``, ``text`` and ``done``, the keys of rules to leave out), one row each."""
    pending = [
        F.when(
            ~F.array_contains("done", r.key) & F.col("text").rlike(r.pattern),
            F.struct(F.lit(i).alias("rule_number"), matches(F.col("text"), F.lit(r.pattern), group=r.group).alias("found")),
        )
        for i, r in enumerate(rules)
    ]
    hits = texts.select("blob", F.explode(F.array_compact(F.array(*pending))).alias("hit")).select("blob", "hit.*")
    places = match_positions(hits, ["blob", "rule_number"])

    def pick(field: str) -> Column:
        return F.array(*[F.lit(getattr(r, field)) for r in rules])[F.col("rule_number")]

    found = places.where(F.col("value") >= pick("least"))
    return found.select("blob", pick("name").alias("rule"), pick("version").alias("version"), "start", "end")


def _findings(versions: DataFrame, ledger: str, rules: tuple[Rule, ...], text_col: str) -> DataFrame:
    """Scans new texts and notes the results; returns the ``findings`` of each known ``blob`` that has any."""
    spark, keys = versions.sparkSession, [r.key for r in rules]
    blobs = versions.select(blob_of(F.col(text_col)).alias("blob"))
    texts = versions.select(blob_of(F.col(text_col)).alias("blob"), F.coalesce(text_col, F.lit("")).alias("text"))
    new = blobs.distinct().withColumn("done", F.array().cast("array<string>"))
    if path_exists(spark, f"{ledger}/scanned"):
        seen = _read(spark, f"{ledger}/scanned", _SCANNED).select("blob", F.explode("rules").alias("key")).where(F.col("key").isin(keys))
        done = seen.groupBy("blob").agg(F.collect_set("key").alias("done"))
        new = new.drop("done").join(done, "blob", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
        new = saved(new.where(F.size("done") < len(keys)), "unseen-blobs")
        texts = texts.join(new, "blob")
    else:
        texts = texts.withColumn("done", F.array().cast("array<string>"))
    scan_texts(texts.distinct(), rules).write.mode("append").parquet(f"{ledger}/findings")
    scanned = F.array_except(F.array(*map(F.lit, keys)), "done")
    new.select("blob", scanned.alias("rules")).write.mode("append").parquet(f"{ledger}/scanned")

    place = reduce(lambda rest, i: F.when((F.col("rule") == rules[i].name) & (F.col("version") == rules[i].version), i).otherwise(rest), range(len(rules)), F.lit(None))
    known = _read(spark, f"{ledger}/findings", _FOUND).withColumn("place", place).where(F.col("place").isNotNull())
    lists = known.groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", "place", "end", "rule"))).alias("findings"))
    return saved(lists, "blob-findings")


def scan_versions(
    versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scans new texts, notes the results in the folder ``ledger``, and returns the findings of every version.

    ``versions`` has one row per path and version, named by ``id_col``. Null
    counts as the empty text. Returns one row per input row: ``id_col``, ``blob``
    and ``findings``, an array of ``start``, ``place`` (the rule's place in
    ``rules``), ``end`` (exclusive, in code points) and ``rule``, in that order.
    It is empty where nothing was found. Other columns are ignored.

    Findings are written before the note that their blobs were scanned: a scan
    that is cut off between the two is done again, and repeats don't count.
    """
    paths = versions.select(F.col(id_col).alias("id"), blob_of(F.col(text_col)).alias("blob"))
    lists = _findings(versions, ledger, rules, text_col)
    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint,rule:string>>")
    return paths.join(lists, "blob", "left").select(F.col("id").alias(id_col), "blob", F.coalesce("findings", none).alias("findings"))


def redact_secrets(docs: DataFrame, ledger: str, text_col: str = "text", mark: str = "[removed]") -> DataFrame:
    """Replaces every finding in the texts by ``mark``; overlapping findings are replaced together.

    All rows and columns stay. Rows need no id, as findings belong to texts.
    """
    each = _findings(docs, ledger, RULES, text_col).select("blob", F.explode("findings").alias("f")).select("blob", "f.start", "f.end")
    earlier = Window.partitionBy("blob").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    cuts = each.withColumn("after", F.coalesce(F.max("end").over(earlier), F.lit(0))).where(F.col("end") > F.col("after"))
    cuts = saved(cuts.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "end", "after"))).alias("spans")), "secret-spans")
    text = F.col("doc")[text_col]
    kept = F.transform(
        "spans",
        lambda c: F.when(c.start >= c.after, F.concat(F.substring(text, (c.after + 1).cast("int"), (c.start - c.after).cast("int")), F.lit(mark))).otherwise(""),
    )
    rest = F.substring(text, (F.element_at("spans", -1).end + 1).cast("int"), F.length(text))
    new = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(kept, ""), rest))
    rows = docs.select(blob_of(F.col(text_col)).alias("blob"), F.struct("*").alias("doc")).join(cuts, "blob", "left")
    return rows.select(F.col("doc").withField(text_col, new).alias("doc")).select("doc.*")


def listed(findings: Column) -> Column:
    """Findings as ``rule:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.rule, f.start.cast("string"), f.end.cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts and places by rule, from a ledger that starts empty."""
    found = scan_versions(documents(spark, data_dir), new_work_dir(spark, "secret-ledger"))

    def count(rule: str) -> Column:
        return F.size(F.filter("findings", lambda f: f.rule == rule)).cast("bigint").alias(f"n_{rule}")

    base = F.filter("findings", lambda f: f.rule.isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
