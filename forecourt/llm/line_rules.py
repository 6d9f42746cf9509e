"""Quality rules: repetition within a document, and lines that many documents of a host share.

Menus, notices and other page furniture recur on many pages of a host. Lines
that too many different texts of a host have are removed, and documents of which
little is left are rejected. Near copies of a text count as one text, as they share
lines for another reason; choosing one of them is left to deduplication. Only
DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.spans import let
from forecourt.llm.tables import WHITE_SPACE, documents, saved

#: A line is furniture if this share of a host's different texts have it, in percent, and at least so many texts.
SHARED_PERCENT, FEWEST_TEXTS = 5, 5
#: The least share of a document's characters that must be left, in percent.
LEAST_LEFT = 30
#: Texts that agree in one place of their sketches count as near copies. Each place combines the
#: first and the last of a text's different lines, in an order of its own.
_ORDERS = (0, 0x5DEECE66D5DEECE6, 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85)

_NUMBER = r"(?<![\p{L}\d])\d+(?:[.,:/-]\d+)*(?![\p{L}\d])"
_SPACES = r"[\x20\x09\x0A\x0B\x0C\x0D]+"


def _words(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, _SPACES, -1))


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and spacing, nor to numbers unless the line has more of them than words.

    Page numbers and dates in a notice don't matter, but a row of figures is content, and
    so are digits within words.
    """
    plain = F.btrim(line, F.lit(WHITE_SPACE))
    digits = F.length(F.translate(plain, "0123456789", "")) < F.length(plain)
    notice = digits & (F.regexp_count(plain, F.lit(_NUMBER)) <= F.regexp_count(plain, F.lit(r"\p{L}[\p{L}\d]*")))
    return F.xxhash64(F.lower(F.regexp_replace(plain, F.when(notice, rf"(?:\s|{_NUMBER})+").otherwise(r"\s+"), F.lit(" "))))


def _runs(words: Column) -> Column:
    """Hashes of all runs of five words, each made of two pairs and a word."""
    count = F.size(words)

    def joined(a: Column, b: Column, by: int) -> Column:
        return F.zip_with(a, F.slice(b, by + 1, count), lambda x, y: F.xxhash64(x, y))

    runs = let(joined(words, words, 1), lambda pairs: joined(joined(pairs, pairs, 2), words, 4))
    return F.when(count < 5, F.array().cast("array<bigint>")).otherwise(F.slice(runs, F.lit(1), count - 4))


def _covered(words: Column) -> Column:
    """Words that lie in a run of five words that occurs at least twice."""

    def again(s: Column) -> Column:
        return F.filter(s, lambda x, k: (F.get(s, k - 1).run == x.run) | (F.get(s, k + 1).run == x.run))

    def places(runs: Column) -> Column:
        by_run = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
        return let(by_run, lambda s: F.sort_array(F.transform(again(s), lambda x: x.i)))

    def total(at: Column) -> Column:
        own = F.transform(at, lambda i, k: F.least(F.lit(5), F.coalesce(F.get(at, k + 1) - i, F.lit(5))))
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda a, b: a + b)

    return let(_runs(words), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("bigint")).otherwise(let(places(r), total)))


def text_statistics(text: Column) -> Column:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text, and its ``lines`` with a word."""

    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
        return let(
            lines,
            lambda own: F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
                F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
                (F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines"),
                _covered(words).alias("n_repeat_words"),
                F.transform(own, lambda x: F.struct(line_hash(x).alias("hash"), F.length(x).alias("chars"))).alias("lines"),
            ),
        )

    return let(_words(F.btrim(text, F.lit(WHITE_SPACE))), of)


def text_groups(texts: DataFrame) -> DataFrame:
    """The group of near copies (``near``) of each different text (``host``, ``content``, ``lines``).

    Near copies agree in most lines, so they share at least one place of their sketches.
    Texts that share a place take over the smallest label there, one place after another.
    """

    def place(order: int) -> Column:
        return let(F.transform("lines", lambda x: x.hash.bitwiseXOR(F.lit(order))), lambda m: F.xxhash64(F.array_min(m), F.array_max(m)))

    own = texts.dropDuplicates(["host", "content"]).select("host", "content", F.col("content").alias("near"), *[place(x).alias(f"place{i}") for i, x in enumerate(_ORDERS)])
    for i in range(len(_ORDERS)):
        least = own.groupBy("host", f"place{i}").agg(F.min("near").alias("least"), F.count("*").alias("texts")).where("texts > 1").drop("texts")
        own = own.join(least, ["host", f"place{i}"], "left").withColumn("near", F.coalesce("least", "near")).drop("least", f"place{i}")
        own = saved(own, "near-copies")
    return own


def shared_lines(lines: DataFrame) -> DataFrame:
    """Hosts' lines (``host``, ``hash``) that ``SHARED_PERCENT`` of its different texts have, from one row per document (``host``, ``content``, ``lines``).

    A share means the same on small and large hosts. On the smallest, fewer than
    ``FEWEST_TEXTS`` texts prove nothing. Copies and near copies of a text count once,
    so a document isn't rejected for being popular.
    """
    groups = text_groups(lines.where(F.size("lines") > 0))
    texts = lines.select("host", "content", F.explode("lines.hash").alias("hash")).distinct()
    few = texts.groupBy("host", "hash").agg(F.count("*").alias("texts")).where(F.col("texts") >= FEWEST_TEXTS).select("host", "hash")
    texts = texts.join(few, ["host", "hash"]).join(groups, ["host", "content"]).select("host", "hash", "near").distinct()
    counts = texts.groupBy("host", "hash").agg(F.count("*").alias("texts")).where(F.col("texts") >= FEWEST_TEXTS)
    hosts = groups.select("host", "near").distinct().groupBy("host").agg(F.count("*").alias("all_texts"))
    return counts.join(hosts, "host").where(100 * F.col("texts") >= SHARED_PERCENT * F.col("all_texts")).select("host", "hash")


def _removed(docs: DataFrame) -> DataFrame:
    """Lines to be removed, one row each: ``id``, ``hash`` and ``chars``."""
    each = docs.select("id", "host", F.explode("lines").alias("line"))
    return each.select("id", "host", "line.*").join(shared_lines(docs), ["host", "hash"]).select("id", "hash", "chars")


def _judged(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> tuple[DataFrame, DataFrame]:
    text, known = F.coalesce(text_col, F.lit("")), docs.where(F.col(id_col).isNotNull())
    own = known.select(F.col(id_col).alias("id"), F.coalesce(host_col, F.lit("")).alias("host"), F.xxhash64(text).alias("content"), text_statistics(text).alias("s"))
    stats = saved(own.select("id", "host", "content", "s.*"), "text-statistics")
    removed = saved(_removed(stats.dropDuplicates(["id"])), "shared-lines")
    chars = F.aggregate("lines", F.lit(0).cast("bigint"), lambda a, x: a + x.chars)
    judged = stats.withColumn("chars", chars).drop("lines", "host", "content")
    judged = judged.join(removed.groupBy("id").agg(F.sum("chars").alias("removed_chars")), "id", "left").fillna(0, ["removed_chars"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed)
    left = 100 * (F.col("chars") - F.col("removed_chars")) >= LEAST_LEFT * F.col("chars")
    return judged.withColumn("kept", ~F.col("base_failed") & left), removed


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Statistics and verdict for every document.

    Words are runs of characters other than ASCII white space. Returns one row
    per input row: ``id_col``; ``n_words``; ``word_chars``, the characters in
    words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a
    word that equal an earlier one; ``n_repeat_words``, words in five-word runs
    that occur at least twice; ``base_failed``, for fewer than 10 words or more
    than a fifth of them repeated; ``removed_chars``, in lines that the host's
    other documents share; and ``kept``, false if ``base_failed`` or if less than
    ``LEAST_LEFT`` percent would be left.

    Null counts as the empty text, which fails; documents without a host share
    one. Rows that share an id must be repeats, and rows without one are left out.
    Other columns are ignored.
    """
    return _judged(docs, id_col, text_col, host_col)[0].drop("chars").withColumnRenamed("id", id_col)


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Drops rejected documents and those without an id, and removes shared lines from the others; all columns stay."""
    judged, removed = _judged(docs, id_col, text_col, host_col)
    lines = removed.groupBy("id").agg(F.collect_set("hash").alias("shared"))
    kept = judged.where("kept").select("id").distinct().join(lines, "id", "left")
    text = F.col("doc")[text_col]
    left = F.filter(F.split(text, "\n", -1), lambda x: ~F.array_contains("shared", line_hash(x)))
    text = F.when(F.col("shared").isNull(), text).otherwise(F.array_join(left, "\n"))
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("doc")).join(kept, "id")
    return rows.select(F.col("doc").withField(text_col, text).alias("doc")).select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on all documents, with their source as the host."""
    return judge_documents(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars"
    )
