"""Language identification by rank-order profiles of byte n-grams.

A profile lists the most frequent n-grams, most frequent first. A text belongs
to the language whose profile is at the least out-of-place distance: the sum,
over the text's own profile, of how many places each n-gram stands from its
place in the language's profile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forecourt.llm.arrays import LOWER, Block, text_blocks
from forecourt.llm.tables import documents, rows_out

#: Length of the profiles, and of the longest n-gram in bytes.
PROFILE, LONGEST = 300, 3
UNDETERMINED = "und"

#: Letters as they are, with A to Z in lower case; every other ASCII character is a space.
_LETTERS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint8)

_COUNTS = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
_GUESS = pa.schema([("id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()), ("score", pa.float64())])


def _grams(data: np.ndarray) -> np.ndarray:
    """All n-grams of some text as sorted numbers; none has a space inside or consists of spaces."""
    x = np.concatenate([[32], _LETTERS[data], [32]]).astype(np.uint32)
    solid = x != 32
    out = [x[solid]]
    pair = x[:-1] << 8 | x[1:]
    out.append(pair[solid[:-1] | solid[1:]])
    if LONGEST > 2:
        out.append((pair[:-1] << 8 | x[2:])[solid[1:-1] & (solid[:-2] | solid[2:])])
    return np.sort(np.concatenate(out))


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][: len(grams)])
    return grams[at], np.diff(np.r_[at, len(grams)])


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    for batch in batches:
        langs = batch.column(0).to_pylist()
        parts: dict[str, list[np.ndarray]] = defaultdict(list)
        for block in text_blocks(batch.column(1)):
            for i, (a, b) in enumerate(zip(block.offsets, block.offsets[1:], strict=False)):
                parts[langs[block.first + i]].append(block.data[a:b])
            for lang, texts in parts.items():
                own, space = totals[lang], np.array([32], np.uint8)
                for gram, n in zip(*map(np.ndarray.tolist, _counted(_grams(np.concatenate([x for t in texts for x in (t, space)])))), strict=True):
                    own[gram] += n
            parts.clear()
    for lang, own in totals.items():
        yield rows_out(_COUNTS, lang=[lang] * len(own), gram=list(own), n=list(own.values()))


class Profiles:
    """The n-gram profiles of some languages."""

    def __init__(self, ranked: dict[str, list[int]]) -> None:
        """``ranked`` has each language's n-grams, most frequent first."""
        self.langs = sorted(ranked)
        self.grams = np.array(sorted({g for own in ranked.values() for g in own}), np.uint32)
        # The last column is for n-grams that no profile has.
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), PROFILE, np.int32)
        for row, lang in zip(self.ranks, self.langs, strict=True):
            row[np.searchsorted(self.grams, np.array(ranked[lang], np.uint32))] = np.arange(len(ranked[lang]))

    def guess(self, text: np.ndarray) -> tuple[int, float]:
        """The nearest language's number for a text's bytes, and by how much it is nearer than the next (0 to 1)."""
        grams, counts = _counted(_grams(text))
        if not len(grams) or not self.langs:
            return -1, 0.0
        order = np.argsort(-counts, kind="stable")[:PROFILE]
        own = grams[order]
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[:, at]
        away = np.where(ranks < PROFILE, np.abs(ranks - np.arange(len(own))), PROFILE).sum(1)
        best = int(np.argmin(away))
        if len(away) == 1:
            return best, 1.0 - float(away[best]) / (PROFILE * len(own))
        second = np.partition(away, 1)[1]
        return best, float(1 - away[best] / second) if second else 0.0

    def guess_all(self, block: Block) -> list[tuple[int, float]]:
        return [self.guess(block.data[a:b]) for a, b in zip(block.offsets, block.offsets[1:], strict=False)]


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Profiles:
    """Profiles of all languages that ``lang_col`` names, counted over all given texts; rows without a language are ignored."""
    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = labelled.mapInArrow(_count_by_language, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE).select("lang", "place", "gram")
    ranked: dict[str, list[int]] = defaultdict(list)
    for row in sorted(top.collect()):
        ranked[row.lang].append(row.gram)
    return Profiles(ranked)


def _guesses(profiles: Profiles):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [g for block in text_blocks(batch.column(2)) for g in profiles.guess_all(block)]
            langs = [profiles.langs[i] if i >= 0 else UNDETERMINED for i, _ in out]
            # Bytes beyond ASCII count as letters above, but a text may have none among them.
            ascii_letters = np.array([x is not None and any(c.isalpha() for c in x[:64]) for x in (t.as_py() for t in batch.column(2))])
            for i in np.flatnonzero(~ascii_letters):
                if not any(c.isalpha() for c in batch.column(2)[int(i)].as_py() or ""):
                    langs[i], out[i] = UNDETERMINED, (-1, 0.0)
            yield rows_out(_GUESS, id=batch.column(0), held_out=batch.column(1), lang_pred=langs, score=[s for _, s in out])

    return run


def identify_languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predicts the language of every text from profiles of the labelled rows that aren't held out.

    Returns one row per input row: ``id_col``, ``held_out``, ``lang_pred`` (one of
    the labels, or ``und`` for null texts, texts without a letter, and when
    there is no labelled row) and ``score``, from 0 for a tie of two languages to
    1. Languages at the same distance: the first by name. Only the text is used
    for a prediction.
    """
    profiles = learn_profiles(docs.where(~held_out), lang_col, text_col)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(_guesses(profiles), "id bigint, held_out boolean, lang_pred string, score double")
    return out.withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents; a fifth of them, by a hash of the id, is never learned from."""
    return identify_languages(documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
