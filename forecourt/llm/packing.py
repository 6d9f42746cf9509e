"""Packing tokenised documents into training sequences of a fixed length, with as few sequences as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import AS_IS, text_blocks, words
from forecourt.llm.tables import documents, key_runs, rows_out, saved, shared_file
from forecourt.llm.token_memo import TokenMemo

#: Pieces that are packed together. The more there are, the fuller sequences get; at this many
#: only the last sequence of each group has much room left.
GROUP = 1 << 16

_PIECE = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
_PLACE = pa.schema([*_PIECE][:5] + [pa.field("sequence", pa.int64()), pa.field("offset", pa.int64())])
_PIECE_DDL = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
_PLACE_DDL = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence bigint, offset bigint"


@lru_cache(maxsize=2)
def _memo(path: str) -> TokenMemo:
    """Words' token ids for a vocabulary that never joins text across white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    return TokenMemo(encode)


def _short(ids: bytes) -> bytes:
    """The same ids in two bytes each, if they fit."""
    numbers = np.frombuffer(ids, "<u4")
    return numbers.astype("<u2").tobytes() if numbers.max() < 1 << 16 else ids


def _pieces(name: str, length: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, end, width = _memo(SparkFiles.get(name)), end_id.to_bytes(4, "little"), 4 * length
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1)):
                found = words(block, letters=AS_IS)
                ids, bounds = memo.tokens(block, found.starts, found.ends, found.hashes)
                data, ends, rows = ids.astype("<u4").tobytes(), (4 * bounds[found.bounds]).tolist(), []
                for doc, a, b in zip(docs[block.first :], ends, ends[1:], strict=False):
                    own = data[a:b] + end
                    for k, at in enumerate(range(0, len(own), width)):
                        piece = own[at : at + width]
                        rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece), _short(piece) if with_ids else None))
                yield rows_out(_PIECE, **dict(zip(_PIECE.names, zip(*rows, strict=True), strict=True)))

    return run


def token_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """Documents as pieces of at most ``length`` tokens, the last token of each document being ``end_id``."""
    name = shared_file(docs.sparkSession, vocabulary)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_pieces(name, length, end_id, with_ids), _PIECE_DDL)


class _Unpacked:
    """Items by length, with a bit for each length that is left."""

    def __init__(self, lengths: np.ndarray, room: int) -> None:
        self.items: list[list[int]] = [[] for _ in range(room + 1)]
        for i, n in enumerate(lengths.tolist()):
            self.items[n].append(i)
        self.left = sum(1 << n for n, x in enumerate(self.items) if x)
        self.counts = np.array([len(x) for x in self.items])

    def largest(self, room: int) -> int:
        """The largest length left that fits, or 0."""
        return max((self.left & ((2 << room) - 1)).bit_length() - 1, 0)

    def take(self, n: int) -> int:
        self.counts[n] -= 1
        item = self.items[n].pop()
        if not self.items[n]:
            self.left ^= 1 << n
        return item

    def put(self, n: int, item: int) -> None:
        self.counts[n] += 1
        self.items[n].append(item)
        self.left |= 1 << n

    def best_two(self, room: int) -> tuple[int, int]:
        """Two lengths left with the largest sum that fits, or zeros."""
        lengths = np.flatnonzero(self.counts[:room])
        if not len(lengths):
            return 0, 0
        at = np.searchsorted(lengths, room - lengths, "right") - 1
        # A length that is left only once can't be paired with itself.
        at -= (at == np.arange(len(lengths))) & (self.counts[lengths] < 2)
        sums = np.where(at >= 0, lengths + lengths[at], 0)
        i = int(np.argmax(sums))
        return (int(lengths[i]), int(lengths[at[i]])) if sums[i] else (0, 0)


def best_two_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Packs items of the given lengths (1 to ``room``) into bins; returns the items of each bin.

    A bin is filled greedily with the largest item that still fits. If a gap
    remains, its smallest item is exchanged for the two unpacked items that fill
    the gap and its place best, as long as they fill more.
    """
    left, bins = _Unpacked(lengths, room), []
    while left.left:
        own: list[tuple[int, int]] = []
        gap = room
        while gap and (n := left.largest(gap)):
            own.append((n, left.take(n)))
            gap -= n
        while gap and left.left:
            smallest, item = own[-1]
            a, b = left.best_two(gap + smallest)
            if a + b <= smallest:
                break
            own[-1:] = [(n, left.take(n)) for n in sorted((a, b), reverse=True)]
            left.put(smallest, item)
            gap += smallest - a - b
            own.sort(reverse=True)
        bins.append([i for _, i in own])
    return bins


def _place(room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, ["pack"]):
            lengths = rows["length"].to_numpy()
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            first = rows["pack"][0].as_py() << 32
            for k, own in enumerate(best_two_fit(lengths, room)):
                sequence[own] = first + k
                offset[own] = np.cumsum(lengths[own]) - lengths[own]
            yield rows_out(_PLACE, **{c: rows[c].combine_chunks() for c in _PIECE.names[:5]}, sequence=sequence, offset=offset)

    return run


def _placed(pieces: DataFrame, length: int) -> DataFrame:
    small = pieces.drop("ids")
    packs = -(-small.count() // GROUP) or 1
    dealt = small.withColumn("pack", F.pmod(F.xxhash64("id", "piece"), F.lit(packs)))
    return dealt.repartition("pack").sortWithinPartitions("pack", "id", "piece").mapInArrow(_place(length), _PLACE_DDL)


def pack_documents(
    docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where each document goes when all are packed into sequences of at most ``length`` tokens.

    A document is its text's tokens and ``end_id``; null counts as the empty
    text. Only documents longer than a sequence are cut, into pieces of
    ``length`` tokens and a shorter last one.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset`` (its place
    there, without gaps). Other columns are ignored.
    """
    pieces = saved(token_pieces(docs, vocabulary, length, end_id, id_col, text_col, False), "piece-lengths")
    return _placed(pieces, length).withColumnsRenamed({"id": id_col, "sequence": "sequence_id"})


def packed_sequences(
    docs: DataFrame, vocabulary: str, length: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The packed sequences themselves, where rows that share an id must be repeats: ``sequence_id``, ``doc_ids`` in order, and ``token_ids`` of at most ``length`` tokens."""
    pieces = saved(token_pieces(docs, vocabulary, length, end_id, id_col, text_col, True), "token-pieces")
    places = _placed(pieces, length).select("id", "piece", "length", "sequence", "offset")
    parts = places.join(pieces.select("id", "piece", "ids").dropDuplicates(["id", "piece"]), ["id", "piece"])
    rows = parts.repartition("sequence").sortWithinPartitions("sequence", "offset").select("sequence", "id", "length", "ids")
    return rows.mapInArrow(_joined, "sequence_id bigint, doc_ids array<bigint>, token_ids array<int>")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("sequence_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("token_ids", pa.list_(pa.int32()))])
    for rows in key_runs(batches, ["sequence"]):
        parts = zip(rows["ids"].to_pylist(), rows["length"].to_pylist(), strict=True)
        ids = np.concatenate([np.frombuffer(x, f"<u{len(x) // n}") for x, n in parts]).astype(np.int32)
        yield rows_out(schema, sequence_id=[rows["sequence"][0].as_py()], doc_ids=[rows["id"].to_pylist()], token_ids=[ids])


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens with the vocabulary in ``$TOKENIZER_DIR``."""
    return pack_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
