"""Byte-level BPE encoding and decoding as streaming transducers.

BPE applies merges to a whole piece of text, lowest rank first, so a merge far
to the right could in principle change the first token. How far is a property
of the merge list: whether a pair is merged can only be changed by a merge of
lower rank that takes away its right part, which in turn depends on one of
still lower rank, and so on. ``sufficient_lookahead`` follows these chains and
gives the number of bytes after which nothing can change a token any more. The
encoder emits tokens once that many bytes follow them, and so holds only a
window of a long piece. The decoder turns tokens into text as they come, and
holds only the bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.tables import documents, rows_out, shared_file

#: How byte-level BPE files split text into pieces.
PIECES = r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BEYOND = re.compile("[\U00010000-\U0010ffff]")
BLOCK = 1 << 16
#: Distinct short pieces whose tokens a task remembers.
REMEMBERED, SHORT = 600_000, 64


@lru_cache(maxsize=2)
def piece_pattern(limit: int) -> tuple[re.Pattern, re.Pattern]:
    """``PIECES`` for the faster ``re`` module, which lacks character properties, and places where text can be cut.

    They hold for text of characters below ``limit``; with U+10000 for it they are
    much faster. White space after something else always starts a piece.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, limit)]))
    sets = {p: "".join(f"\\U{ord(m[0][0]):08x}-\\U{ord(m[0][-1]):08x}" for m in regex.finditer(f"{p}+", every)) for p in (r"\p{L}", r"\p{N}", r"\s")}
    pattern = PIECES.replace(r"[^\s\p{L}\p{N}]", f"[^{''.join(sets.values())}]").replace(r"\S", f"[^{sets[chr(92) + 's']}]")
    for p, ranges in sets.items():
        pattern = pattern.replace(p, f"[{ranges}]")
    space = sets[r"\s"]
    return re.compile(pattern), re.compile(f"(?<=[^{space}])[{space}]")


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token boundary that suffice to know it is final, from merges in rank order."""
    made = {a + b: rank for rank, (a, b) in reversed(list(enumerate(merges)))}
    ranks: dict[bytes, list[int]] = defaultdict(list)
    most: dict[bytes, list[int]] = defaultdict(lambda: [0])
    reach = 0
    for rank, (left, right) in enumerate(merges):
        # What ends where ``right`` ends, and up to which rank another merge could take it away.
        far, part, limit = 0, right, rank
        while True:
            if part in ranks and (k := bisect_left(ranks[part], limit)):
                far = max(far, most[part][k])
            if part not in made:
                break
            limit = made[part]
            part = merges[limit][1]
        own = len(right) + far
        ranks[left].append(rank)
        most[left].append(max(own, most[left][-1]))
        reach = max(reach, own)
    return reach


class BytePairCoder:
    """Encodes and decodes with a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names = byte_names()

        def to_bytes(token: str) -> bytes:
            return bytes(names[c] for c in token)

        vocab = {to_bytes(t): i for t, i in spec["model"]["vocab"].items() if all(c in names for c in t)}
        pairs = [tuple(map(to_bytes, m if isinstance(m, list) else m.split(" "))) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {t: i for t, i in vocab.items() if i not in self.special.values()}
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.made = [vocab[a + b] for a, b in pairs]
        self.lookahead = sufficient_lookahead(pairs)
        self.window = 4 * max(self.lookahead, 256)
        self.single = [vocab[bytes([b])] for b in range(256)]
        self.bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes[i] = token
        self.splits = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[int]:
        """Token ids of a piece: the first adjacent pair of the lowest rank is merged until none is left."""
        parts = [self.single[b] for b in data]
        get, none = self.ranks.get, len(self.made)
        ranked = [get(a << 32 | b, none) for a, b in pairwise(parts)]
        ranked.append(none)
        while (least := min(ranked)) < none:
            i = ranked.index(least)
            parts[i : i + 2] = [new] = [self.made[least]]
            del ranked[i]
            if i:
                ranked[i - 1] = get(parts[i - 1] << 32 | new, none)
            if i + 1 < len(parts):
                ranked[i] = get(new << 32 | parts[i + 1], none)
        return parts

    def stream(self, data: bytes) -> Iterator[int]:
        """Token ids of a piece of any length, emitted once no later byte can change them."""
        start = 0
        while len(data) - start > self.window:
            stable = self.window - self.lookahead
            for token in self.merged(data[start : start + self.window]):
                stable -= len(self.bytes[token])
                if stable < 0:
                    break
                start += len(self.bytes[token])
                yield token
        yield from self.merged(data[start:])

    def _packed(self, piece: str) -> bytes:
        """Token ids of a piece as little-endian 32-bit integers."""
        packed = array("I", self.stream(piece.encode())).tobytes()
        if len(piece) <= SHORT and len(self.known) < REMEMBERED:
            self.known[piece] = packed
        return packed

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids as little-endian 32-bit integers, in runs."""
        known, packed = self.known.get, self._packed
        pieces, cuts = piece_pattern(0x110000 if _BEYOND.search(text) else 0x10000)
        for part in self.splits.split(text) if self.splits else [text]:
            if part in self.special:
                yield self.special[part].to_bytes(4, "little")
                continue
            start = 0
            while start < len(part):
                cut = cuts.search(part, start + BLOCK)
                end = cut.start() if cut else len(part)
                yield b"".join([known(p) or packed(p) for p in pieces.findall(part, start, end)])
                start = end

    def decode(self, runs: Iterator[bytes]) -> Iterator[str]:
        """Text of runs of token ids; bytes that are not UTF-8 become U+FFFD."""
        state, tokens = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes
        for run in runs:
            yield state.decode(b"".join([tokens[i] for i in np.frombuffer(run, "<u4").tolist()]))
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def coder(path: str) -> BytePairCoder:
    """One coder for each vocabulary in a Python worker."""
    return BytePairCoder(path)


_DIGESTS = pa.schema([("id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def _digests(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(SparkFiles.get(name))
        for batch in batches:
            counts, ids, texts = [], [], []
            for text in batch.column(1):
                ids_hash, text_hash, n = hashlib.sha256(), hashlib.sha256(), 0

                def runs(text: str = text.as_py() or "", to=ids_hash) -> Iterator[bytes]:
                    nonlocal n
                    for x in own.encode(text):
                        to.update(x)
                        n += len(x) // 4
                        yield x

                for part in own.decode(runs()):
                    text_hash.update(part.encode())
                counts.append(n)
                ids.append(ids_hash.hexdigest())
                texts.append(text_hash.hexdigest())
            yield rows_out(_DIGESTS, id=batch.column(0), n_tokens=counts, ids_sha256=ids, decoded_sha256=texts)

    return run


def _tokens(name: str):
    schema = pa.schema([("id", pa.int64()), ("token_ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(SparkFiles.get(name))
        for batch in batches:
            ids = [np.frombuffer(b"".join(own.encode(t.as_py() or "")), "<i4") for t in batch.column(1)]
            yield rows_out(schema, id=batch.column(0), token_ids=ids)

    return run


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col`` and ``token_ids``. ``vocabulary`` is a local file; null counts as empty."""
    name = shared_file(docs.sparkSession, vocabulary)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_tokens(name), "id bigint, token_ids array<int>").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text and decodes the tokens again, keeping neither.

    Returns one row per input row: ``id_col``, ``n_tokens``, ``ids_sha256`` (of
    the ids as little-endian 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8). Null counts as the empty text, which has no tokens.
    The strings of special tokens in a text become those tokens. Other columns
    are ignored.
    """
    name = shared_file(docs.sparkSession, vocabulary)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    out = texts.mapInArrow(_digests(name), "id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_col)


def round_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents with the vocabulary in ``$TOKENIZER_DIR``."""
    return round_trip(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
