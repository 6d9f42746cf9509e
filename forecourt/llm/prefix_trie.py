"""The trie of conversation prefixes: which beginnings conversations share, and what sharing them saves.

A prefix goes by a chained 128-bit digest of its turns. Every node of the trie
belongs to its smallest member, so each conversation that owns nodes owns the
last part of its own path. Owners are dealt into shards of bounded size, whatever
prefixes they share. A shard gives each distinct digest on its paths a slot by a
minimal perfect hash, scatters what its nodes count for into flat arrays, and
adds it up towards the root, one depth after another. A node's total is
the sum over the shards whose paths lead through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import mix
from forecourt.llm.tables import rows_out, saved

#: Turns from which on a shard is full.
SHARD = 1 << 20
#: Ids that are written out together when the ids of a node's conversations are hashed, as a power of two.
ID_BITS = 10

_PATHS = pa.schema([("id", pa.int64()), ("hi", pa.list_(pa.int64())), ("lo", pa.list_(pa.int64())), ("bytes", pa.list_(pa.int64()))])
_SUMS = pa.schema([("hi", pa.int64()), ("lo", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64())])
_ENDS = pa.schema([("hi", pa.int64()), ("lo", pa.int64()), ("ends_sha256", pa.string())])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all prefixes of each conversation, from the empty one on, and the size of the last text of each."""
    for batch in batches:
        hi, lo, sizes = [], [], []
        for turns, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            digest = bytes(16)
            chain = [digest]
            for turn in turns:
                digest = blake2b(digest + turn, digest_size=16).digest()
                chain.append(digest)
            pairs = np.frombuffer(b"".join(chain), "<i8").reshape(-1, 2)
            hi.append(pairs[:, 0])
            lo.append(pairs[:, 1])
            sizes.append([0, *own])
        yield rows_out(_PATHS, id=batch.column(0), hi=hi, lo=lo, bytes=sizes)


class PerfectHash:
    """Gives each of ``n`` distinct pairs of 64-bit keys its own slot below ``n``.

    Each level has a bit for every place that just one of the keys still left falls
    on. A key's slot is the number of such places before its own.
    """

    def __init__(self, hi: np.ndarray, lo: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.hi, self.lo = np.zeros(len(hi), np.int64), np.zeros(len(hi), np.int64)
        used, left = 0, np.arange(len(hi))
        while len(left):
            place = self._places(hi[left], lo[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, used + np.cumsum(alone) - 1))
            used += int(alone.sum())
            left = left[~alone[place]]
        slots = self._slots(hi, lo)
        self.hi[slots], self.lo[slots] = hi, lo

    @staticmethod
    def _places(hi: np.ndarray, lo: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(mix(hi.view(np.uint64) + seed) + lo.view(np.uint64)) % np.uint64(size)).astype(np.int64)

    def _slots(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        out, left = np.full(len(hi), -1), np.arange(len(hi))
        for level, (alone, slots) in enumerate(self.levels):
            place = self._places(hi[left], lo[left], level, len(alone))
            found = alone[place]
            out[left[found]] = slots[place[found]]
            left = left[~found]
        return out

    def slots(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        """The slots of known keys. A key that isn't the one in its slot raises an error."""
        out = self._slots(hi, lo)
        if (out < 0).any() or (self.hi[out] != hi).any() or (self.lo[out] != lo).any():
            raise KeyError("not among the hashed keys")
        return out


def _distinct(hi: np.ndarray, lo: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    by = np.lexsort((lo, hi))
    hi, lo = hi[by], lo[by]
    first = np.r_[True, (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])]
    return hi[first], lo[first]


def _shard_sums(paths: list[tuple]) -> pa.RecordBatch:
    """Leaves and saved bytes below every node on these paths, as far as the paths' owners own what counts."""
    hi, lo = (np.concatenate([p[k] for p in paths]) for k in (0, 1))
    depth = np.concatenate([np.arange(len(p[0])) for p in paths])
    table = PerfectHash(*_distinct(hi, lo))
    slot = table.slots(hi, lo)
    depths, parent = np.zeros(len(table.hi), np.int64), np.zeros(len(table.hi), np.int64)
    depths[slot] = depth
    parent[slot[1:]] = slot[:-1]
    owned = np.concatenate([np.arange(len(p[0])) >= len(p[0]) - len(p[2]) for p in paths])
    leaves, kept = np.zeros(len(table.hi), np.int64), np.zeros(len(table.hi), np.int64)
    leaves[slot[owned]] = np.concatenate([p[2] for p in paths])
    kept[slot[owned]] = np.concatenate([p[3] for p in paths])
    by_depth = np.argsort(depths, kind="stable")
    bounds = np.searchsorted(depths[by_depth], np.arange(depths.max() + 2))
    for d in range(int(depths.max()), 0, -1):
        own = by_depth[bounds[d] : bounds[d + 1]]
        np.add.at(leaves, parent[own], leaves[own])
        np.add.at(kept, parent[own], kept[own])
    return rows_out(_SUMS, hi=table.hi, lo=table.lo, n_leaves=leaves, saved=kept)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for hi, lo, leaf, kept in zip(*columns, strict=True):
            held.append((np.array(hi), np.array(lo), leaf, kept))
            size += len(hi)
            if size >= SHARD:
                yield _shard_sums(held)
                held, size = [], 0
    if held:
        yield _shard_sums(held)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes each node's lists of ids, which come in order, without holding more than one list."""
    node, digest = None, sha256()
    for batch in batches:
        for *own, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != node:
                if node:
                    yield rows_out(_ENDS, hi=[node[0]], lo=[node[1]], ends_sha256=[digest.hexdigest()])
                node, digest = own, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node:
        yield rows_out(_ENDS, hi=[node[0]], lo=[node[1]], ends_sha256=[digest.hexdigest()])


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """All distinct prefixes of the conversations, with what hangs below each.

    ``turns_col`` is an array of structs with ``role`` and ``text``. A node of depth
    d is a distinct sequence of the first d turns; all conversations that start with
    it are its members. The root has depth 0. A null or empty array is a
    conversation without turns, a member of the root only; null roles and texts
    count as empty. Ids must be unique; rows without one are left out. Other
    columns are ignored. An empty table has no nodes.

    Returns one row per node: ``id_col``, the smallest member; ``depth``;
    ``parent_<id_col>``, the parent's smallest member (root: null); ``n_convs``, its
    members; ``n_children``; ``n_leaves``, childless nodes in its subtree, itself
    included; ``saved_tokens``, the bytes of text that needn't be processed
    again if its subtree's prefixes are kept: each node's last text once for
    every member but the first; and ``ends_sha256``, of the ids of the members that
    end there, in order and joined by commas.
    """
    # The digest of a turn starts with the length of its role, so that role and text can't be mistaken.
    turns = F.coalesce(F.col(turns_col), F.array().cast("array<struct<role:string,text:string>>"))
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    content = F.transform(turns, lambda t: F.unhex(F.sha2(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)), 256)))
    sizes = F.transform(turns, lambda t: F.octet_length(text(t)).cast("bigint"))
    rows = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), content.alias("content"), sizes.alias("sizes"))
    paths = saved(rows.mapInArrow(_paths, "id bigint, hi array<bigint>, lo array<bigint>, bytes array<bigint>"), "conversation-paths")

    each = paths.select("id", F.posexplode(F.arrays_zip("hi", "lo", "bytes", F.concat(F.array(F.lit(None)), "hi").alias("up_hi"), F.concat(F.array(F.lit(None)), "lo").alias("up_lo"))).alias("depth", "p"))
    each = each.where(F.col("p.hi").isNotNull()).select("id", "depth", "p.*")
    nodes = each.groupBy("hi", "lo").agg(
        F.min("id").alias("id"), F.count("*").alias("n_convs"), *(F.max(c).alias(c) for c in ("depth", "up_hi", "up_lo", "bytes"))
    )
    nodes = saved(nodes, "prefixes")
    children = nodes.where("depth > 0").groupBy(F.col("up_hi").alias("hi"), F.col("up_lo").alias("lo")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, ["hi", "lo"], "left").fillna(0, ["n_children"]), "prefixes")

    worth = F.struct("depth", (F.col("n_children") == 0).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    owned = nodes.groupBy("id").agg(F.sort_array(F.collect_list(worth)).alias("own"))
    shards = owned.join(paths, "id").select("hi", "lo", F.col("own.leaf").alias("leaf"), F.col("own.saved").alias("saved"))
    sums = shards.mapInArrow(_sums, "hi bigint, lo bigint, n_leaves bigint, saved bigint")
    sums = sums.groupBy("hi", "lo").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ends = paths.select(F.element_at("hi", -1).alias("hi"), F.element_at("lo", -1).alias("lo"), F.shiftright("id", ID_BITS).alias("part"), "id")
    ends = ends.groupBy("hi", "lo", "part").agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))
    ends = ends.repartition("hi", "lo").sortWithinPartitions("hi", "lo", "part").select("hi", "lo", "ids")
    ends = ends.mapInArrow(_hash_ends, "hi bigint, lo bigint, ends_sha256 string")

    parents = nodes.select(F.col("hi").alias("up_hi"), F.col("lo").alias("up_lo"), F.col("id").alias("parent"))
    out = nodes.join(sums, ["hi", "lo"]).join(ends, ["hi", "lo"], "left").join(parents, ["up_hi", "up_lo"], "left")
    return out.select(
        F.col("id").alias(id_col), F.col("depth").cast("bigint"), F.col("parent").alias(f"parent_{id_col}"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
