"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two documents link when their sets of n-grams ("shingles") have a Jaccard
similarity of at least ``percent`` / 100. Candidates come from prefixes: of two
similar sets, few members of one can be missing from the other, so beginnings
of both sets in one common order must share something. The order puts rare
shingles first. A rare shingle in a prefix is indexed by itself. Frequent
shingles, such as those of a passage on thousands of pages, are dealt into
small groups and indexed two at a time; as a group can hold one shared shingle
without sharing a pair, the prefix is extended by one shingle for each group.

Documents found under one index entry are put in the order of their sets' sizes,
and parted where two neighbours differ too much in size to be similar. Each part
has its first document for a leader. The others are compared with it, and those
that do not connect to it with all others there. Pairs are never listed: a task
compares arrays and returns one link for each document that it connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import mix, shingle_sets
from forecourt.llm.components import connected_components
from forecourt.llm.tables import documents, key_runs, rows_out, saved

#: Documents with a shingle from which on it is looked up as frequent, and how many of the most
#: frequent ones are. Both only steer the order of shingles; any order finds all links.
FREQUENT, MOST_FREQUENT = 100, 1 << 18
#: Members of an index entry that one task compares at a time.
CHUNK = 1000
_FLUSH = 1 << 21

_PROFILE = pa.schema([("kind", pa.int8()), ("id", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("counts", pa.binary())])
_ENTRY = pa.schema([("entry", pa.int64()), ("n", pa.int32()), ("set_id", pa.int64())])
_PAIR = pa.schema([("leader", pa.int64()), ("set_id", pa.int64())])
_SET = pa.schema([("node", pa.int64()), ("set_id", pa.int64()), ("shingles", pa.binary())])
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("leader", pa.int64()), ("alone", pa.bool_())])
_DDL = {
    "profile": "kind byte, id bigint, key bigint, n bigint, counts binary",
    "entry": "entry bigint, n int, set_id bigint",
    "pair": "leader bigint, set_id bigint",
    "set": "node bigint, set_id bigint, shingles binary",
    "link": "a bigint, b bigint, leader bigint, alone boolean",
}


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def bin_counts(shingles: np.ndarray) -> np.ndarray:
    """How many members fall into each of some hash bins, of which there are nearly as many as members."""
    bins = 1 << max(0, len(shingles).bit_length() - 1)
    return np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins).astype(np.uint8)


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """False if two sets with these bin counts can't be similar: they share at most the smaller count of each bin."""
    total = int(a.sum(dtype=np.int64)) + int(b.sum(dtype=np.int64))
    if len(a) < len(b):
        a, b = b, a
    shared = int(np.minimum(a.reshape(-1, len(b)).sum(0, dtype=np.int64), b).sum())
    return 100 * shared >= percent * (total - shared)


def _possible(percent: int):
    """Keeps the members of an entry that may be similar to another one; each entry's rows come together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, ["leader"]):
            leader, ids = rows["leader"][0].as_py(), rows["set_id"].to_pylist()
            bins = [np.frombuffer(c.as_buffer(), np.uint8) for c in rows["counts"]]
            start = ids.index(leader)
            good = {i for i in range(len(ids)) if i != start and may_be_similar(bins[start], bins[i], percent)}
            good |= {start} if good else set()
            for i in range(len(ids)):
                if i not in good:
                    near = next((k for k in range(len(ids)) if k != i and may_be_similar(bins[i], bins[k], percent)), None)
                    good |= {i, near} if near is not None else set()
            if good:
                yield rows_out(_PAIR, leader=[leader] * len(good), set_id=[ids[i] for i in sorted(good)])

    return run


def _profile(width: int):
    """Each document's set id, size and bin counts (kind 0), and shingles that repeat within a task's documents with their counts (kind 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def repeated() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            found, counts = found[counts > 1], counts[counts > 1]
            return rows_out(_PROFILE, kind=np.ones(len(found), np.int8), id=np.zeros(len(found), np.int64), key=found.view(np.int64), n=counts, counts=[None] * len(found))

        size = 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            keys, counts, bins = [0] * len(ids), [0] * len(ids), [b""] * len(ids)
            for i, shingles in shingle_sets(batch.column(1), width):
                keys[i], counts[i], bins[i] = _set_id(shingles), len(shingles), bin_counts(shingles).tobytes()
                held.append(shingles)
                size += len(shingles)
                if size >= _FLUSH:
                    yield repeated()
                    held, size = [], 0
            yield rows_out(_PROFILE, kind=[0] * len(ids), id=ids, key=keys, n=counts, counts=bins)
        if held:
            yield repeated()

    return run


def needed_overlap(n: int, percent: int) -> int:
    """The fewest members that a set of size ``n`` shares with any similar set."""
    return -(-percent * n // 100)


def entries_of(shingles: np.ndarray, frequent: np.ndarray, order: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of a set. ``shingles`` and ``frequent`` are sorted; ``order`` ranks the frequent ones."""
    n = len(shingles)
    need = n - needed_overlap(n, percent) + 1
    place = np.searchsorted(frequent, shingles)
    common = np.zeros(n, bool)
    if len(frequent):
        place[place == len(frequent)] = 0
        common = frequent[place] == shingles
    single = shingles[~common]
    if len(single) >= need:
        return single[:need]
    need -= len(single)
    rest = shingles[common][np.argsort(order[place[common]], kind="stable")]
    out = [single]
    # Similar sets differ in size, so a set also takes the grouping of the largest one that it can match.
    for groups in {1 << max(0, size.bit_length() - 4) for size in (n, n * 100 // percent)}:
        group = mix(rest) % np.uint64(groups)
        _, firsts = np.unique(group, return_index=True)
        gain = np.ones(len(rest), np.int64)
        gain[firsts] = 0
        end = int(np.searchsorted(np.cumsum(gain), need)) + 1
        by = np.lexsort((rest[:end], group[:end]))
        token, group = rest[:end][by], group[:end][by]
        for step in range(1, len(token)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            out.append(mix(token[:-step][same] * np.uint64(0x9E3779B97F4A7C15) + mix(token[step:][same] + np.uint64(groups))))
    return np.concatenate(out)


def _entries(width: int, percent: int, frequent: np.ndarray, order: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            parts: list[tuple[np.ndarray, int, int]] = []
            for _, shingles in shingle_sets(batch.column(0), width):
                if len(shingles) and (key := _set_id(shingles)) not in seen:
                    seen.add(key)
                    parts.append((entries_of(shingles, frequent, order, percent), len(shingles), key))
            if parts:
                sizes = [len(p[0]) for p in parts]
                yield rows_out(
                    _ENTRY,
                    entry=np.concatenate([p[0] for p in parts]).view(np.int64),
                    n=np.repeat(np.array([p[1] for p in parts], np.int32), sizes),
                    set_id=np.repeat(np.array([p[2] for p in parts], np.int64), sizes),
                )

    return run


def _leaders(percent: int):
    """Pairs sets under an entry with the first of those near them in size; rows come sorted by entry and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_entry = last_size = last_leader = 0
        started = False
        for batch in batches:
            if not batch.num_rows:
                continue
            entry, size, member = (batch.column(i).to_numpy().astype(np.int64) for i in range(3))
            new = (entry != np.r_[last_entry, entry[:-1]]) | (percent * size > 100 * np.r_[last_size, size[:-1]])
            new[0] |= not started
            first = np.maximum.accumulate(np.where(new, np.arange(len(entry)), -1))
            leader = np.where(first >= 0, member[first], last_leader)
            last_entry, last_size, last_leader, started = entry[-1], size[-1], leader[-1], True
            pairs = np.unique(np.stack([leader, member], 1)[leader != member], axis=0)
            yield rows_out(_PAIR, leader=pairs[:, 0], set_id=pairs[:, 1])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for _, s in shingle_sets(batch.column(2), width)]
            yield rows_out(_SET, node=batch.column(0), set_id=batch.column(1), shingles=sets)

    return run


class _Compared:
    """Sets side by side, to count what one of them shares with each."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.r_[0, np.cumsum(self.sizes)[:-1]]
        self.known, self.tokens = np.unique(np.concatenate(sets), return_inverse=True)

    def similar(self, one: np.ndarray, percent: int) -> np.ndarray:
        place = np.searchsorted(self.known, one)
        place[place == len(self.known)] = 0
        marked = np.zeros(len(self.known), np.int64)
        marked[place[self.known[place] == one]] = 1
        shared = np.add.reduceat(marked[self.tokens], self.starts)
        return 100 * shared >= percent * (self.sizes + len(one) - shared)


def _chunk_links(percent: int):
    """Connects the sets of each chunk with each other.

    Every chunk of a split entry has its leader; where bin counts ruled the leader
    out, the first set takes its place. Yields a link for each set to the
    smallest one that it is connected with, and whether it is apart from the leader.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, ["leader", "chunk"]):
            nodes = rows["node"].to_numpy()
            if len(nodes) < 2:
                continue
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
            start = int(np.argmax(rows["set_id"].to_numpy() == rows["leader"][0].as_py()))
            compared = _Compared(sets)
            label = np.arange(len(nodes))
            label[compared.similar(sets[start], percent)] = start
            for i in np.flatnonzero(label != start):
                near = label[compared.similar(sets[i], percent)]
                label[np.isin(label, near)] = start if start in near else near.min()
            least = np.full(len(nodes), np.iinfo(np.int64).max)
            np.minimum.at(least, label, nodes)
            yield rows_out(_LINK, a=nodes, b=least[label], leader=np.full(len(nodes), rows["leader"][0].as_py()), alone=label != label[start])

    return run


def _block_links(percent: int):
    """Compares a block's ``asks`` rows with all its rows, and links each row with the smallest one that it is then connected with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_runs(batches, ["leader", "part", "chunk"]):
            nodes, asks = rows["node"].to_numpy(), rows["asks"].to_numpy(zero_copy_only=False)
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
            if asks.all() or not asks.any():
                continue
            compared = _Compared(sets)
            label = np.arange(len(nodes))
            for i in np.flatnonzero(asks):
                near = label[compared.similar(sets[i], percent)]
                label[np.isin(label, near)] = near.min()
            least = np.full(len(nodes), np.iinfo(np.int64).max)
            np.minimum.at(least, label, nodes)
            linked = nodes != least[label]
            a, b = nodes[linked], least[label][linked]
            yield rows_out(_LINK, a=a, b=b, leader=np.zeros(len(a), np.int64), alone=np.zeros(len(a), bool))

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Words are runs of characters other than ASCII white space, compared without
    the case of A to Z. A document's set holds its distinct runs of ``width``
    words, or its whole word sequence if that is shorter. Documents link when
    their sets' Jaccard similarity is at least ``percent`` / 100.

    Returns one row per input row: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to. Null and wordless
    texts have no shingles and link with nothing. Other columns are ignored.
    Sets are compared as 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    profile = saved(docs.mapInArrow(_profile(width), _DDL["profile"]), "shingle-profile")
    own = profile.where("kind = 0").select("id", F.col("key").alias("set_id"), "n")
    counts = profile.where("kind = 1").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
    table = counts.orderBy(F.desc("n"), "key").limit(MOST_FREQUENT).toArrow()
    frequent, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    by = np.argsort(frequent)
    order = np.empty(len(by), np.int64)
    order[np.lexsort((frequent[by], n[by]))] = np.arange(len(by))

    entries = docs.select("text").mapInArrow(_entries(width, percent, frequent[by], order), _DDL["entry"])
    led = entries.repartition("entry").sortWithinPartitions("entry", "n", "set_id").mapInArrow(_leaders(percent), _DDL["pair"])
    members = saved(led.distinct(), "shared-entries")

    # Most documents that share an entry by chance are told apart by their bin counts alone.
    parts = members.groupBy("leader").agg(F.ceil((F.count("*") + 1) / CHUNK).cast("int").alias("chunks"))
    small = parts.where("chunks = 1").select("leader")
    counts = profile.where("kind = 0").select(F.col("key").alias("set_id"), "counts").dropDuplicates(["set_id"])
    own_and_leader = members.join(small, "leader").union(small.select("leader", F.col("leader").alias("set_id")))
    checked = own_and_leader.join(counts, "set_id").repartition("leader").sortWithinPartitions("leader").mapInArrow(_possible(percent), _DDL["pair"])
    parts = parts.where("chunks > 1")
    chunk = F.pmod(F.hash("set_id"), "chunks").alias("chunk")
    split = members.join(parts, "leader").select("leader", "set_id", chunk)
    each = parts.select("leader", F.col("leader").alias("set_id"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    placed = saved(checked.withColumn("chunk", F.lit(0)).union(split).union(each), "compared-entries")

    first = own.where("n > 0").groupBy("set_id").agg(F.min("id").alias("node"))
    wanted = first.join(placed.select("set_id").distinct(), "set_id")
    texts = docs.join(wanted, F.col("id") == F.col("node")).select("node", "set_id", "text")
    sets = saved(texts.mapInArrow(_sets(width), _DDL["set"]), "compared-sets")
    compared = placed.join(sets, "set_id").repartition("leader", "chunk").sortWithinPartitions("leader", "chunk")
    links = saved(compared.mapInArrow(_chunk_links(percent), _DDL["link"]), "links")

    # Sets apart from the leader of an entry with several chunks still have to meet the other chunks.
    apart = links.where("alone").select("leader", F.col("a").alias("node")).join(parts, "leader").join(sets, "node")
    found = links.select("a", "b")
    if not apart.isEmpty():
        asked = apart.groupBy("leader").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("asked"))
        asking = apart.join(asked, "leader").select(
            "leader",
            F.pmod(F.hash("node"), "asked").alias("part"),
            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
            "node",
            "shingles",
            F.lit(True).alias("asks"),
        )
        others = split.join(asked, "leader").join(sets, "set_id").select(
            "leader",
            F.explode(F.sequence(F.lit(0), F.col("asked") - 1)).alias("part"),
            "chunk",
            "node",
            "shingles",
            F.lit(False).alias("asks"),
        )
        blocks = asking.union(others).repartition("leader", "part", "chunk").sortWithinPartitions("leader", "part", "chunk")
        found = found.union(blocks.mapInArrow(_block_links(percent), _DDL["link"]).select("a", "b"))

    joined = connected_components(found).withColumnRenamed("node", "first_id")
    classes = first.withColumnRenamed("node", "first_id").join(joined, "first_id", "left")
    # Written first, so that Spark can split the join where many documents have the same set.
    classes = saved(classes.select("set_id", F.coalesce("component", "first_id").alias("component")), "similar-sets")
    return own.join(classes, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, with all its columns."""
    kept = near_duplicates(docs, id_col, text_col).where(F.col("component_id") == F.col(id_col)).select(id_col)
    return docs.join(kept, id_col, "left_semi")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(documents(spark, data_dir))
