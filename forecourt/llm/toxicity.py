"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's vector is the sum of two hashed embeddings, one for the whole word and
one for its beginning, which inflected and unseen forms share. Filters of several
widths slide over the words; each keeps its largest responses in the text, and a
logistic layer combines them.

The network learns from all labelled texts. These are dealt out in shares. In
each epoch every share trains the network on its own texts, and the results are
averaged. Cross-validation over the same texts sets a threshold for each
language, as guessed from the text, and scores are shifted so that every
language's threshold is at the same score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import LOWER, Block, text_blocks, words
from forecourt.llm.language_id import Profiles, learn_profiles
from forecourt.llm.tables import documents, rows_out

#: About how many labelled texts a share has.
SHARE_DOCUMENTS = 8000
#: The score from which on a text counts as toxic.
THRESHOLD = 0.3
BUCKETS, DIMENSIONS, FILTERS, WIDTHS, BEGINNING = 1 << 16, 8, 8, (1, 2, 3), 4
#: How many different responses of a filter count in a text, the largest first. One may be chance; several seldom are.
LARGEST = 4
#: The fewest toxic texts from which a language gets a threshold of its own.
LANGUAGE_EXAMPLES = 10
EPOCHS, BATCH, RATE, FOLDS = 2, 32, 0.05, 3
#: How many hashes of labelled ids are told apart before texts are moved to their labels.
KEY_BITS = 1 << 23
#: Thresholds are looked for between groups of texts whose logits lie in the same part of 1.
LOGIT_PARTS = 1 << 10

_NOT_A_LETTER = ~((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128))
_PREPARED = pa.schema(
    [("place", pa.int64()), ("id", pa.int64()), ("toxic", pa.int32()), ("lang", pa.int64()), ("whole", pa.binary()), ("start", pa.binary())]
)
_SCORES = pa.schema([("id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()), ("predicted", pa.int32())])


class Text(NamedTuple):
    """Buckets of the words of some texts and of the words' beginnings; ``bounds`` tell where each text's words begin."""

    whole: np.ndarray
    start: np.ndarray
    bounds: np.ndarray


def word_buckets(block: Block) -> Text:
    found = words(block, _NOT_A_LETTER)
    # A word's beginning is hashed as a word of its own, from its first bytes.
    first = np.zeros(len(found.starts), np.uint64)
    for k in range(BEGINNING):
        at = np.minimum(found.starts + k, found.ends - 1)
        first = first << np.uint64(8) | np.where(found.starts + k < found.ends, LOWER[block.data[at]], 0).astype(np.uint64)
    start = (first * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    return Text((found.hashes % np.uint64(BUCKETS)).astype(np.int32), (start % np.uint64(BUCKETS)).astype(np.int32), found.bounds)


class Pooled(NamedTuple):
    """Word vectors, and by text, width, rank and filter the largest responses (0 at least) and the words where they begin."""

    vectors: np.ndarray
    largest: np.ndarray
    places: np.ndarray


def _subtract(table: np.ndarray, at: np.ndarray, change: np.ndarray) -> None:
    """Subtracts every change from the entry of ``table`` that it is for; entries may repeat."""
    np.subtract.at(table.reshape(-1), at.reshape(-1), change.reshape(-1))


class Network:
    """Embeddings, one layer of filters of several widths with max pooling, and a logistic output.

    All parameters are views of ``table``, whose rows can be sent and averaged one by one.
    """

    def __init__(self, table: np.ndarray) -> None:
        self.table = table
        self.whole, self.start, rest = table[:BUCKETS], table[BUCKETS : 2 * BUCKETS], table[2 * BUCKETS :].reshape(-1)
        self.filters, self.bias = {}, {}
        for w in WIDTHS:
            self.filters[w], rest = rest[: w * DIMENSIONS * FILTERS].reshape(w, DIMENSIONS, FILTERS), rest[w * DIMENSIONS * FILTERS :]
            self.bias[w], rest = rest[:FILTERS], rest[FILTERS:]
        self.out, self.shift = rest[: len(WIDTHS) * LARGEST * FILTERS], rest[len(WIDTHS) * LARGEST * FILTERS :][:1]

    @classmethod
    def new(cls, seed: int = 0) -> Network:
        random = np.random.default_rng(seed)
        others = sum(WIDTHS) * DIMENSIONS * FILTERS + len(WIDTHS) * (1 + LARGEST) * FILTERS + 1
        network = cls(np.zeros((2 * BUCKETS + -(-others // DIMENSIONS), DIMENSIONS), np.float32))
        for table in (network.whole, network.start):
            table[:] = random.normal(0, 0.05, table.shape)
        for table in (*network.filters.values(), network.out):
            table[:] = random.normal(0, 0.3, table.shape)
        return network

    def start_from_counts(self, with_bucket: np.ndarray, texts: np.ndarray) -> None:
        """Sets the first dimension to how much likelier a bucket is in toxic texts.

        ``with_bucket`` has the clean and the toxic texts that have each bucket, ``texts`` those there are.
        """
        good, bad = with_bucket.T
        odds = np.log((bad + 0.1) / (texts[1] + 0.2)) - np.log((good + 0.1) / (texts[0] + 0.2))
        # Buckets that few texts have say little.
        self.table[: 2 * BUCKETS, 0] = np.where(bad + good > 0, odds * (bad + good) / (bad + good + 2), 0) / 2
        for w in WIDTHS:
            self.filters[w][0, 0, 0] = 1

    def pooled(self, text: Text, with_places: bool = True) -> Pooled:
        vectors = self.whole[text.whole] + self.start[text.start]
        sizes = np.diff(text.bounds)
        some = np.flatnonzero(sizes)
        shape = (len(sizes), len(WIDTHS), LARGEST, FILTERS)
        largest, places = np.zeros(shape, np.float32), np.zeros(shape if with_places else 0, np.int64)
        if not len(some):
            return Pooled(vectors, largest, places)
        sizes, begins = sizes[some], text.bounds[:-1][some]
        owner = np.repeat(np.arange(len(some)), sizes)
        for i, w in enumerate(WIDTHS):
            response = vectors @ self.filters[w][0] + self.bias[w]
            for k in range(1, min(w, len(vectors))):
                # Words after a text's end count as absent.
                response[:-k] += (vectors[k:] @ self.filters[w][k]) * (owner[k:] == owner[:-k])[:, None]
            # A filter's responses lie side by side from here on, which makes their maxima much faster.
            response = np.ascontiguousarray(response.T)
            for r in range(LARGEST):
                top = np.maximum.reduceat(response, begins, axis=1)
                largest[some, i, r] = np.maximum(top, 0).T
                if r + 1 == LARGEST and not with_places:
                    break
                here = np.flatnonzero(response == np.repeat(top, sizes, axis=1))
                response.reshape(-1)[here] = -np.inf
                if with_places:
                    f, at = np.divmod(here, len(vectors))
                    last = np.flatnonzero(np.r_[(owner[at[1:]] != owner[at[:-1]]) | (f[1:] != f[:-1]), True])
                    places[some[owner[at[last]]], i, r, f[last]] = at[last]
        return Pooled(vectors, largest, places)

    def logits(self, text: Text) -> np.ndarray:
        """Scores some texts at a time, as every word takes far more memory here than in ``text``."""
        rows, out = np.arange(len(text.bounds) - 1), [np.zeros(0, np.float32)]
        for own in (rows[i : i + BATCH] for i in range(0, len(rows), BATCH)):
            out.append(self.pooled(_part(text, own), with_places=False).largest.reshape(len(own), -1) @ self.out + self.shift)
        return np.concatenate(out)

    def step(self, text: Text, toxic: np.ndarray, weight: np.ndarray, rate: float) -> None:
        """One step of gradient descent; only the words with the largest responses take part."""
        vectors, largest, places = self.pooled(text)
        flat = largest.reshape(len(toxic), -1)
        error = ((1 / (1 + np.exp(-(flat @ self.out + self.shift))) - toxic) * weight / len(toxic)).astype(np.float32)
        back = np.float32(rate) * (error[:, None] * self.out * (flat > 0)).reshape(largest.shape)
        self.out -= rate * (error @ flat + 1e-4 * self.out)
        self.shift -= rate * error.sum()
        across = np.arange(DIMENSIONS)
        for i, w in enumerate(WIDTHS):
            self.bias[w] -= back[:, i].sum((0, 1))
            for k in range(w):
                doc, r, f = np.nonzero(back[:, i] * (places[:, i] + k < text.bounds[1:, None, None]))
                at, by = places[doc, i, r, f] + k, back[doc, i, r, f][:, None]
                change = by * self.filters[w][k].T[f]
                _subtract(self.filters[w][k], f[:, None] + across * FILTERS, by * vectors[at])
                _subtract(self.whole, text.whole[at].astype(np.int64)[:, None] * DIMENSIONS + across, change)
                _subtract(self.start, text.start[at].astype(np.int64)[:, None] * DIMENSIONS + across, change)


def _part(text: Text, rows: np.ndarray) -> Text:
    take = np.concatenate([np.arange(text.bounds[i], text.bounds[i + 1]) for i in rows]) if len(rows) else np.zeros(0, np.int64)
    return Text(text.whole[take], text.start[take], np.r_[0, np.cumsum(np.diff(text.bounds)[rows])])


class Groups(NamedTuple):
    """Groups of texts with similar logits: language, lowest and highest logit, and how many texts and toxic ones."""

    lang: np.ndarray
    low: np.ndarray
    high: np.ndarray
    texts: np.ndarray
    toxic: np.ndarray


class Share:
    """Labelled texts that one process learns from. Each belongs to a fold, which one of the networks never sees.

    Networks come in a list: one for each fold, trained on all others, and last one for all texts.
    """

    def __init__(self, text: Text, toxic: np.ndarray, lang: np.ndarray) -> None:
        self.text, self.toxic, self.lang = text, toxic, lang
        self.fold = np.arange(len(toxic)) % FOLDS

    def counts(self) -> np.ndarray:
        """Texts that have each bucket, by fold and label; the last row counts all texts."""
        owner, kind = np.repeat(np.arange(len(self.toxic)), np.diff(self.text.bounds)), self.fold * 2 + self.toxic
        out = np.zeros((2 * BUCKETS + 1, FOLDS * 2), np.int64)
        for first, buckets in ((0, self.text.whole), (BUCKETS, self.text.start)):
            pairs = np.unique(owner * BUCKETS + buckets)
            at = pairs % BUCKETS * (FOLDS * 2) + kind[pairs // BUCKETS]
            out[first : first + BUCKETS] = np.bincount(at, minlength=BUCKETS * FOLDS * 2).reshape(BUCKETS, -1)
        out[-1] = np.bincount(kind, minlength=FOLDS * 2)
        return out

    def trained(self, networks: Sequence[Network], weights: np.ndarray, epoch: int) -> list[Network]:
        """The networks after one more epoch; ``weights`` has each one's weights of a clean and a toxic text."""
        out = []
        for f, (before, weight) in enumerate(zip(networks, weights, strict=True)):
            network, own, random = Network(before.table.copy()), np.flatnonzero(self.fold != f), np.random.default_rng(0)
            for _ in range(epoch + 1):
                order = own[random.permutation(len(own))]
            for rows in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
                network.step(_part(self.text, rows), self.toxic[rows], weight[self.toxic[rows]], RATE / (1 + epoch))
            out.append(network)
        return out

    def groups(self, networks: Sequence[Network]) -> Groups:
        """Each text by itself, with the logit of the network that hasn't seen it, or of the only one."""
        logits = np.zeros(len(self.toxic))
        for f, network in enumerate(networks[:FOLDS]):
            own = np.flatnonzero(self.fold == f) if len(networks) > 1 else np.arange(len(logits))
            logits[own] = network.logits(_part(self.text, own))
        return Groups(self.lang, logits, logits, np.ones(len(logits), np.int64), self.toxic)


def best_threshold(groups: Groups) -> float:
    """The middle of the gap between groups where a cut gives the best F1."""
    order = np.argsort(-groups.low, kind="stable")
    low, high = groups.low[order], groups.high[order]
    f1 = 2 * np.cumsum(groups.toxic[order]) / (np.cumsum(groups.texts[order]) + groups.toxic.sum())
    at = int(np.argmax(f1))
    return float((low[at] + (high[at + 1] if at + 1 < len(order) else low[at] - 1)) / 2)


class ToxicityModel:
    """A trained network with a threshold for each language; ``network`` is None without texts of both classes."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, profiles: Profiles) -> None:
        self.profiles, self.network, self.cuts = profiles, None, np.zeros(1)
        text, lang = prepared(texts, profiles)
        self.learn(Share(text, toxic, lang))

    def learn(self, share: Share | Shares) -> None:
        counts = share.counts()
        # By network: texts of both labels, in all folds but its own.
        seen = [np.delete(counts.reshape(-1, FOLDS, 2), f, 1).sum(1) if f < FOLDS else counts.reshape(-1, FOLDS, 2).sum(1) for f in range(FOLDS + 1)]
        if not seen[-1][-1].all():
            return
        # Thresholds come from networks that haven't seen the texts they score; with few texts, from the last one.
        crossed = all(own[-1].all() for own in seen)
        networks, weights = [], []
        for own in seen:
            networks.append(Network.new())
            networks[-1].start_from_counts(own[:-1], own[-1])
            toxic = own[-1][1] / max(own[-1].sum(), 1)
            # Both labels weigh the same.
            weights.append([0.5 / max(1 - toxic, 1e-9), 0.5 / max(toxic, 1 / (own[-1].sum() + 1))])
        for epoch in range(EPOCHS):
            networks = share.trained(networks, np.array(weights), epoch)
        self.network = networks[-1]
        groups = share.groups(networks if crossed else networks[-1:])
        # One cut for each language and, last, one for texts without a language.
        self.cuts = np.full(len(self.profiles.langs) + 1, best_threshold(groups))
        for i in range(len(self.profiles.langs)):
            own = Groups(*(x[groups.lang == i] for x in groups))
            if LANGUAGE_EXAMPLES <= own.toxic.sum() < own.texts.sum():
                self.cuts[i] = best_threshold(own)

    def scores(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for block in text_blocks(column):
            if self.network is None:
                out.append(np.zeros(len(block.offsets) - 1))
                continue
            lang = np.array([i for i, _ in self.profiles.guess_all(block)])
            logits = self.network.logits(word_buckets(block)) - self.cuts[lang] + np.log(THRESHOLD / (1 - THRESHOLD))
            out.append(1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -50, 50))))
        return np.concatenate(out)


def prepared(texts: pa.Array, profiles: Profiles) -> tuple[Text, np.ndarray]:
    """Buckets and language numbers of some texts."""
    parts, langs = [Text(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(1, np.int64))], []
    for block in text_blocks(texts):
        parts.append(word_buckets(block))
        langs += [i for i, _ in profiles.guess_all(block)]
    sizes = np.concatenate([np.diff(p.bounds) for p in parts])
    return Text(np.concatenate([p.whole for p in parts]), np.concatenate([p.start for p in parts]), np.r_[0, np.cumsum(sizes)]), np.array(langs, np.int64)


def _prepare(profiles: Profiles):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, lang = prepared(batch.column(3), profiles)
            # A bucket's number fits into two bytes.
            whole, start = ([x.astype(np.uint16)[a:b].tobytes() for a, b in zip(text.bounds, text.bounds[1:], strict=False)] for x in text[:2])
            yield rows_out(_PREPARED, place=batch.column(0), id=batch.column(1), toxic=batch.column(2), lang=lang, whole=whole, start=start)

    return run


def _with_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts that have a label, with it. A place's label is a row of its own right before its texts."""
    place = toxic = None
    for batch in batches:
        places = np.r_[place or 0, batch.column(0).to_numpy()]
        labels = np.r_[toxic or 0, batch.column(2).fill_null(0).to_numpy()]
        is_label = np.r_[place is not None, batch.column(2).is_valid().to_numpy(zero_copy_only=False)]
        last = np.maximum.accumulate(np.where(is_label, np.arange(len(places)), 0))
        known = np.flatnonzero(~is_label & is_label[last] & (places == places[last]))
        columns = batch.take(pa.array(known - 1)).columns
        columns[2] = pa.array(labels[last[known]], pa.int32())
        yield pa.RecordBatch.from_arrays(columns, schema=_PREPARED)
        if is_label[last[-1]]:
            place, toxic = places[last[-1]], labels[last[-1]]


def _share(batches: Iterator[pa.RecordBatch]) -> Share | None:
    table = pa.Table.from_batches(batches, _PREPARED)
    if not table.num_rows:
        return None
    whole, start = table["whole"].to_pylist(), table["start"].to_pylist()
    text = Text(*(np.frombuffer(b"".join(x), np.uint16).astype(np.int32) for x in (whole, start)), np.r_[0, np.cumsum([len(x) // 2 for x in whole])])
    return Share(text, table["toxic"].to_numpy().astype(np.int64), table["lang"].to_numpy())


def _rows(numbers: dict[str, np.ndarray], table: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(numbers | {f"v{i}": np.ascontiguousarray(v) for i, v in enumerate(table.T)})


class Shares:
    """The same steps as in :class:`Share`, run on every partition of ``texts`` and combined."""

    def __init__(self, texts: DataFrame) -> None:
        self.texts = texts

    def counts(self) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if share := _share(batches):
                counts = share.counts()
                some = np.flatnonzero(counts.any(1))
                yield _rows({"row": some}, counts[some])

        names = [f"v{i}" for i in range(FOLDS * 2)]
        rows = self.texts.mapInArrow(run, ", ".join(f"{c} bigint" for c in ["row", *names]))
        found = rows.groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).toArrow()
        out = np.zeros((2 * BUCKETS + 1, FOLDS * 2), np.int64)
        out[found["row"].to_numpy()] = np.stack([found[c].to_numpy() for c in names], 1)
        return out

    def trained(self, networks: Sequence[Network], weights: np.ndarray, epoch: int) -> list[Network]:
        """Averages each row over the shares that changed it, so that words of few shares learn as fast as others."""
        tables = [n.table for n in networks]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if share := _share(batches):
                for i, (old, new) in enumerate(zip(tables, share.trained([Network(t) for t in tables], weights, epoch), strict=True)):
                    some = np.flatnonzero((new.table != old).any(1))
                    yield _rows({"network": np.full(len(some), i), "row": some}, new.table[some])

        names = [f"v{i}" for i in range(DIMENSIONS)]
        rows = self.texts.mapInArrow(run, "network bigint, row bigint, " + ", ".join(f"{c} float" for c in names))
        # Every share has a row once at most, so there is nothing to add up before the rows are dealt out.
        found = rows.repartition("network", "row").groupBy("network", "row").agg(*(F.avg(c).cast("float").alias(c) for c in names)).toArrow()
        out = np.stack(tables)
        out[found["network"].to_numpy(), found["row"].to_numpy()] = np.stack([found[c].to_numpy() for c in names], 1)
        return [Network(t) for t in out]

    def groups(self, networks: Sequence[Network]) -> Groups:
        tables = [n.table for n in networks]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if share := _share(batches):
                own = share.groups([Network(t) for t in tables])
                yield pa.RecordBatch.from_pydict({"lang": own.lang, "logit": own.low, "toxic": own.toxic})

        rows = self.texts.mapInArrow(run, "lang bigint, logit double, toxic bigint")
        found = rows.groupBy("lang", F.floor(F.col("logit") * LOGIT_PARTS)).agg(
            F.min("logit").alias("low"), F.max("logit").alias("high"), F.count("*").alias("texts"), F.sum("toxic").alias("toxic")
        )
        table = found.select(*Groups._fields).toArrow()
        return Groups(*(table[c].to_numpy() for c in Groups._fields))


def _scored(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(2))
            yield rows_out(_SCORES, id=batch.column(0), held_out=batch.column(1), score=scores, predicted=(scores >= THRESHOLD).astype(np.int32))

    return run


def _likely_in(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Drops most rows whose key ``others`` doesn't have, so that a join needn't move them.

    The hashes of the keys are marked in a table of bounded size, which is sent to all tasks.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    group, place = F.shiftright(bit, 5), (bit % 32).cast("int")
    marks = others.groupBy(group.alias("_group")).agg(F.bit_or(F.pow(F.lit(2), place).cast("bigint")).alias("_bits"))
    return rows.withColumn("_group", group).join(F.broadcast(marks), "_group").where(F.getbit("_bits", place) == 1).drop("_group", "_bits")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Scores every text from 0 to 1; from ``THRESHOLD`` on it counts as toxic.

    ``labels`` marks some ids with 0 or 1; nulls are ignored. The network learns
    from all labelled rows that aren't held out.

    Returns one row per input row: ``id_col``, ``held_out``, ``score`` and
    ``predicted`` (0 or 1). Null and wordless texts get the score of a text
    without any sign of toxicity. Without labels of both kinds all scores are 0.
    Only the text is used for a score.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~held_out).select(id_col, F.col(label_col).cast("int").alias("toxic")).dropDuplicates([id_col])
    seen = docs.where(~held_out)
    profiles = learn_profiles(seen, text_col=text_col)
    shares = max(1, -(-seen.select(id_col).join(known, id_col).count() // SHARE_DOCUMENTS))
    keys = F.xxhash64(id_col).alias("place"), F.col(id_col).cast("bigint").alias("id")
    layout = "place bigint, id bigint, toxic int, lang bigint, whole binary, start binary"
    texts = _likely_in(seen.select(id_col, F.col(text_col).alias("text")), known, id_col)
    texts = texts.select(*keys, F.lit(None).cast("int").alias("toxic"), "text").mapInArrow(_prepare(profiles), layout)
    # Labels are dealt out like the texts and meet them there, so that texts move only once.
    texts = texts.unionByName(known.select(*keys, "toxic"), allowMissingColumns=True)
    texts = texts.repartitionById(shares, F.pmod("place", F.lit(shares)).cast("int")).sortWithinPartitions("place", "id", F.desc("toxic"))
    texts = texts.mapInArrow(_with_labels, layout).persist(StorageLevel.DISK_ONLY)
    model = ToxicityModel(pa.array([], pa.string()), np.zeros(0, np.int64), profiles)
    try:
        model.learn(Shares(texts))
    finally:
        texts.unpersist()
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(_scored(model), "id bigint, held_out boolean, score double, predicted int")
    return out.withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a quarter of them, by a hash of the id, is never learned from."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(documents(spark, data_dir), labels, F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
