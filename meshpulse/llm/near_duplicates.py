"""Jaccard self-join of word shingle sets by signature trees.

Texts with equal shingle sets form one class. Minhash bands bring classes that
may be similar into one candidate group; a pair at the threshold is missed with
a probability of ``MISSED`` at most. Inside a group a signature tree finds the
links: its nodes hold the combined bitmaps and the size range of the sets below
them, and pairs of nodes are opened together only while the largest possible
overlap could still reach the threshold. Remaining pairs are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse.llm.components import components
from meshpulse.llm.frames import boxed, documents, give_back_memory, pin, unboxed

WORDS, SIMILARITY = 5, 0.8
MISSED = 1e-9
BAND_ROWS = 5
#: Shingles of the sets that one task compares with each other; larger groups are compared block by block.
BLOCK = 1_000_000
#: Bits of a set's bitmap, in 64-bit units, and children of a tree node.
UNITS, FANOUT = 64, 8
REMEMBERED_WORDS = 200_000
TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def band_count(similarity: float) -> int:
    return math.ceil(math.log(MISSED) / math.log1p(-(similarity**BAND_ROWS)))


@lru_cache(maxsize=4)
def _multipliers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Shingles(dict):
    """Shingle sets of texts as sorted 64-bit hashes; remembers the hashes of words."""

    def __init__(self, n: int) -> None:
        self.n = n

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_digest(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """Sets of ``n`` lower-cased words in a row; of all words where there are fewer; empty without words."""
        words = (text or "").encode().translate(TO_LOWER).split()
        hashes = np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint64)
        n = min(self.n, len(hashes))
        if not n:
            return np.empty(0, np.uint64)
        total = np.full(len(hashes) - n + 1, n, np.uint64)
        for i, factor in enumerate(_multipliers(self.n, 1)[:n]):
            total += hashes[i : i + len(total)] * factor
        return np.unique(_mixed(total))


def band_keys(shingles: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band, equal for two sets when BAND_ROWS minhashes agree."""
    factors = _multipliers(bands * BAND_ROWS, 2)[:, None]
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(shingles), 1024):
        np.minimum(lowest, (shingles[begin : begin + 1024] * factors).min(axis=1), out=lowest)
    rows = lowest.reshape(bands, BAND_ROWS) * _multipliers(BAND_ROWS, 3)
    return _mixed(rows.sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))


def sketch(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """``doc_id, text_id, n_shingles, set_id, bands`` for each row of ``docs``.

    ``set_id`` is a hash of the whole set. A row is known by its ``doc_id`` and ``text_id``, a hash of the text.
    """

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            give_back_memory()
            sets = [shingles.of(text) for text in batch.column(1).to_pylist()]
            ids = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            keys = np.concatenate([np.empty(0, np.uint64), *(band_keys(s, bands) for s in sets if len(s))]).view(np.int64)
            ends = np.cumsum([0] + [bands * bool(len(s)) for s in sets]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids), pa.ListArray.from_arrays(ends, keys)],
                names=["doc_id", "text_id", "n_shingles", "set_id", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id")).mapInArrow(
        sketched, "doc_id long, text_id long, n_shingles long, set_id long, bands array<long>"
    )


class SignatureTree:
    """Levels of nodes over sets in the given order, leaves first; each node combines FANOUT below it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets = sets
        sizes = np.array([len(s) for s in sets], np.int64)
        bitmaps = np.zeros((len(sets), UNITS), np.uint64)
        for row, s in zip(bitmaps, sets):
            bit = s >> np.uint64(64 - int(math.log2(UNITS * 64)))
            np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            below = self.levels[-1]
            starts = np.arange(0, len(below[0]), FANOUT)
            self.levels.append(tuple(f.reduceat(x, starts, axis=0) for f, x in zip(
                (np.bitwise_or, np.minimum, np.maximum, np.maximum), below)))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
        """Whether some set under ``a`` and some under ``b`` could overlap enough."""
        bitmaps, low, high, hidden = self.levels[level]
        sized = (high[a] >= similarity * low[b] - 1e-9) & (high[b] >= similarity * low[a] - 1e-9)
        a, b = a[sized], b[sized]
        common = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(hidden[a], hidden[b])  # a shared bit may stand for several shingles
        needed = similarity / (1 + similarity) * (low[a] + low[b])
        sized[sized] = most >= needed - 1e-9
        return sized

    def candidates(self, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of leaves that may reach ``similarity``, found by opening pairs of nodes together."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            if len(a) > 4096:
                stack += [(level, a[4096:], b[4096:]), (level, a[:4096], b[:4096])]
                continue
            open_ = self._possible(level, a, b, similarity)
            a, b = a[open_], b[open_]
            if level == 0:
                yield a[a < b], b[a < b]
            elif len(a):
                i, j = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
                a, b = (a[:, None] * FANOUT + i).ravel(), (b[:, None] * FANOUT + j).ravel()
                inside = (a <= b) & (b < len(self.levels[level - 1][0]))
                stack.append((level - 1, a[inside], b[inside]))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the first set it is connected with by links among ``sets``."""
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    tree = SignatureTree([sets[i] for i in order])
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    percent = round(100 * similarity)
    for a, b in tree.candidates(similarity):
        for i, j in zip(a.tolist(), b.tolist()):
            if (x := root(i)) != (y := root(j)) and similar(tree.sets[i], tree.sets[j], percent):
                parent[max(x, y)] = min(x, y)
    found = np.empty(len(sets), np.int64)
    for position, i in enumerate(order):
        found[i] = order[root(position)]
    return found


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """``set_id, group`` of classes that share a band with another one."""
    keyed = classes.select("set_id", F.explode("bands").alias("band"))
    shared = pin(keyed.groupBy(F.col("band").alias("shared")).agg(F.min("set_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    near = keyed.join(shared, F.col("band") == F.col("shared")).select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    return components(near.distinct()).select(F.col("node").alias("set_id"), F.col("component").alias("group"))


def _tasks(members: DataFrame) -> DataFrame:
    """``members`` with the ``task`` that compares them; those of a large group go to one task per pair of blocks."""
    sizes = pin(members.groupBy(F.col("group").alias("sized")).agg(F.sum("n_shingles").alias("n")))
    shared_tasks = (sizes.agg(F.sum("n")).first()[0] or 0) // BLOCK + 1
    blocks = F.ceil(F.col("n") / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64("group", F.least(own, other), F.greatest(own, other)))
    small = F.array(F.pmod(F.xxhash64("group"), F.lit(shared_tasks)))
    return members.join(sizes, F.col("group") == F.col("sized")).select(
        *members.columns, F.explode(F.when(blocks == 1, small).otherwise(pairs)).alias("task")
    )


def links(docs: DataFrame, classes: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links ``a, b`` between ``set_id``s that connect all similar classes."""
    members = pin(_candidate_groups(classes).join(classes.select("set_id", "n_shingles", "first"), "set_id"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    texts = rows.join(_tasks(members), F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_id") == F.col("first.text_id")))

    def compare(part: pa.Table) -> pa.Table:
        give_back_memory()
        shingles, found, begin = Shingles(words), [], 0
        part = part.sort_by([("group", "ascending"), ("set_id", "ascending")])
        groups, ids = part["group"].to_numpy(), part["set_id"].to_numpy()
        for end in [*(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]:
            own, at = np.unique(ids[begin:end], return_index=True)  # equal rows come as often as they occur
            if len(own) > 1:
                first = own[linked_sets([shingles.of(part["text"][begin + i].as_py()) for i in at.tolist()], similarity)]
                found.append(np.stack([own, first])[:, own != first])
            begin = end
        a, b = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
        return pa.table({"a": a, "b": b})

    return texts.select("task", "group", "set_id", "text").groupBy("task").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text_id, n_shingles, set_id, component_id, kept`` for each row of ``docs`` (columns ``doc_id, text``).

    Texts are sets of ``words`` lower-cased words in a row (all words, where a
    text has fewer). Rows are linked when their Jaccard similarity, in whole
    percent, is at least ``similarity``. ``component_id`` is the smallest
    ``doc_id`` that links lead to, the row's own included. ``kept`` marks one
    text of each group, under the smallest ``doc_id``; rows that repeat both are
    all marked. ``text_id`` is a hash of the text.

    A text that is NULL or has no words is linked with nothing. Rows with NULL
    ids take part and come last. Repeated ids may have different texts. An empty table
    gives an empty result.
    """
    sketches = pin(sketch(docs, words, band_count(similarity)))
    filled = sketches.where("n_shingles > 0")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")
    classes = pin(filled.groupBy("set_id").agg(F.min(row).alias("first"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")))
    found = components(links(docs, classes, words, similarity))
    named = classes.select("set_id", "first").join(found, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    labels = pin(named.join(smallest, "component").select(F.col("set_id").alias("labelled"), "smallest"))
    joined = filled.join(labels, F.col("set_id") == F.col("labelled"), "left")
    return joined.select("doc_id", "text_id", "n_shingles", "set_id", F.col("smallest.doc_id").alias("component_id"), (row == F.col("smallest")).alias("kept")).unionByName(
        sketches.where("n_shingles = 0").select("doc_id", "text_id", "n_shingles", "set_id", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row for each group of similar texts: the one with the smallest ``doc_id``.

    Rows without words all stay. Rows are told apart by id and text, so another text
    under a repeated id is not lost; a row with a NULL id stays only if no named one is like it.
    """
    labels = pin(near_duplicates(docs, words, similarity).where("n_shingles > 0").groupBy("doc_id", "text_id").agg(
        F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("NOT kept OR rows > 1"))
    rows = boxed(docs).withColumns({"doc": F.col("row.doc_id").cast("long"), "text_hash": F.xxhash64("row.text")})
    same = lambda listed: F.col("doc").eqNullSafe(listed["doc_id"]) & (F.col("text_hash") == listed["text_id"])
    kept = rows.join(labels, same(labels), "left_anti")
    repeated = labels.where("kept")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc", "text_hash"]))
    return unboxed(kept, docs.columns, {})


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its group of texts that share 85 % of their 4-word shingles."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    return near_duplicates(docs, words=4, similarity=0.85).select("doc_id", "n_shingles", "component_id")
