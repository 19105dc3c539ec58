"""Near-duplicate embeddings by cross-polytope hashing.

A hash rotates a vector pseudo-randomly (random signs and a fast Hadamard
transform, three times) and takes the axis it then lies closest to. Several
hashes name a bucket; each vector also enters the next best buckets, and this is
repeated in several tables, so that a pair at the threshold is missed with a
probability of ``MISSED``. Vectors that meet in a bucket are compared exactly. A
pair that meets in several buckets counts in the first of them only.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse.llm.components import components
from meshpulse.llm.frames import keyed, pin

SIMILARITY = 0.98
MISSED = 1e-6
#: Hashes that name a bucket, axes tried for each, and buckets that a vector enters in each table.
HASHES, AXES, PROBES = 3, 4, 4
#: Vectors that one task compares with each other; larger buckets are compared block by block.
BLOCK = 2_000


def _rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; the same for a vector in every batch."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, x.shape[1]))
    for flip in signs:
        x, half = x * flip, 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
            half *= 2
    return x


def _table_buckets(x: np.ndarray, table: int) -> np.ndarray:
    """The PROBES buckets of each row of ``x`` in one table, best first."""
    axes, gaps = [], []
    for nth in range(HASHES):
        y = _rotated(x, table * HASHES + nth)
        size = np.abs(y)
        best = np.argsort(-size, axis=1, kind="stable")[:, :AXES]
        values = np.take_along_axis(size, best, axis=1)
        axes.append(2 * best + (np.take_along_axis(y, best, axis=1) < 0))
        gaps.append((values[:, :1] - values) ** 2)
    ranks = [c for c in itertools.product(range(axes[0].shape[1]), repeat=HASHES) if sum(c) < AXES]
    loss = np.stack([sum(gap[:, r] for gap, r in zip(gaps, c)) for c in ranks], axis=1)
    bucket = np.zeros((len(x), len(ranks)), np.int64)
    for nth, axis in enumerate(axes):
        bucket = bucket * (2 * x.shape[1]) + axis[:, [c[nth] for c in ranks]]
    return np.take_along_axis(bucket, np.argsort(loss, axis=1, kind="stable")[:, :PROBES], axis=1)


def _padded(x: np.ndarray) -> np.ndarray:
    width = 1 << max(1, x.shape[1] - 1).bit_length()
    return np.pad(x, ((0, 0), (0, width - x.shape[1])))


@lru_cache(maxsize=64)
def table_count(width: int, similarity: float) -> int:
    """Tables that miss a pair at ``similarity`` with a probability of MISSED, by the share of 2,000 random pairs that one table finds."""
    chance = np.random.default_rng(width)
    a, b = chance.normal(size=(2, 2_000, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= np.einsum("ij,ij->i", a, b)[:, None] * a
    b *= math.sqrt(1 - similarity**2) / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    met = _table_buckets(_padded(a), 0)[:, :, None] == _table_buckets(_padded(similarity * a + b), 0)[:, None, :]
    return math.ceil(math.log(MISSED) / math.log(1 - min(max(met.any(axis=(1, 2)).mean(), 0.01), 0.999)))


def buckets(x: np.ndarray, similarity: float) -> np.ndarray:
    """All buckets of each row of ``x``, as distinct numbers for each table and vector length."""
    width, padded = x.shape[1], _padded(x)
    found = [_table_buckets(padded, table) * 64 + table for table in range(table_count(width, similarity))]
    return np.concatenate(found, axis=1) * 8191 + width


def _vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions of vectors of equal length, and the vectors, for each length."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield at, column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)


def _members(classes: DataFrame, similarity: float) -> DataFrame:
    """``class_id, label, buckets`` for each class."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _vectors(batch.column(2)):
                found = buckets(x, similarity)
                ends = np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(ends, found.ravel())], names=["class_id", "label", "buckets"])

    label = classes.schema["label"].dataType.simpleString()
    return classes.select("class_id", "label", "embedding").mapInArrow(hashed, f"class_id long, label {label}, buckets array<long>")


def _first_meeting(found: np.ndarray, bucket: int) -> np.ndarray:
    """Whether each pair of rows of ``found`` has no bucket in common that is smaller than ``bucket``."""
    names, which = np.unique(found, return_inverse=True)
    which = which.reshape(found.shape)
    shared = (names < bucket) & (np.bincount(which.ravel(), minlength=len(names)) > 1)
    column = np.cumsum(shared) - 1
    inside = shared[which]
    present = np.zeros((len(found), int(shared.sum())), np.float32)
    present[np.nonzero(inside)[0], column[which[inside]]] = 1
    return present @ present.T == 0


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that it is connected with."""
    root = np.arange(len(linked))
    while True:
        lowest = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        lowest = lowest[lowest]
        if (lowest == root).all():
            return root
        root = lowest


def compare(x: np.ndarray, weights: np.ndarray, own: np.ndarray, blocks: tuple[int, int], bucket: int, similarity: float) -> tuple[np.ndarray, ...]:
    """Positions of linked rows of one bucket, the weight of their partners, and the position each is connected with.

    Only pairs between the two ``blocks`` (or inside it, if they are one) are compared.
    """
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= similarity
    np.fill_diagonal(linked, False)
    if blocks[0] != blocks[1]:
        linked &= own[:, None] != own
    at = np.flatnonzero(linked.any(axis=1))
    if not len(at):
        return at, at, at
    linked = linked[np.ix_(at, at)] & _first_meeting(buckets(x[at], similarity), bucket)
    return at, linked @ weights[at], at[_roots(linked)]


def class_links(classes: DataFrame, similarity: float) -> DataFrame:
    """``class_id, partners, root`` for linked classes: partial counts of linked vectors, and links that connect all of them.

    ``classes`` has one row per distinct vector: ``class_id, label, n, embedding``.
    """
    members = pin(_members(classes, similarity))
    entered = members.select("class_id", "label", F.explode("buckets").alias("bucket"))
    met = entered.groupBy("label", "bucket").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("class_id")).alias("who")).where("size > 1")
    # Buckets with the same members are compared once, in the first of them.
    met = pin(met.groupBy("label", "size", "who").agg(F.min("bucket").alias("bucket")))
    compared = met.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    blocks = F.ceil(F.col("size") / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("class_id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    dealt = entered.join(met, ["label", "bucket"]).select("class_id", "bucket", own.alias("own"), blocks.alias("blocks"), F.explode(pairs).alias("pair"))
    # Small buckets share tasks; each pair of blocks of a large one is a task.
    shared = F.pmod(F.xxhash64("bucket"), F.lit(compared // BLOCK + 1))
    task = F.when(F.col("blocks") == 1, shared).otherwise(F.xxhash64("bucket", "pair"))
    rows = dealt.withColumn("task", task).join(classes, "class_id").select("task", "label", "bucket", "pair.a", "pair.b", "own", "class_id", "n", "embedding")

    def compared_task(part: pa.Table) -> pa.Table:
        keys = ["label", "bucket", "a", "b"]
        part = part.sort_by([(key, "ascending") for key in [*keys, "class_id"]]).combine_chunks()
        changed = np.zeros(part.num_rows, bool)
        for key in keys:
            values = part[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        starts = [0, *np.flatnonzero(changed).tolist(), part.num_rows]
        ids, weights, own, bucket, a, b = (part[name].to_numpy() for name in ("class_id", "n", "own", "bucket", "a", "b"))
        vectors, found = part["embedding"].chunk(0) if part.num_rows else None, []
        for begin, end in zip(starts, starts[1:]):
            for at, x in _vectors(vectors.slice(begin, end - begin)):
                at = at + begin
                linked, partners, root = compare(x, weights[at], own[at], (a[begin], b[begin]), int(bucket[begin]), similarity)
                found.append((ids[at[linked]], partners, ids[at[root]]))
        columns = [np.concatenate(column).astype(np.int64) for column in zip(*found)]
        return pa.table(dict(zip(["class_id", "partners", "root"], columns)))

    return rows.groupBy("task").applyInArrow(compared_task, "class_id long, partners long, root long")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    Rows with the same label are linked when the cosine of their embeddings is at
    least ``similarity``. ``n_links`` counts the rows linked directly,
    ``component_id`` is the smallest ``vec_id`` that links lead to, the row's own
    included, and ``kept`` marks the rows that have it.

    A NULL label links with nothing; nor does a vector that is NULL, zero, or
    holds a NULL or non-finite entry. Repeated rows and ids are linked like any
    other. A row with a NULL ``vec_id`` takes part and is kept if all rows it is
    connected with have none. An empty table gives an empty result. Other columns are
    ignored.
    """
    rows = keyed(vectors.select(F.col("vec_id").cast("long"), "label", "embedding"), "row_key")
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda c: c != 0))
    # Equal vectors form one class, named by its first row.
    hashed = pin(usable.select("row_key", "vec_id", F.xxhash64("label", "embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding", "label").alias("h2")))
    equal = pin(hashed.groupBy("h1", "h2").agg(F.min("row_key").alias("class_id"), F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("n")))
    classes = rows.join(equal, F.col("row_key") == F.col("class_id")).select("class_id", "label", "n", "embedding")

    links = pin(class_links(classes, similarity))
    partners = links.groupBy("class_id").agg(F.sum("partners").alias("partners"))
    joined = components(links.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    named = equal.join(partners, "class_id", "left").join(joined, F.col("class_id") == F.col("node"), "left")
    named = pin(named.select("h1", "h2", "first_id", (F.coalesce("partners", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = hashed.join(named.join(smallest, "component"), ["h1", "h2"]).select("row_key", "n_links", "component_id")
    return rows.select("row_key", "vec_id").join(labelled, "row_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding its links to others of its label, and the one that stays for its group."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
