"""Language-model scores from a log-frequency Bloom filter.

The filter holds words and word pairs with their counts rounded down to a scale
of steps (1, 2, 3, 4, 6, 8, 12, ...): an n-gram is stored once per step up to its
count. A scorer probes step after step until one is missing and so reads the
count back. The filter grows with the n-grams of the corpus. Workers get it by
broadcast in parts of bounded size: each part is one pass over the texts, which
notes what it holds of their n-grams, and the last pass adds up the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse.llm.frames import documents, pin, stored

#: Bits of the filter for each stored step of an n-gram, and how many of them are set, all in one 64-bit cell.
BITS_PER_STEP, PROBES = 16, 5
#: Memory for the part of the filter that a worker holds at a time.
PART_BYTES = 128 << 20
#: N-grams are dealt by the first bits of their hash to slices; a part holds whole slices.
SLICE_BITS = 12
#: Cells of a slice at least, so that a few frequent n-grams do not fill it.
LEAST_CELLS = 64
#: Memory of the slices that one task fills and sends to the driver.
FILLED_BYTES = 4 << 20
#: Counts that the filter can tell apart.
STEPS = np.array(sorted({1, *(2**k for k in range(1, 62)), *(3 * 2**k for k in range(61))}), np.int64)
#: The bits that an n-gram's step may set in its cell: one of these patterns.
MARKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(0).integers(0, 64, (1 << 16, PROBES), np.uint64), axis=1)
#: The weight of the single-word estimate, in observations, against the counts of word pairs.
SMOOTHING = 200.0
#: Exact counts of words that make up more than one in FREQUENT tokens are broadcast: fewer than FREQUENT words.
FREQUENT = 1 << 22
#: Texts whose tokens are hashed together.
TEXTS_TOGETHER = 500
#: Tokens counted together before their sums leave a worker.
COUNTED_TOGETHER = 1_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(30))


END = np.frombuffer(xxhash.xxh64_digest(b""), np.uint64)[0]


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the tokens of all texts in a row, and the number of tokens of each.

    A text's tokens are its lower-cased words, then one end (the hash of no word).
    Each distinct word of all texts is hashed once.
    """
    listed = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = listed.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    tokens = np.frombuffer(b"".join(map(xxhash.xxh64_digest, distinct)), np.uint64)[words.indices.to_numpy()]
    filled = tokens != END  # white space at either end of a text leaves an empty word there
    sizes = np.diff(np.concatenate([[0], np.cumsum(filled)])[listed.offsets.to_numpy()])
    return np.insert(tokens[filled], np.cumsum(sizes), END), sizes + 1


def pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text begins after an end."""
    before = np.concatenate([[END], tokens[:-1]])
    return _mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def count_grams(docs: DataFrame) -> DataFrame:
    """``pair, gram, n``: how often each word (``pair`` false) and word pair (true) occurs in ``docs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sums() -> Iterator[pa.RecordBatch]:
            for pair in (False, True):
                grams, n = np.unique(np.concatenate([both[pair] for both in held]), return_counts=True)
                flags = pa.array(np.full(len(grams), pair))
                yield pa.RecordBatch.from_arrays([flags, pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "gram", "n"])

        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_TOGETHER):
                tokens, _ = token_hashes(batch.column(0).slice(begin, TEXTS_TOGETHER))
                held.append((tokens, pairs(tokens)))
                size += len(tokens)
                if size >= COUNTED_TOGETHER:
                    yield from sums()
                    held, size = [], 0
        if held:
            yield from sums()

    partial = docs.select("text").mapInArrow(counted, "pair boolean, gram long, n long")
    return partial.groupBy("pair", "gram").agg(F.sum("n").alias("n"))


@dataclass
class Layout:
    """Where an n-gram's steps are kept: the cell in its slice, and the slices that make up a part."""

    slice_cells: int
    part_slices: int

    @classmethod
    def of(cls, steps: int, part_bytes: int) -> Layout:
        """Room for ``steps`` stored steps in parts of ``part_bytes`` or, if that is more, of one slice."""
        cells = max(LEAST_CELLS, math.ceil(steps * BITS_PER_STEP / 64 / (1 << SLICE_BITS)))
        return cls(cells, min(1 << SLICE_BITS, max(1, part_bytes // (8 * cells))))

    @property
    def parts(self) -> int:
        return math.ceil((1 << SLICE_BITS) / self.part_slices)

    def held(self, grams: np.ndarray, part: int) -> np.ndarray:
        """Whether each n-gram belongs to the part."""
        return (grams >> np.uint64(64 - SLICE_BITS)).astype(np.int64) // self.part_slices == part

    def begins(self, grams: np.ndarray) -> np.ndarray:
        """The first cell of each n-gram's slice, counted from the beginning of its part."""
        return (grams >> np.uint64(64 - SLICE_BITS)) % np.uint64(self.part_slices) * np.uint64(self.slice_cells)

    def places(self, grams: np.ndarray, begins: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """The cell that keeps the given step of each n-gram, and its bits there.

        Each step has a cell of its own, so that a frequent n-gram does not fill one up.
        """
        spread = _mixed(grams ^ (np.uint64(0xD6E8FEB86659FD93) * np.array([step + 1], np.uint64)))
        return begins + ((spread >> np.uint64(32)) * np.uint64(self.slice_cells) >> np.uint64(32)), MARKS[spread & np.uint64(len(MARKS) - 1)]


@dataclass
class CountFilter:
    """One part of the filter."""

    layout: Layout
    part: int
    cells: np.ndarray

    def steps(self, grams: np.ndarray) -> np.ndarray:
        """How many steps are stored of each n-gram: 0 if it is unseen or belongs to another part."""
        found = np.zeros(len(grams), np.uint8)
        asked = np.arange(len(grams)) if self.layout.parts == 1 else np.flatnonzero(self.layout.held(grams, self.part))
        grams = grams[asked]
        begins = self.layout.begins(grams)
        for step in range(len(STEPS)):
            if not len(asked):
                break
            cells, marks = self.layout.places(grams, begins, step)
            more = np.flatnonzero((self.cells[cells] & marks) == marks)
            asked, grams, begins = asked[more], grams[more], begins[more]
            found[asked] = step + 1
        return found


def counts_of(steps: np.ndarray) -> np.ndarray:
    """The least count that has so many steps."""
    return np.where(steps > 0, STEPS[np.maximum(steps, 1).astype(np.int64) - 1], 0).astype(np.float64)


def plan_filter(grams: DataFrame, part_bytes: int = PART_BYTES) -> Layout:
    """The layout of a filter that holds every n-gram of ``grams`` (``gram, n``) with all its steps."""
    octave = F.floor(F.log2("n"))
    steps = 2 * octave + (F.col("n") >= 1.5 * F.pow(F.lit(2.0), octave)).cast("int") + (F.col("n") == 1).cast("int")
    return Layout.of(grams.agg(F.coalesce(F.sum(steps), F.lit(0))).first()[0], part_bytes)


def fill_filter(grams: DataFrame, layout: Layout, part: int) -> CountFilter:
    """The given part of the filter over ``grams``."""
    size = layout.slice_cells * layout.part_slices

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, touched = np.zeros(size, np.uint64), np.zeros(layout.part_slices, bool)  # pages that stay empty take no memory
        for batch in batches:
            grams, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            begins, steps = layout.begins(grams), np.searchsorted(STEPS, n, side="right")
            for step in range(int(steps.max(initial=0))):
                more = steps > step
                places, marks = layout.places(grams[more], begins[more], step)
                np.bitwise_or.at(cells, places, marks)
                touched[(places // np.uint64(layout.slice_cells)).astype(np.int64)] = True
        for nth in np.flatnonzero(touched).tolist():
            held = cells[nth * layout.slice_cells : (nth + 1) * layout.slice_cells]
            yield pa.RecordBatch.from_arrays([pa.array([nth]), pa.array([held.tobytes()], pa.binary())], names=["nth", "cells"])

    slice_of = F.shiftrightunsigned("gram", 64 - SLICE_BITS)
    begin = part * layout.part_slices
    own = grams.select("gram", "n").where((slice_of >= begin) & (slice_of < begin + layout.part_slices))
    dealt = own.repartition(math.ceil(8 * size / FILLED_BYTES), slice_of)
    cells = np.zeros((layout.part_slices, layout.slice_cells), np.uint64)
    for row in dealt.mapInArrow(filled, "nth long, cells binary").toLocalIterator():
        cells[row["nth"]] = np.frombuffer(row["cells"], np.uint64)
    return CountFilter(layout, part, cells.ravel())


def _bytes_by_text(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value for each text from the bytes of all its tokens."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)]).cast(pa.binary())


def _steps_read(part: pa.RecordBatch, counts: CountFilter) -> tuple[np.ndarray, ...]:
    """Tokens and sizes of the texts, and the steps of each word and pair found in this part of the filter or before."""
    tokens, sizes = token_hashes(part.column("text"))
    distinct, which = np.unique(tokens, return_inverse=True)
    distinct_pairs, which_pair = np.unique(pairs(tokens), return_inverse=True)
    word_steps, pair_steps = counts.steps(distinct)[which], counts.steps(distinct_pairs)[which_pair]
    if "word_steps" in part.schema.names:
        word_steps = word_steps | np.frombuffer(b"".join(part.column("word_steps").to_pylist()), np.uint8)
        pair_steps = pair_steps | np.frombuffer(b"".join(part.column("pair_steps").to_pylist()), np.uint8)
    return tokens, sizes, word_steps, pair_steps


def _note_steps(docs: DataFrame, model: CountFilter) -> DataFrame:
    """``docs`` with ``word_steps`` and ``pair_steps``: one byte for each token, found in the parts of the filter so far."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(begin, TEXTS_TOGETHER)
                _, sizes, word_steps, pair_steps = _steps_read(part, shared.value)
                kept = [part.column(name) for name in ("doc_id", "text", "held_out")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, _bytes_by_text(word_steps, sizes), _bytes_by_text(pair_steps, sizes)],
                    names=["doc_id", "text", "held_out", "word_steps", "pair_steps"])

    return docs.mapInArrow(noted, "doc_id long, text string, held_out boolean, word_steps binary, pair_steps binary")


def _score_texts(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], model: CountFilter, tokens_seen: int, vocabulary: int) -> DataFrame:
    """Each row with its ``score``, the part of the base score from frequent words, and the hashes of its other words.

    A word's probability after another is ``(pairs + SMOOTHING * single) / (before + SMOOTHING)``.
    Counts above the line are rounded down and those below it up, so no probability exceeds 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast((*frequent, model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, exact_counts, counts = shared.value
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(begin, TEXTS_TOGETHER)
                tokens, sizes, word_steps, pair_steps = _steps_read(part, counts)
                starts = np.cumsum(sizes) - sizes
                at = np.minimum(np.searchsorted(known, tokens), max(len(known) - 1, 0))
                found = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
                exact = exact_counts[at] if len(known) else np.zeros(len(tokens))

                least = np.where(found, exact, counts_of(word_steps))
                most = np.where(found, exact, np.where(word_steps > 0, STEPS[word_steps.astype(np.int64)] - 1, 0))
                # A text begins after an end, which closes the text before it and is as frequent as any other end.
                before = np.concatenate([most[-1:], most[:-1]])
                together = np.minimum(np.minimum(counts_of(pair_steps), before), most)
                single = (least + 1) / (tokens_seen + vocabulary + 1)
                log_p = np.log10((together + SMOOTHING * single) / (before + SMOOTHING))

                rare = ~found
                ends = np.concatenate([[0], np.cumsum(np.add.reduceat(rare.astype(np.int64), starts))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("held_out"), pa.array(sizes),
                    pa.array(np.add.reduceat(found.astype(np.int64), starts)),
                    pa.array(np.add.reduceat(np.where(found, np.log10(exact + 1), 0.0), starts)),
                    pa.array(np.add.reduceat(log_p, starts)), pa.ListArray.from_arrays(ends, tokens[rare].view(np.int64)),
                ], names=["doc_id", "held_out", "n_tokens", "n_frequent", "log_frequent", "score", "rare"])

    return docs.mapInArrow(scored, "doc_id long, held_out boolean, n_tokens long, n_frequent long, log_frequent double, score double, rare array<long>")


def score_documents(docs: DataFrame, held_out: Column, part_bytes: int = PART_BYTES) -> DataFrame:
    """Log10 probabilities of the texts in ``docs`` (columns ``doc_id, text``), learnt from rows that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score`` for every row: the size in tokens, how many of them occur in the
    training texts, the size of those, the exact add-one probability of the words
    taken singly, and the probability under the word-pair model. A NULL text is
    empty: its end token alone. Rows with NULL or repeated ids are scored like
    any other; other columns are left out. Without training rows every word is
    unseen. ``part_bytes`` is the memory a worker gives to the filter; a smaller
    one takes more passes over the texts and gives the same scores.
    """
    marked = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    grams = stored(count_grams(marked.where("NOT held_out")), "pair")
    words = grams.where("NOT pair").select("gram", "n")
    total, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.where(F.col("n") > total / FREQUENT).toArrow()
    hashed = frequent["gram"].to_numpy().view(np.uint64)
    order = np.argsort(hashed)
    known = hashed[order], frequent["n"].to_numpy().astype(np.float64)[order]

    layout = plan_filter(grams, part_bytes)
    for part in range(layout.parts - 1):
        marked = stored(_note_steps(marked, fill_filter(grams, layout, part)), compression="zstd")
    model = fill_filter(grams, layout, layout.parts - 1)
    texts = pin(_score_texts(marked, known, model, total, vocabulary).withColumn("row", F.monotonically_increasing_id()))
    rare = texts.select("row", F.explode("rare").alias("word"))
    sums = rare.join(words, F.col("word") == F.col("gram")).groupBy(F.col("row").alias("summed")).agg(
        F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare"))
    unseen = math.log10(total + vocabulary + 1)
    return texts.join(sums, F.col("row") == F.col("summed"), "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_frequent") + F.coalesce("log_rare", F.lit(0.0)) - F.col("n_tokens") * unseen).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability; one in seven is held out from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return score_documents(documents(spark, tables_dir, "doc_id", "text"), held_out)
