"""Best-fit packing of token sequences, certified by lower bounds.

Documents are tokenised and cut into pieces of at most one sequence. Pieces are
dealt over partitions, and each partition packs its own by best-fit decreasing.
Dual feasible functions give a lower bound on the sequences a partition needs;
reaching it certifies the partition. A partition with a gap hands its emptiest
sequences on (a certified one only the last, emptiest one). Pieces handed on by
several partitions meet in the next round and are packed again. Only lengths
are dealt and packed; the token ids join their places at the end.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from meshpulse.llm.frames import documents, give_back_memory, keyed, pin

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE = 4096
END_OF_DOCUMENT = 1
#: Pieces that one partition packs, about.
PIECES_PER_PARTITION = 20_000
#: Partitions whose handed-on pieces meet in the next round.
MERGED = 8
ROUNDS = 4
#: Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 800_000
#: Texts tokenised together; each of their distinct words is looked up once.
TEXTS_TOGETHER = 1_000
#: Marks behind a letter or digit of ASCII are tokens of their own, so a word's ids serve all its marked forms.
TRAILING_MARKS = ",.;:!?#$%&*"
#: Texts with these keep their case until they are tokenised: a special token's name counts only as it is written,
#: and an accent may join a small letter but not its capital.
CASED = "<\\||[\u0300-\u036f]"
#: Small letters that the tokenizer's normalisation leaves alone.
SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")
#: Words that are tokenised as one text, and such texts at a time.
TOGETHER, TEXTS = 500, 20

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, piece_key long"
CUT_SCHEMA = "doc_id long, piece int, start long, length long, ids array<int>"


def split_words(texts: pa.Array) -> pa.Array:
    """Lists of the words between white space, in lower case where the tokenizer gives both cases the same ids."""
    texts = pc.fill_null(texts, "")
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, CASED), texts, pc.ascii_lower(texts)))


class WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes. White space only separates words for this tokenizer."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.of_small_letters = Tokenizer.from_file(tokenizer_file)
        self.of_small_letters.normalizer = normalizers.Sequence([])
        self.of_small_letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text. Each distinct word of all texts is looked up once."""
        give_back_memory()
        listed = split_words(pa.array(texts, pa.string()))
        words = listed.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        known = list(map(self.get, distinct))
        new = [word for word, found in zip(distinct, known) if found is None]
        marked = {word: bare for word in new if (bare := word.rstrip(TRAILING_MARKS)) != word and bare[-1:].isalnum() and bare[-1:].isascii()}
        self._add({marked.get(word, word) for word in new} | {word[len(bare) :] for word, bare in marked.items()})
        for word, bare in marked.items():
            self[word] = self[bare] + self[word[len(bare) :]]
        known = [self[word] if found is None else found for word, found in zip(distinct, known)]
        placed = pa.array(known, pa.large_binary()).take(words.indices)
        _, ends, data = placed.buffers()
        ends, data = np.frombuffer(ends, np.int64)[listed.offsets.to_numpy()].tolist(), memoryview(data or b"")
        return (bytes(data[begin:end]) for begin, end in zip(ends, ends[1:]))

    def _add(self, words: set[str]) -> None:
        missing = [word for word in words if word not in self]
        small = [word for word in missing if SMALL_LETTERS.fullmatch(word)]
        others = [word for word in missing if not SMALL_LETTERS.fullmatch(word)]
        self._add_letters(small, self.of_small_letters)
        self._add_letters([word for word in others if word.isalpha()], self.tokenizer)
        self._add_each([word for word in others if not word.isalpha()])

    def _add_each(self, words: list[str]) -> None:
        for begin in range(0, len(words), 2_000):
            chunk = words[begin : begin + 2_000]
            for word, found in zip(chunk, self.tokenizer.encode_batch_fast(chunk, add_special_tokens=False)):
                self[word] = array("I", found.ids).tobytes()

    def _add_letters(self, words: list[str], tokenizer: Tokenizer) -> None:
        """Words of letters alone are tokenised many at a time: each has one token that ends a word, its last.

        Some letters fall apart when normalised (the dotted capital I becomes i and a dot) and end several words.
        A text with more ends than words is tokenised again word by word.
        """
        starts = range(0, len(words), TOGETHER)
        for begin in range(0, len(starts), TEXTS):
            some = starts[begin : begin + TEXTS]
            texts = [" ".join(words[i : i + TOGETHER]) for i in some]
            for i, found in zip(some, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(found.ids, "<u4")
                ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
                if len(ends) != len(words[i : i + TOGETHER]):
                    self._add_each(words[i : i + TOGETHER])
                    continue
                data = ids.tobytes()
                for word, start, end in zip(words[i : i + TOGETHER], [0, *ends], ends):
                    self[word] = data[start:end]


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One table for all tasks of a Python worker."""
    return WordIds(tokenizer_file)


def cut_documents(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """The pieces of every row of ``docs`` (columns ``doc_id, text``) with their token ids: ``CUT_SCHEMA``, one row per piece."""
    end = np.asarray([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer_file)
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(begin, TEXTS_TOGETHER)
                bodies = [body + end for body in ids.encode(part.column(1).to_pylist())]
                rows = [
                    (doc_id, piece, at, min(sequence, len(body) // 4 - at))
                    for doc_id, body in zip(part.column(0).to_pylist(), bodies)
                    for piece, at in enumerate(range(0, len(body) // 4, sequence))
                ]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int64()])]
                offsets = np.concatenate([[0], np.cumsum(columns[3].to_numpy())]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(bodies), "<i4"))
                yield pa.RecordBatch.from_arrays([*columns, tokens], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, CUT_SCHEMA)


def lower_bound(lengths: np.ndarray, sequence: int) -> int:
    """Sequences that ``lengths`` need at least: the best of two families of dual feasible functions.

    The first rounds lengths over ``sequence - t`` up to a whole sequence and
    those under ``t`` down to nothing, for each ``t`` up to half a sequence. The
    second replaces a length by the number of k-th parts it exceeds.
    """
    counts = np.bincount(lengths, minlength=sequence + 1)
    sizes = np.arange(sequence + 1)
    number, mass = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * sizes)])
    t = np.arange(0, sequence // 2 + 1)
    whole = number[-1] - number[sequence - t + 1]
    middle = mass[sequence - t + 1] - mass[t]
    best = int(np.max(whole + -(-middle // sequence)))
    for k in range(1, 33):
        scaled = sizes * (k + 1)
        value = np.where(scaled % sequence == 0, sizes * k, scaled // sequence * sequence)
        best = max(best, -(-int((counts * value).sum()) // (k * sequence)))
    return best


def best_fit(lengths: np.ndarray, sequence: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and the fill of each bin, by best-fit decreasing."""
    bins, offsets, fill = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    with_room = [[] for _ in range(sequence + 1)]
    rooms = 0  # bit r: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = sequence, len(fill)
            fill.append(0)
        bins[i], offsets[i] = b, fill[b]
        fill[b] += size
        if left := room - size:
            with_room[left].append(b)
            rooms |= 1 << left
    return bins, offsets, np.asarray(fill, np.int64)


def _partition_packer(nth: int, last: bool, sequence: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Packs one partition in round ``nth``; ``done`` is false for what it hands on to the next round."""

    def pack_partition(key: tuple, part: pa.Table) -> pa.Table:
        part = part.drop_columns("part").sort_by([(name, "ascending") for name in ("length", "doc_id", "piece", "piece_key")])
        lengths = part["length"].to_numpy()
        bins, offsets, fill = best_fit(lengths, sequence)
        gap = len(fill) - lower_bound(lengths, sequence)
        handed_on = np.zeros(len(fill), bool)
        if not last:
            handed_on[np.argsort(fill, kind="stable")[: 1 + MERGED * gap]] = True
        number = (nth << 56) + (key[0].as_py() << 24)
        added = {"sequence_id": number + bins, "offset": offsets, "done": ~handed_on[bins]}
        return pa.table({**{name: part[name] for name in part.column_names}, **added})

    return pack_partition


def pack(pieces: DataFrame, sequence: int = SEQUENCE, rounds: int = ROUNDS) -> DataFrame:
    """``pieces`` (``PIECE_SCHEMA``) with ``sequence_id`` and ``offset``."""
    schema = f"{PIECE_SCHEMA}, sequence_id long, offset long, done boolean"
    waiting = pin(pieces)
    partitions = waiting.count() // PIECES_PER_PARTITION + 1
    placed = None
    for nth in range(rounds):
        last = nth == rounds - 1 or partitions == 1
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64("piece_key", F.lit(nth)), F.lit(partitions)))
        result = pin(dealt.groupBy("part").applyInArrow(_partition_packer(nth, last, sequence), schema))
        done = result.where("done").drop("done")
        placed = done if placed is None else placed.unionByName(done)
        if last:
            break
        waiting = result.where("NOT done").select(pieces.columns)
        partitions = max(1, partitions // MERGED)
    return placed


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """The token ids of each piece of each row of ``docs``, and where they go: ``CUT_SCHEMA, sequence_id, offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL or
    empty text is the end token alone. Repeated rows and NULL ids are packed like
    any other. ``offset`` runs from 0 without gaps in each sequence, so the
    ``ids`` of a ``sequence_id`` in the order of ``offset`` are the sequence. An empty
    table gives an empty result. ``tokenizer_file`` must exist on every worker.
    """
    pieces = keyed(cut_documents(docs, tokenizer_file, sequence), "piece_key")
    places = pack(pieces.drop("ids"), sequence).select("piece_key", "sequence_id", "offset")
    return pieces.join(places, "piece_key").drop("piece_key")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of token ids as little-endian 32-bit numbers."""
    data, ends = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B"), (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
    return pa.array([zlib.crc32(data[begin:end]) for begin, end in zip(ends, ends[1:])], pa.int64())


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a digest of each piece's ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(documents(spark, tables_dir, "doc_id", "text"), tokenizer_file)
    return packed.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
