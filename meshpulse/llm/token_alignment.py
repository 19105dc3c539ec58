"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut the bytes of a text into tokens. All documents of a batch are
merged in lockstep: one state vector holds the current token of either side for
each of them, every step links these tokens and moves on whichever ends first,
and a shared end cuts the document there. Finished documents leave the state.
Long documents are divided at shared ends, so that none runs on alone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshpulse.llm.frames import documents, keyed, pin

#: Text bytes that are aligned together, about, and tokens after which a document may be divided.
TOGETHER, LANE = 1_000_000, 64
#: Distinct words that a Python worker remembers, and tokens of these, about.
REMEMBERED_WORDS, REMEMBERED_TOKENS = 100_000, 1_000_000
#: Counts of id pairs that make up more than one in FREQUENT links are broadcast: fewer than FREQUENT pairs.
FREQUENT = 1 << 21

#: A single space between words: neither tokenizer joins what lies on its two sides.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level vocabularies cut a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself, or the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPairs:
    """The ids of texts in both vocabularies; remembers those of words. A word stands for itself with a space in front."""

    def __init__(self, byte_level_file: str, piece_file: str) -> None:
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(byte_level_file)
        special = {token.content for token in vocabulary.get_added_tokens_decoder().values()}
        values = byte_characters()
        ranks = {bytes(map(values.__getitem__, token)): i for token, i in vocabulary.get_vocab().items() if token not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.a_bytes = dict(zip(ranks.values(), ranks))
        self.b_bytes = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}
        self.a_length, self.b_length = _lengths(self.a_bytes), _lengths(self.b_bytes)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.right = np.empty(0, bool)
        self.a_ids = self.b_ids = np.empty(0, np.int32)
        self.a_upto = self.b_upto = np.zeros(1, np.int64)

    def _add(self, words: list[str], apart: bool) -> None:
        """Encode new ``words``; ``right`` tells whether both sides give a word back.

        Those with white space at an end are encoded ``apart``, others as one text, in which tokens end with the words.
        """
        whole = [f" {word}".encode() for word in words]
        if apart:
            a = [self.a.encode_ordinary(f" {word}") for word in words]
            ids, a_upto = np.fromiter(chain.from_iterable(a), np.int32), np.cumsum([len(x) for x in a])
        else:
            ids = np.array(self.a.encode_ordinary(f" {' '.join(words)}"), np.int32)
            a_upto = np.searchsorted(np.cumsum(self.a_length[ids]), np.cumsum([len(w) for w in whole])) + 1
        b = self.b.encode(words, num_threads=1)
        b_ids = list(chain.from_iterable(b))
        right = np.ones(len(words), bool)
        if b"".join(map(self.b_bytes.__getitem__, b_ids)) != b"".join(whole):
            right[:] = [b"".join(map(self.b_bytes.__getitem__, x)) == w for x, w in zip(b, whole)]
        self.numbers.update(zip(words, range(len(self.right), len(self.right) + len(words))))
        self.right = np.concatenate([self.right, right])
        self.a_upto = np.concatenate([self.a_upto, self.a_upto[-1] + a_upto])
        self.b_upto = np.concatenate([self.b_upto, self.b_upto[-1] + np.cumsum([len(x) for x in b])])
        self.a_ids, self.b_ids = np.concatenate([self.a_ids, ids]), np.concatenate([self.b_ids, np.array(b_ids, np.int32)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """The ids of all texts in a row, on both sides, and how many there are up to the end of each text.

        A text that one side doesn't give back has none.
        """
        if len(self.numbers) > REMEMBERED_WORDS or len(self.a_ids) > REMEMBERED_TOKENS:
            self._forget()
        listed = [BETWEEN_WORDS.split(text) if text else [] for text in texts]
        flat = list(chain.from_iterable(listed))
        new = [word for word in dict.fromkeys(flat) if word not in self.numbers]
        spaced = {word for word in new if word[:1].isspace() or word[-1:].isspace()}
        for words, apart in (list(spaced), True), ([word for word in new if word not in spaced], False):
            if words:
                self._add(words, apart)
        words = np.fromiter(map(self.numbers.__getitem__, flat), np.int64, len(flat))
        upto = np.cumsum([0] + [len(words) for words in listed])
        wrong = np.concatenate([[0], np.cumsum(~self.right[words])])[upto]
        kept = np.repeat(np.diff(wrong) == 0, np.diff(upto))
        words, upto = words[kept], np.concatenate([[0], np.cumsum(kept)])[upto]
        sides = [_gathered(ids, starts, words) for ids, starts in ((self.a_ids, self.a_upto), (self.b_ids, self.b_upto))]
        return sides[0][0], sides[1][0], sides[0][1][upto], sides[1][1][upto]


def _lengths(names: dict[int, bytes]) -> np.ndarray:
    """The length of each token, by id."""
    lengths = np.zeros(max(names) + 1, np.int64)
    lengths[list(names)] = [len(name) for name in names.values()]
    return lengths


def _gathered(ids: np.ndarray, upto: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of ``words`` in a row, and the number of ids before each word."""
    sizes = upto[words + 1] - upto[words]
    before = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.repeat(upto[words] - before[:-1], sizes) + np.arange(before[-1])], before


def merge(a_ends: np.ndarray, b_ends: np.ndarray, documents_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts between two rows of tokens, given the positions where these end.

    ``documents_end`` holds, for each document, the number of ``a`` tokens up to
    its end. Returns the tokens of each link on both sides, in order, and for
    each cut the numbers of tokens before it.
    """
    divided = np.arange(LANE, len(a_ends), LANE)
    at = np.searchsorted(b_ends, a_ends[divided - 1])
    stops = np.union1d(divided[b_ends[at] == a_ends[divided - 1]], documents_end).astype(np.int64)
    a_stop, b_stop = stops, np.searchsorted(b_ends, a_ends[stops - 1]) + 1
    a, b = (np.concatenate([[0], stop])[: len(stops)] for stop in (a_stop, b_stop))
    place = a + b  # a document has fewer links than tokens, so this leaves room for all of them
    a_links, b_links = np.full(len(a_ends) + len(b_ends), -1, np.int32), np.empty(len(a_ends) + len(b_ends), np.int32)
    a_cuts, b_cuts = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    while len(a):
        a_links[place], b_links[place] = a, b
        a_end, b_end = a_ends[a], b_ends[b]
        shared = a_end == b_end
        a_cuts[a[shared]] = b_cuts[b[shared]] = True
        a, b, place = a + (a_end <= b_end), b + (b_end <= a_end), place + 1
        running = a < a_stop
        if not running.all():
            a, b, place, a_stop = a[running], b[running], place[running], a_stop[running]
    used = a_links >= 0
    return a_links[used], b_links[used], np.flatnonzero(a_cuts) + 1, np.flatnonzero(b_cuts) + 1


@cache
def _names(size: int, end: str) -> np.ndarray:
    """Every id below ``size`` in decimal with a comma behind, then every one with ``end`` behind."""
    return np.array([f"{i}{mark}" for mark in (",", end) for i in range(size)], f"S{len(str(size)) + 1}")


def _written(ids: np.ndarray, last: np.ndarray, end: str) -> np.ndarray:
    """Decimal ids, each followed by a comma, or by ``end`` where it is the ``last`` of its group."""
    size = 1 << int(ids.max(initial=0)).bit_length()
    return _names(size, end)[ids + size * last]


def write_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
    """The tokens of all groups in order, as text: ``a1,a2|b1;a3|b2,b3;``."""
    a_last, b_last = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_last[a_cuts - 1] = b_last[b_cuts - 1] = 1
    a_sizes, b_sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    a_text, b_text = _written(a_ids, a_last, "|"), _written(b_ids, b_last, ";")
    written = np.empty(len(a_ids) + len(b_ids), max(a_text.dtype, b_text.dtype))
    written[np.arange(len(a_ids)) + np.repeat(b_cuts - b_sizes, a_sizes)] = a_text
    written[np.arange(len(b_ids)) + np.repeat(a_cuts, b_sizes)] = b_text
    return written


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Each row of ``docs`` (``doc_id, text``) with its aligned tokens: ``ALIGNED``.

    ``links`` holds the ids of each pair of tokens that share bytes, in order, as
    one number: the ``b`` id times ``2**32`` plus the ``a`` id. A text that is NULL or empty, or that either vocabulary
    doesn't give back exactly, has no tokens. Other columns are ignored.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = TokenPairs(byte_level_file, piece_file)  # freed with the task: the worker stays for other stages
        for batch in batches:
            sizes = np.cumsum(np.nan_to_num(pa.compute.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(float)))
            bounds = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(sizes // TOGETHER)) + 1, [batch.num_rows]])).tolist()
            for begin, end in zip(bounds, bounds[1:]):
                part = batch.slice(begin, end - begin)
                a, b, a_upto, b_upto = words.encode(part.column(1).to_pylist())
                a_ends, b_ends = np.cumsum(words.a_length[a]), np.cumsum(words.b_length[b])
                a_links, b_links, a_cuts, b_cuts = merge(a_ends, b_ends, np.unique(a_upto[a_upto > 0]))
                groups = np.searchsorted(a_cuts, a_upto, side="right")
                text = write_groups(a, b, a_cuts, b_cuts)
                upto, links = (a_upto + b_upto).tolist(), np.searchsorted(a_links, a_upto).astype(np.int32)
                digests = [
                    hashlib.sha256(text[i:j].tobytes().replace(b"\0", b"")[:-1]).hexdigest() if i < j else ""
                    for i, j in zip(upto, upto[1:])
                ]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), *[pa.array(np.diff(x).astype(np.int64)) for x in (a_upto, b_upto, groups)], pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(links, b[b_links].astype(np.int64) << 32 | a[a_links]),
                ], names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(aligned, ALIGNED)


def count_pairs(links: DataFrame) -> DataFrame:
    """``pair, n, best``: how many links hold each pair of ids, and whether its ``b`` id has no more frequent one."""
    pairs = pin(links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
    b = F.shiftright("pair", 32)
    highest = pairs.groupBy(b.alias("b")).agg(F.max("n").alias("highest"))
    return pairs.join(highest, b == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_counts(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """``counted, n_best, count_sum`` for each ``row_key`` of ``links``, from the counts in ``pairs``."""
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = pairs.where(F.col("n") > total / FREQUENT).toArrow().sort_by("pair")
    known = links.sparkSession.sparkContext.broadcast(tuple(frequent[name].to_numpy() for name in ("pair", "n", "best")))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, codes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            starts = np.flatnonzero(np.diff(rows, prepend=rows[0] - 1))
            at = np.minimum(np.searchsorted(pair, codes), max(len(pair) - 1, 0))
            found = pair[at] == codes if len(pair) else np.zeros(len(codes), bool)
            counts = np.where(found, n[at], 0) if len(pair) else np.zeros(len(codes), np.int64)
            tops = (found & best[at]).astype(np.int64) if len(pair) else counts
            rare_ends = np.append(np.concatenate([[0], np.cumsum(~found)])[starts], np.sum(~found)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[starts]), pa.array(np.add.reduceat(tops, starts)), pa.array(np.add.reduceat(counts, starts)),
                 pa.ListArray.from_arrays(rare_ends, codes[~found])], names=["counted", "n_best", "count_sum", "rare"])

    looked = pin(links.mapInArrow(looked_up, "counted long, n_best long, count_sum long, rare array<long>"))
    rare = looked.select("counted", F.explode("rare").alias("link")).groupBy("counted", "link").agg(F.count(F.lit(1)).alias("times"))
    added = rare.join(pairs, F.col("link") == F.col("pair")).select("counted", F.expr("IF(best, times, 0)").alias("n_best"), F.expr("times * n").alias("count_sum"))
    return looked.drop("rare").unionByName(added).groupBy("counted").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_report(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two vocabularies lie to each other in each row of ``docs`` (``doc_id, text``).

    Tokens of both sides that share bytes are linked; places where tokens of both
    sides end cut the text into groups. Returns ``doc_id, n_a, n_b, n_groups,
    n_links, n_best, count_sum, groups_sha256``. The count of a pair of ids is
    the number of links that hold it in all of ``docs``; ``n_best`` counts the
    links whose pair is the most frequent one of its ``b`` id, and ``count_sum`` adds
    up the counts of all links.

    Texts without tokens (see ``align_documents``) have zeros and an empty
    digest. Rows with NULL or repeated ids are reported like any other. An empty
    table gives an empty result. Both files must exist on every worker.
    """
    aligned = keyed(align_documents(docs, byte_level_file, piece_file), "row_key")
    links = aligned.select("row_key", F.explode("links").alias("pair"))
    counts = link_counts(links, pin(count_pairs(links)))
    found = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    sizes = aligned.withColumn("n_links", F.size("links").cast("long")).drop("links")
    return sizes.join(counts, F.col("row_key") == F.col("counted"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", found("n_best"), found("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of a byte-level and a SentencePiece vocabulary aligned over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment_report(
        documents(spark, tables_dir, "doc_id", "text"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
