"""SentencePiece encoding by a batched Viterbi search, and exact decoding.

Distinct words are segmented once. Words of equal length advance together, one
character at a time: the hashes of all substrings that end there probe the
sorted hashes of the vocabulary, and the best way to reach each position is kept
as a backpointer. A character without a piece is written as its UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meshpulse.llm.frames import documents

#: A word with the spaces before it, a line break, or spaces at the end; pieces do not reach across these.
WORD = re.compile(r" *[^ \n]+|\n| +")
REMEMBERED_WORDS = 300_000
#: Words of one length that are searched together.
TOGETHER = 20_000
BASE = 0x9E3779B97F4A7C15


class PieceTable(dict):
    """A vocabulary, and the ids of the words seen so far as little-endian 32-bit bytes.

    Pieces of a merge-based vocabulary carry their rank instead of a
    probability; the search uses the logarithm that ranks of words follow.
    """

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        self.byte_ids = np.zeros(256, np.int64)
        self.written = []
        pieces = {}
        for i in every:
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.written.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.written.append(b"")
            else:
                pieces[piece] = i
                self.written.append(piece.encode())
        self.longest = max(map(len, pieces))
        self.powers = np.array([pow(BASE, n, 1 << 64) for n in range(self.longest + 1)], np.uint64)
        keys = np.array([self._key(piece) for piece in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.fromiter(pieces.values(), np.int64)[order]
        self.scores = -np.log(self.ids + 10.0)
        self.missing = -4 * np.log(model.vocab_size())

    def _key(self, piece: str) -> int:
        value = 0
        for character in piece:
            value = (value * BASE + ord(character) + 1) % (1 << 64)
        return value

    def _segment(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of one length."""
        length = len(words[0])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(-1, length)
        prefix = np.zeros((length + 1, len(words)), np.uint64)
        best = np.full((length + 1, len(words)), -np.inf)
        best[0], steps, found = 0, np.zeros((length + 1, len(words)), np.int64), np.zeros((length + 1, len(words)), np.int64)
        for end in range(1, length + 1):
            prefix[end] = prefix[end - 1] * np.uint64(BASE) + letters[:, end - 1] + np.uint64(1)
            sizes = np.arange(1, min(end, self.longest) + 1)
            keys = prefix[end] - prefix[end - sizes] * self.powers[sizes][:, None]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            reached = best[end - sizes] + np.where(known, self.scores[at], -np.inf)
            reached[0] = np.where(known[0], reached[0], best[end - 1] + self.missing)
            choice, column = reached.argmax(axis=0), np.arange(len(words))
            best[end], steps[end] = reached[choice, column], choice + 1
            found[end] = np.where(known[choice, column], self.ids[at[choice, column]], -1)
        back, pieces = steps.T.tolist(), found.T.tolist()
        for word, step, piece in zip(words, back, pieces):
            end, ids = length, []
            while end:
                ids[:0] = [piece[end]] if piece[end] >= 0 else self.byte_ids[list(word[end - 1].encode())].tolist()
                end -= step[end]
            yield np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text, which gets a space in front as this kind of vocabulary expects."""
        listed = [WORD.findall(" " + text) if text else [] for text in texts]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = defaultdict(list)
        for word in {word for words in listed for word in words if word not in self}:
            new[len(word)].append(word)
        for length, words in new.items():
            together = max(1, min(TOGETHER, 2_000_000 // length))
            for begin in range(0, len(words), together):
                chunk = words[begin : begin + together]
                self.update(zip(chunk, self._segment(chunk)))
        return [np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4") for words in listed]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, n_pieces, decodes`` for every row of ``docs`` (columns ``doc_id, text``).

    ``decodes`` tells whether ``ids`` give back the text exactly. A NULL or empty
    text has no pieces. ``model_file`` must exist on every worker.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model_file)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                texts = part.column(1).to_pylist()
                ids = table.encode(texts)
                sizes = np.array([len(i) for i in ids], np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                same = [table.decode(i) == (text or "") for i, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(sizes), pa.array(same)],
                    names=["doc_id", "ids", "n_pieces", "decodes"],
                )

    columns = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return columns.mapInArrow(encoded, "doc_id long, ids array<int>, n_pieces long, decodes boolean")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; NULL ids give a NULL text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(model_file)
        for batch in batches:
            texts = [None if ids is None else table.decode(np.array(ids, np.int64)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.selectExpr("CAST(doc_id AS long) AS doc_id", "ids").mapInArrow(decoded, "doc_id long, text string")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(documents(spark, tables_dir, "doc_id", "text"), model_file)
