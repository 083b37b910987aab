"""Pack tokenised documents into training sequences of a fixed length.

Each task packs its documents as they arrive by the sum-of-squares rule: with
N(f) the number of open sequences filled up to f, a piece goes where it makes
the sum of N(f) squared smallest, so no fill level piles up and later pieces
find a gap that fits. Texts longer than a sequence first give full sequences.
What is still open at the end is topped up with cut pieces, so sequences are
full, but for a few whose lengths are powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tourlake.llm import words
from tourlake.llm.token_parts import REMEMBERED_WORDS, part_tokenizer, read_definition

LENGTH = 4096
END_ID = 2
RESULT = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: Text bytes encoded at once: the more, the fewer distinct words are looked up again.
SLICE_BYTES = 4 << 20


@dataclass
class Piece:
    document: tuple  # id and number of tokens
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.document, self.start, self.ids[:length]),
                Piece(self.document, self.start + length, self.ids[length:]))


class SumOfSquaresPacker:
    """Online packing into sequences of ``length``; ``add`` returns the sequences that a document completes."""

    def __init__(self, length: int = LENGTH):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)  # open sequences by fill
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def _level_for(self, size: int) -> int:
        """Fill level of the sequence to take; 0 is a new one."""
        reach = self.levels[: self.length - size + 1]
        lost = np.where(reach > 0, 2 * reach - 1, np.iinfo(np.int64).min // 4)
        lost[0] = 0
        gained = 2 * self.levels[size:] + 1
        gained[-1] = 0  # a full sequence is no longer open
        return int(np.argmin(gained - lost))

    def add(self, document: tuple, ids: np.ndarray) -> list[list[Piece]]:
        full = len(ids) // self.length * self.length
        done = [[Piece(document, a, ids[a : a + self.length])] for a in range(0, full, self.length)]
        size = len(ids) - full
        if size:
            level = self._level_for(size)
            sequence = self.open[level].pop() if level else []
            self.levels[level] -= bool(level)
            sequence.append(Piece(document, full, ids[full:].copy()))
            if level + size == self.length:
                done.append(sequence)
            else:
                self.open[level + size].append(sequence)
                self.levels[level + size] += 1
        return done

    def finish(self) -> Iterator[list[Piece]]:
        """Top up the fullest open sequences with pieces of the emptiest; cut the last one at powers of two."""
        left = [(fill, s) for fill in sorted(self.open) for s in self.open[fill]]
        loose: list[Piece] = []
        while left:
            fill, sequence = left.pop()
            while fill < self.length and (loose or left):
                loose = loose or left.pop(0)[1]
                piece = loose.pop()
                if len(piece.ids) > self.length - fill:
                    piece, rest = piece.cut(self.length - fill)
                    loose.append(rest)
                sequence.append(piece)
                fill += len(piece.ids)
            if fill == self.length:
                yield sequence
            else:
                loose = sequence
        size = sum(len(p.ids) for p in loose)
        while size:
            # Pieces left over may fill more than one sequence.
            room = min(self.length, 1 << size.bit_length() - 1)
            size -= room
            sequence = []
            while room:
                piece = loose.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    loose.append(rest)
                sequence.append(piece)
                room -= len(piece.ids)
            yield sequence


def pack(documents: DataFrame, tokenizer: str | None = None, length: int = LENGTH, end_id: int = END_ID,
         remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Pieces of all documents (``doc_id``, ``text``) in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer definition (default:
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``) that drops white space. Every
    document ends with ``end_id``; null and empty texts are that id alone.
    Repeated rows, and documents that share an id, are packed each on its own.
    Each row is a piece: its document, ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, its
    ``sequence_id`` and its ``offset`` there. Each task packs its own part of
    the input, so nothing is shuffled. Worker processes keep the ids of up to
    ``remembered`` words (about 150 bytes each); with fewer, more words are
    encoded again.
    """
    words.prepare_python(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = part_tokenizer(definition.value, remembered), SumOfSquaresPacker(length)
        sequence_id = TaskContext.get().partitionId() << 36
        id_type = None

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            columns: tuple[list, ...] = ([], [], [], [], [], [], [])
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    row = (p.document[0], p.start, len(p.ids), p.ids.tobytes(), p.document[1], sequence_id, offset)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += len(p.ids)
                sequence_id += 1
            types = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for piece in words.slices(batches, "text", SLICE_BYTES):
            id_type = piece.schema.field("doc_id").type
            ids, starts = encoder.encode(words.text_column(piece, "text"))
            done = []
            for k, doc_id in enumerate(piece.column("doc_id").to_pylist()):
                own = np.append(ids[starts[k] : starts[k + 1]], np.uint32(end_id)).astype("<u4")
                done += packer.add((doc_id, len(own)), own)
            yield rows(done)
        if id_type is not None:
            yield rows(list(packer.finish()))

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {RESULT}")
