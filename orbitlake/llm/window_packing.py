"""Packing: sequences of a fixed size, each filled by the pieces whose lengths come closest to it."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Word ids held per process, and the longest word among them in bytes.
HELD_WORDS, HELD_BYTES = 1 << 20, 64
#: Tokens that wait in a task before sequences are filled: the more there are, the fewer texts are cut.
WAITING = 1 << 20
#: A sequence's id holds its task's number above this bit and its own number below.
TASK_BIT = 40
PUNCTUATION = ".,;:!?()[]{}<>\"*%&#$|/+=_~^@`\\-"

COLUMNS = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordIds(dict):
    """Packed ids (little-endian unsigned 32-bit) of each word between white space, looked up once.

    Splitting at white space changes no id, as the vocabulary's tokens never cross it.
    """

    def __init__(self, model_text: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model_text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = self.tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(PUNCTUATION)
        if letters.isascii() and letters.isalpha():
            ids = [x.id for part in (letters.lower(), text[len(letters):]) if part for x in self.pieces(part)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(word) <= HELD_BYTES:
            self[word] = packed
        return packed

    def encode(self, text: bytes | None) -> bytes:
        if len(self) > HELD_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or b"").split()))


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, the largest one among them, whose sum is closest to ``room`` without passing it.

    Bit s of ``sums`` tells whether some multiset adds up to s. Each length joins in lots of 1, 2, 4 ... pieces, and the
    sums before each lot are kept, so that the counts can be read back from the best sum. No length is over ``room``.
    """
    lengths = sorted(counts, reverse=True)
    left = room - lengths[0]
    sums, lots, within = 1, [], (2 << left) - 1
    for length in lengths:
        free, lot = counts[length] - (length == lengths[0]), 1
        while free > 0 and length * (lot := min(lot, free)) <= left and not sums >> left & 1:
            lots.append((length, lot, sums))
            sums |= sums << length * lot & within
            free, lot = free - lot, lot * 2
        if sums >> left & 1:
            break
    best = sums.bit_length() - 1
    taken = defaultdict(int, {lengths[0]: 1})
    for length, lot, before in reversed(lots):
        if not before >> best & 1:
            taken[length] += lot
            best -= length * lot
    return dict(taken)


class Packer:
    """Takes texts' ids one by one, and gives the pieces of every sequence that is full.

    A piece is (doc, start, ids), where doc is the text's id and number of tokens. What waits is never more than
    WAITING tokens and one text.
    """

    def __init__(self, room: int, first_id: int):
        self.room, self.next_id = room, first_id
        self.pieces: dict[int, list] = defaultdict(list)
        self.waiting = 0

    def _hold(self, doc, start: int, ids: bytes) -> None:
        self.pieces[len(ids) // 4].append((doc, start, ids))
        self.waiting += len(ids) // 4

    def _take(self, length: int):
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        self.waiting -= length
        return piece

    def _sequence(self, pieces) -> Iterator[tuple]:
        offset = 0
        for (doc_id, tokens), start, ids in pieces:
            yield doc_id, start, len(ids) // 4, ids, tokens, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1

    def _cut(self, length: int) -> list:
        """Pieces of ``length`` tokens together, largest first; the last one is cut, and its rest waits on."""
        found = []
        while length:
            doc, start, ids = self._take(max(self.pieces))
            if len(ids) // 4 > length:
                self._hold(doc, start + length, ids[4 * length:])
                ids = ids[:4 * length]
            found.append((doc, start, ids))
            length -= len(ids) // 4
        return found

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        doc, whole = (doc_id, len(ids) // 4), len(ids) // 4 // self.room * self.room
        for start in range(0, whole, self.room):
            yield from self._sequence([(doc, start, ids[4 * start:4 * (start + self.room)])])
        if 4 * whole < len(ids):
            self._hold(doc, whole, ids[4 * whole:])
        if self.waiting >= WAITING:
            yield from self.fill()

    def fill(self) -> Iterator[tuple]:
        """Fill sequences until fewer tokens than one holds are left; a gap that no piece fits is filled by cutting one."""
        while self.waiting >= self.room:
            taken = fullest({k: len(v) for k, v in self.pieces.items()}, self.room)
            gap = self.room - sum(k * n for k, n in taken.items())
            for _ in range(min(len(self.pieces[k]) // n for k, n in taken.items())):
                pieces = [self._take(k) for k, n in taken.items() for _ in range(n)]
                yield from self._sequence(pieces + self._cut(gap))
                if gap:
                    break

    def finish(self) -> Iterator[tuple]:
        """Fill what can be filled; the rest goes to sequences of 2 to the power of k tokens, which need no padding."""
        yield from self.fill()
        while self.waiting:
            yield from self._sequence(self._cut(1 << self.waiting.bit_length() - 1))


def pack(docs: DataFrame, vocabulary_file: str, room: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all texts into sequences of ``room`` tokens (a power of two); only the last few of each task are shorter, and a power of two long.

    A text's tokens are those of the tokenizers library for the vocabulary file, without added special tokens, then
    ``end_id``. Takes doc_id and text, and returns a row per piece: doc_id, start (tokens of the text before it),
    length, ids (packed, little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (the piece's place in the sequence).
    Texts of over ``room`` tokens fill whole sequences first. Null, empty and blank texts are their end id alone;
    rows with equal or null ids are texts of their own; other columns are ignored.

    Each input partition is packed in one pass, in bounded memory and without a shuffle. A task that runs again over
    the same partition gives the same rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text(encoding="utf-8"))
    end = array("I", [end_id]).tobytes()
    types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def fn(batches):
        words, packer, rows = WordIds(shared.value), Packer(room, TaskContext.get().partitionId() << TASK_BIT), []
        for held in batches:
            for doc_id, text in zip(held.column(0).to_pylist(), held.column(1)):
                for row in packer.add(doc_id, words.encode(text.as_py()) + end):
                    rows.append(row)
                    if len(rows) == 2000:
                        yield batch(rows)
                        rows = []
        rows += packer.finish()
        if rows:
            yield batch(rows)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(fn, COLUMNS)
