"""Byte-level BPE encoding through a minimal acyclic transducer of frequent words, and decoding."""

from __future__ import annotations

import io
import json
import re
from collections import Counter
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitlake.llm.tables import run_dir

#: The split pattern of the vocabulary.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same splits for text of ASCII and accented Latin letters only, in the faster library.
LATIN_PATTERN = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?(?:[^\W\d_]+|\d+|(?:[^\s\w]|_)+)|\s+(?!\S)|\s+""")
NOT_LATIN = re.compile("[^\x00-\x1b\x20-\x7fÀ-ɏ]")
LEXICON_WORDS = 50_000
CACHED_WORDS = 500_000
NO_MERGE = 2**31


@lru_cache(1)
def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: printable ones themselves, the others from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Token bytes, merge ranks and special strings of a byte-level BPE file in the tokenizers library's format."""

    def __init__(self, text: str):
        file = json.loads(text)
        symbols, ids = byte_symbols(), file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, k in ids.items():
            self.tokens[k] = token.encode() if token in self.special else bytes(symbols[c] for c in token)
        for token, k in self.special.items():
            self.tokens[k] = token.encode()
        self.bytes = np.array([ids[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.joined = np.array([ids[a + b] for a, b in pairs])
        keys = np.array([(ids[a] << 32) + ids[b] for a, b in pairs])
        self.ranks = np.argsort(keys)
        self.pairs = keys[self.ranks]
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours among the merges, or NO_MERGE."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each word has.

        In each pass, every unfinished word joins its leftmost pair of lowest rank, until none has such a pair.
        """
        size = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), size)
        done_ids, done_words = [ids[:0]], [word[:0]]
        inner = np.append(word[1:] == word[:-1], False)[:len(word)]
        ranks = np.where(inner, self.rank(ids, np.roll(ids, -1)), NO_MERGE)
        while len(ids):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
            live = best < NO_MERGE
            done_ids.append(ids[~live])
            done_words.append(word[~live])
            ids, word, ranks, best = ids[live], word[live], ranks[live], best[live]
            at = np.flatnonzero(ranks == best)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])[:len(at)]]
            ids[at] = self.joined[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            at -= np.arange(len(at))
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                ranks[left] = np.where((right > left) & (word[left] == word[right]), self.rank(ids[left], ids[right]), NO_MERGE)
        owners = np.concatenate(done_words)
        return np.concatenate(done_ids)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))

    def words(self, text: str) -> list[str]:
        """The text cut where no merge may cross; special strings stay whole."""
        split = (PATTERN if NOT_LATIN.search(text) else LATIN_PATTERN).findall
        if self.split_special is None or not any(s in text for s in self.special):
            return split(text)
        return [w for k, part in enumerate(self.split_special.split(text)) for w in ([part] if k % 2 else split(part))]


@lru_cache(2)
def vocabulary(text: str) -> Vocabulary:
    """The vocabulary of a file's text, parsed once in each process."""
    return Vocabulary(text)


def compile_lexicon(model: Vocabulary, words: list[bytes]) -> bytes:
    """A minimal acyclic transducer that maps each word to its token ids, as one file of arrays.

    Words are added in order. As soon as no later word can change a state, it's replaced by an equal earlier one, so
    that suffixes are shared. Each arc carries the number of words that sort before those behind it. The sum along a
    word's path is its place in the list of outputs.
    """
    register: dict[tuple, int] = {}
    counts: list[int] = []
    arcs: list[tuple[int, int, int, int]] = []

    def close(state: list) -> int:
        final, edges = state
        if (key := (final, tuple(edges))) not in register:
            register[key] = number = len(counts)
            passed = int(final)
            for byte, target in edges:
                arcs.append((number, byte, target, passed))
                passed += counts[target]
            counts.append(passed)
        return register[key]

    ordered, path, last = sorted(words), [[False, []]], b""

    def close_to(depth: int) -> None:
        while len(path) > depth + 1:
            target = close(path.pop())
            path[-1][1].append((last[len(path) - 1], target))

    for word in ordered:
        common = next((k for k, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close_to(common)
        path += [[False, []] for _ in word[common:]]
        path[-1][0] = True
        last = word
    close_to(0)
    root = close(path[0])
    table = np.array(sorted(arcs), np.int64).reshape(-1, 4)
    finals = np.zeros(len(counts), np.int64)
    finals[[number for (final, _), number in register.items() if final]] = 1
    ids, lengths = model.merge(ordered)
    parts = [table[:, 0] * 256 + table[:, 1], table[:, 2], table[:, 3], finals, lengths, ids]
    head = np.array([root, *map(len, parts)], np.int64)
    return np.concatenate([head, *parts]).astype("<i8").tobytes()


class Lexicon:
    """Reads a compiled lexicon where it lies: workers of one machine share the mapped file."""

    def __init__(self, path: str):
        data = np.memmap(path, "<i8", "r")
        self.root, sizes = int(data[0]), data[1:7]
        self.keys, self.targets, self.passed, self.finals, self.lengths, self.ids = np.split(data.view(np.ndarray)[7:], np.cumsum(sizes)[:-1])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1: all words take one step through the automaton at a time."""
        if not len(self.keys):
            return np.full(len(words), -1)
        size = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        start = np.cumsum(size) - size
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        for k in range(int(size.max(initial=0))):
            at = ((size > k) & (state >= 0)).nonzero()[0]
            if not len(at):
                break
            key = state[at] * 256 + text[start[at] + k]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            number[at] += self.passed[arc]
            state[at] = np.where(known, self.targets[arc], -1)
        return np.where((state >= 0) & (self.finals[state] == 1), number, -1)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that belong to ``items``, one after the other."""
    size = lengths[items]
    ends = np.cumsum(size)
    return flat[np.repeat(starts[items] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder(dict):
    """Number of each word met, with its token ids: from the lexicon where it has the word, else by merging."""

    def __init__(self, model: Vocabulary, lexicon: Lexicon):
        self.model, self.lexicon = model, lexicon
        self.forget()

    def forget(self) -> None:
        """Start again with the special strings only."""
        self.clear()
        self.update({w: k for k, w in enumerate(self.model.special)})
        self.fresh: list[str] = []
        self.ids = np.array(list(self.model.special.values()), np.int64)
        self.starts, self.lengths = np.arange(len(self.ids)), np.ones(len(self.ids), np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def learn(self) -> None:
        raw = [w.encode("utf-8", "surrogatepass") for w in self.fresh]
        found = self.lexicon.find(raw)
        known, lengths = found >= 0, np.zeros(len(raw), np.int64)
        merged, lengths[~known] = self.model.merge([w for w, k in zip(raw, known) if not k])
        lengths[known] = self.lexicon.lengths[found[known]]
        ids, from_lexicon = np.empty(lengths.sum(), np.int64), np.repeat(known, lengths)
        ids[from_lexicon] = gather(self.lexicon.ids, self.lexicon.starts, self.lexicon.lengths, found[known])
        ids[~from_lexicon] = merged
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        self.fresh = []

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self) > CACHED_WORDS:
            self.forget()
        numbers = []
        for text in texts:
            words = self.model.words(text or "")
            numbers.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
        self.learn()
        return [gather(self.ids, self.starts, self.lengths, n).astype("<u4").tobytes() for n in numbers]


def frequent_words(docs: DataFrame, text: str, model, count: int = LEXICON_WORDS) -> list[str]:
    """The ``count`` words that occur most often over all documents; ``model`` is the broadcast vocabulary file.

    Words that make up less than one in 4 * ``count`` of the text's pieces between white space are left out before anything is sorted. As only about 4 * ``count``
    words can be more frequent than that, little is sent to the driver, however many words and tasks there are.
    """
    def fn(batches):
        words, seen = vocabulary(model.value).words, Counter()

        def counted():
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for body in batch.column(0).to_pylist():
                seen.update(words(body or ""))
                if len(seen) > CACHED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    counts = docs.select(text).mapInArrow(fn, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    spaces = docs.agg(F.sum(F.length(text) - F.length(F.translate(text, " \t\r\n", "")))).first()[0] or 0
    return [r.word for r in counts.where(F.col("n") * 4 * count >= spaces).orderBy(F.desc("n"), "word").limit(count).collect()]


def share_file(spark: SparkSession, content: bytes, name: str) -> str:
    """Write a file to the shared folder and hand it to every executor; returns the name to look it up by."""
    folder = run_dir(spark, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{folder.rsplit('/', 1)[1]}.{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    source = io.BytesIO(content)
    while part := source.read(1 << 20):
        out.write(part)
    out.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()


def encode(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "ids", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Add a binary column with the token ids of each whole text, as little-endian unsigned 32-bit integers.

    The ids are those of the tokenizers library for this byte-level BPE file, with no special tokens added. A special
    string inside a text becomes its own id. The most frequent words of all documents are compiled into an automaton
    with their ids. Every other word is merged pair by pair, so the lexicon's size affects the time only. Null or empty text has no ids. All other
    columns stay; ``ids`` replaces a column of that name.
    """
    spark, model_text = docs.sparkSession, Path(vocabulary_file).read_text(encoding="utf-8")
    model = vocabulary(model_text)
    shared = spark.sparkContext.broadcast(model_text)  # as large as the vocabulary file
    words = frequent_words(docs, text, shared, lexicon_words)
    lexicon = share_file(spark, compile_lexicon(model, [w.encode() for w in words if w not in model.special]), "lexicon")
    kept = docs.drop(ids)
    at = [c.lower() for c in kept.columns].index(text.lower())

    def fn(batches):
        encoder = Encoder(vocabulary(shared.value), Lexicon(SparkFiles.get(lexicon)))
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                packed = pa.array(encoder.encode(part.column(at).to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, packed], names=[*part.schema.names, ids])

    return kept.mapInArrow(fn, T.StructType([*kept.schema, T.StructField(ids, T.BinaryType())]))


def decode(rows: DataFrame, vocabulary_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the packed ids stand for; bytes that are no valid UTF-8 become U+FFFD. Null ids give empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_text(encoding="utf-8"))
    kept = rows.drop(text)
    at = [c.lower() for c in kept.columns].index(ids.lower())

    def fn(batches):
        tokens = vocabulary(shared.value).tokens
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts, flat = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                texts = [gather(flat, starts, lengths, np.frombuffer(x or b"", "<u4").astype(np.int64)).tobytes().decode("utf-8", "replace") for x in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, text])

    return kept.mapInArrow(fn, T.StructType([*kept.schema, T.StructField(text, T.StringType())]))
