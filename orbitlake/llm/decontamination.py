"""Benchmark decontamination: passages query a BM25 index of test items, with bounds by block, and hits are verified."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.llm.lexicon_bpe import gather

K1, B = 1.2, 0.75
#: Pieces of items side by side in the index share one bound per term.
BLOCK = 4
#: Share of a piece's own score that a passage must reach to retrieve its item.
THRESHOLD = 0.5
PASSAGE, STRIDE = 64, 32
#: Most words of an item that are indexed as one: wherever a copy of them stands, some passage holds five sixths of it.
PIECE = 48
#: Share of an item's 5-word shingles, and of those of its question and its answer alone, that must stand in the document near the passage.
OVERLAP, PART_OVERLAP = 0.8, 0.5
#: Pieces of test items in one index; a larger set is searched index by index, each of which is broadcast.
ITEMS = 20_000

_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def normal_words(text: str | None) -> list[str]:
    """Lower-case words without the marks around them."""
    return [w for x in (text or "").lower().split() if (w := _EDGES.sub("", x))]


def question_and_answer(text: str | None) -> tuple[list[str], list[str]]:
    """An item's last sentence of 5 or more words is its answer, the rest its question; a single sentence has no answer."""
    sentences = [w for s in re.split(r"(?<=[.?!])\s+", text or "") if (w := normal_words(s))]
    cut = len(sentences) - 1
    while cut > 0 and sum(map(len, sentences[cut:])) < 5:
        cut -= 1
    return sum(sentences[:cut], []), sum(sentences[cut:], [])


class Postings:
    """For each term, a run of targets with weights."""

    def __init__(self, term: np.ndarray, target: np.ndarray, weight: np.ndarray, terms: int):
        order = np.argsort(term, kind="stable")
        self.target, self.weight = target[order], weight[order]
        self.lengths = np.bincount(term, minlength=terms)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def sums(self, query: np.ndarray, term: np.ndarray, targets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The summed weight of every (query, target) that shares a term: query, target, weight."""
        owner = np.repeat(query, self.lengths[term])
        keys, place = np.unique(owner * targets + gather(self.target, self.starts, self.lengths, term), return_inverse=True)
        return keys // targets, keys % targets, np.bincount(place, gather(self.weight, self.starts, self.lengths, term), len(keys))

    def table(self, query: np.ndarray, term: np.ndarray, queries: int, targets: int) -> np.ndarray:
        """The summed weight of each query (row) for each target (column); repeated terms count again."""
        cells = np.repeat(query * targets, self.lengths[term]) + gather(self.target, self.starts, self.lengths, term)
        return np.bincount(cells, gather(self.weight, self.starts, self.lengths, term), queries * targets).reshape(queries, targets)


def pieces(words: list[str]) -> list[list[str]]:
    """The words in as few runs of about equal length as PIECE allows."""
    count = -(-len(words) // PIECE)
    return [words[k * len(words) // count:(k + 1) * len(words) // count] for k in range(count)]


class Index(dict):
    """BM25 weights of pieces of test items, each divided by the piece's score for its own text; maps a raw word to its term, or to 0."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.terms: dict[str, int] = {}
        self.tests = [(i, *question_and_answer(t)) for i, t in items]
        self.tests = [x for x in self.tests if x[1] or x[2]]
        parts = [(k, part) for k, (_, q, a) in enumerate(self.tests) for part in pieces(q + a)]
        #: The item that each piece belongs to.
        self.owner = np.array([k for k, _ in parts], np.int64)
        rows = [(self.terms.setdefault(w, len(self.terms) + 1), k) for k, (_, part) in enumerate(parts) for w in part]
        pairs, times = np.unique(np.array(rows, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        term, piece, size = pairs[:, 0], pairs[:, 1], len(self.terms) + 1
        length = np.bincount(piece, times, len(parts))
        spread = np.bincount(term, minlength=size)[term]
        weight = np.log(1 + (len(parts) - spread + 0.5) / (spread + 0.5)) * times * (K1 + 1) / (times + K1 * (1 - B + B * length[piece] / max(length.mean(), 1) if len(length) else 1))
        weight /= np.bincount(piece, weight, len(parts))[piece]
        self.by_piece = Postings(term, piece, weight, size)
        blocks, place = np.unique(np.stack([term, piece // BLOCK], axis=1), axis=0, return_inverse=True)
        highest = np.zeros(len(blocks))
        np.maximum.at(highest, place.ravel(), weight)
        self.by_block = Postings(blocks[:, 0], blocks[:, 1], highest, size)

    def __missing__(self, word: str) -> int:
        if len(self) > 1 << 20:
            self.clear()
        number = self[word] = self.terms.get(_EDGES.sub("", word.lower()), 0)
        return number

    def retrieve(self, terms: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
        """Every (text, passage start, item) with a score of THRESHOLD or more for a piece of the item; ``terms`` holds texts of ``sizes`` words.

        A block of pieces is left out for a passage when the block's highest weights for the passage's words together stay below
        the threshold; repeated words count again there, which only raises the bound. Only pieces of the other blocks are scored.
        """
        # A passage is two steps of STRIDE words, so that the bounds of a step serve both passages that hold it.
        steps = np.maximum(-(-sizes // STRIDE), 1)
        first, first_step = np.cumsum(sizes) - sizes, np.cumsum(steps) - steps
        known = np.flatnonzero(terms)
        text = np.repeat(np.arange(len(sizes)), sizes)[known]
        step = first_step[text] + (known - first[text]) // STRIDE
        blocks = len(self.owner) // BLOCK + 1
        bound = self.by_block.table(step, terms[known], steps.sum(), blocks)
        text = np.repeat(np.arange(len(sizes)), steps)
        offset = (np.arange(len(text)) - first_step[text]) * STRIDE
        joined = np.flatnonzero(text[1:] == text[:-1])
        bound[joined] += bound[joined + 1]
        left = np.flatnonzero(bound.ravel() >= THRESHOLD - 1e-9)
        if not len(left):
            return []
        hopeful = np.unique(left // blocks)
        starts = first[text] + offset
        ends = np.minimum(starts + PASSAGE, first[text] + sizes[text])
        asked, passage = gather(terms, starts, ends - starts, hopeful), np.repeat(hopeful, (ends - starts)[hopeful])
        keys = np.unique((passage * len(self.by_piece.lengths) + asked)[asked > 0])
        passage, term = keys // len(self.by_piece.lengths), keys % len(self.by_piece.lengths)
        p, piece, score = self.by_piece.sums(passage, term, len(self.owner))
        hit = (score >= THRESHOLD - 1e-9) & np.isin(p * blocks + piece // BLOCK, left)
        return sorted(set(zip(text[p[hit]].tolist(), offset[p[hit]].tolist(), self.owner[piece[hit]].tolist())))

    def verify(self, words: list[str], start: int, item: int) -> tuple[float, float, float]:
        """Shares of the 5-word shingles of the item, its question and its answer that stand near a passage."""
        _, question, answer = self.tests[item]
        near = len(question) + len(answer)
        text = normal_words(" ".join(words[max(0, start - near):start + PASSAGE + near]))

        def share(part: list[str]) -> float:
            n = min(5, len(part))
            wanted = {tuple(part[k:k + n]) for k in range(len(part) - n + 1)} if part else set()
            return len(wanted & {tuple(text[k:k + n]) for k in range(len(text) - n + 1)}) / len(wanted) if wanted else 1.0
        return share(question + answer), share(question), share(answer)


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the test items (item_id, text) that stand in documents.

    Every document is cut into overlapping passages of 64 words, and every item into pieces of at most 48, so that items of any length are
    found. Each passage queries the index, and all items with a piece that scores at least half of what its own text would are retrieved.
    A hit counts if 80 % of the item's 5-word shingles stand near the passage, and half of
    those of its question and of its answer each. Case and marks around words don't matter.

    Returns one row per document row and item: the id, item_id, overlap, question_overlap and answer_overlap. Null or
    blank texts and items match nothing; repeated item rows count once. Other columns are ignored.
    """
    known = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null").distinct()
    words = F.size(F.split("text", r"(?U)\s+"))
    parts = -(-(known.agg(F.sum(F.ceil(words / PIECE))).first()[0] or 0) // ITEMS)
    found = None
    for part in range(max(parts, 1)):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1))) == part).orderBy("item_id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(Index([tuple(r) for r in rows]))
        leaks = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(
            _search(shared), "id long, item_id long, overlap double, question_overlap double, answer_overlap double")
        found = leaks if found is None else found.union(leaks)
    return found.withColumnRenamed("id", doc_id)


def _search(shared):
    def fn(batches):
        index: Index = shared.value
        for batch in (whole.slice(k, 200) for whole in batches for k in range(0, len(whole), 200)):
            texts, best = [(x or "").split() for x in batch.column(1).to_pylist()], {}
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            terms = np.fromiter(map(index.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
            for k, start, item in index.retrieve(terms, sizes):
                if best.get((k, item)) == (1.0, 1.0, 1.0):
                    continue
                shares = index.verify(texts[k], start, item)
                if shares[0] >= OVERLAP and min(shares) >= PART_OVERLAP:
                    best[k, item] = max(best.get((k, item), shares), shares)
            out = [(batch.column(0)[k].as_py(), index.tests[item][0], *shares) for (k, item), shares in sorted(best.items())]
            cols = list(zip(*out)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, [pa.int64()] * 2 + [pa.float64()] * 3)],
                                             names=["id", "item_id", "overlap", "question_overlap", "answer_overlap"])
    return fn
