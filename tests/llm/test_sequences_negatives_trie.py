"""Packing, hard negatives and the prefix trie against plain Python versions. All texts and turns are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orbitlake.llm import angular_negatives, prefix_trie, window_packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Null, empty and blank texts, control strings, letters that compose with the mark after them, a text of many sequences and one without spaces.
TEXTS = [None, "", " \n\t", "It's <|endoftext|>x<|startoftext|> 'S", "J̌ H̱ É İ ΣΣ", "a,b... (C) 12,5 x y z", "word " * 9000, "ab1" * 3000]


def test_packed_ids_are_those_of_the_library(spark):
    chance = random.Random(4)
    texts = TEXTS + [" ".join(chance.choice(["Haus", "der", "niño,", "x-1", "été."]) for _ in range(chance.randint(1, 700))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(2)
    rows = window_packing.pack(docs, VOCABULARY, room=256).collect()
    tokenizer, read, sequences = Tokenizer.from_file(VOCABULARY), defaultdict(bytes), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(read[r.doc_id]) and len(r.ids) == 4 * r.length > 0
        read[r.doc_id] += r.ids
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id] and r.doc_tokens * 4 == len(read[r.doc_id])
        sequences[r.sequence_id] += r.length
    for k, text in enumerate(texts):
        assert np.frombuffer(read[k], np.uint32).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], text
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())
    assert sum(n < 256 for n in sequences.values()) <= 2 * 8
    assert window_packing.pack(docs.limit(0), VOCABULARY).count() == 0


def test_the_fullest_window_equals_trying_all_multisets():
    chance = random.Random(5)
    for _ in range(300):
        counts = {chance.randint(1, 40): chance.randint(1, 4) for _ in range(4)}
        taken = window_packing.fullest(counts, 50)
        sums = (sum(k * n for k, n in zip(counts, times)) for times in product(*(range(n + 1) for n in counts.values())) if dict(zip(counts, times))[max(counts)])
        assert all(0 < n <= counts[k] for k, n in taken.items()) and taken[max(counts)]
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= 50)


def plain_negatives(rows, positives=5, negatives=10):
    rows = [(i, l, [int(np.floor(256 * x)) for x in v]) for i, l, v in rows if None not in (i, l, v) and all(x is not None and np.isfinite(x) for x in v)]
    for i, label, anchor in (r for r in rows if r[0] % 5 == 0):
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), j, l) for j, l, v in rows if j != i)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [(j, -t) for t, j, l in scored if l != label and -30 * s <= -100 * t <= -90 * s]
            yield from ((i, p, k + 1, j, -s, t) for k, (j, t) in enumerate(fit[:negatives]))


@pytest.mark.parametrize("scale", [1.0, 3e5])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    """Few pairs, small groups and slices, so that many blocks meet; the large scale needs whole numbers beyond doubles."""
    monkeypatch.setattr(angular_negatives, "GROUP", 7)
    monkeypatch.setattr(angular_negatives, "HELD_PAIRS", 40)
    chance = np.random.default_rng(6)
    centres = chance.normal(size=(4, 6))
    rows = [(k, k % 3, [float(x) * scale for x in centres[k % 4] + chance.normal(size=6) * 0.3]) for k in range(150)]
    rows += [(200 + k, k % 2, rows[0][2]) for k in range(12)]  # ties
    rows += [(300, None, rows[0][2]), (305, 1, None), (310, 1, [None] * 6), (315, 1, [float("nan")] * 6), (320, 1, [float("inf")] * 6), (325, 1, [0.0] * 6), (330, 9, rows[3][2])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, score int")
    got = angular_negatives.mine_negatives(table, F.col("vec_id") % 5 == 0)
    found, wanted = sorted(map(tuple, got.collect())), sorted(plain_negatives(rows))
    assert found == wanted and len(wanted) > 100
    if scale == 1:
        assert angular_negatives.mine_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_score_bounds_hold_and_exclude_pairs():
    chance = np.random.default_rng(7)
    made = np.round(np.concatenate([c * 200 + chance.normal(size=(50, 8)) * 4 for c in np.eye(8)[:4]])).astype(np.int64)
    towards = angular_negatives.spread_directions(made.astype(float), 6)
    norms = np.linalg.norm(made, axis=1)
    angles = np.arccos(np.clip(made @ towards.T / norms[:, None], -1, 1))
    rows = angular_negatives.Rows(angular_negatives.pa.table({"vec_id": range(len(made)), "label": [0] * len(made), "vector": made.tolist(), "norm": norms, "angles": angles.tolist()}))
    low, high = angular_negatives.score_bounds(rows, slice(0, None), rows)
    scores = made @ made.T
    assert (low <= scores).all() and (scores <= high).all()
    assert (high < 0.5 * norms[0] ** 2).mean() > 0.5


def plain_trie(talks):
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, who in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(who) - 1) * len(path[-1][1]) if path else 0
    for path, who in members.items():
        ends = ",".join(str(c) for c in who if len(talks[c]) == len(path))
        yield (who[0], len(path), members[path[:-1]][0] if path else None, len(who), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest())


def test_trie_equals_walking_all_prefixes(spark):
    """Conversations of up to 40 turns go through several blocks of columns; many end at the same node."""
    chance = random.Random(8)
    line = [("user" if k % 2 else "assistant", chance.choice(["ja", "né 漢", "", "ok"])) for k in range(40)]
    talks = {c * 300: line[:chance.randint(1, 40)] + [("user", chance.choice("ab"))] * chance.randint(0, 2) for c in range(120)}
    talks |= {-5: line[:8], -600: line[:8], 7: line[:16], 8: line, 9: [], 10: [("", "")]}
    rows = [(c, k or None, role or None, text or None, 1) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    conversations = spark.createDataFrame([(c,) for c in talks], "conv_id long")

    def found(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert found(prefix_trie.build_trie(turns, conversations)) == sorted(plain_trie(talks), key=str)
    del talks[9]
    assert found(prefix_trie.build_trie(turns)) == sorted(plain_trie(talks), key=str)
    assert prefix_trie.build_trie(turns.limit(0)).count() == 0
