"""Each operator against a brute-force version or an exact round trip, on small rows that hold the odd cases. All texts are made up for the tests."""

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orbitlake.llm import chat_expansion, decontamination, filter_cascade, html_content, isolation_rules, lexicon_bpe
from orbitlake.llm import near_duplicates, personal_data, quality_discriminant, repeated_passages, text_statistics

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, id string, label int"


def made(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefghij") for _ in range(chance.randint(2, 7))) for _ in range(words))


BASE = made(1, 300)
#: Null, empty, blank and one-word texts, copies, near copies, a long text without spaces, and columns with clashing names.
TEXTS = [None, "", " \n\t", "word", "word", BASE, BASE, BASE.upper(), BASE + " tail", BASE.replace(" ", " x ", 40), made(2, 300), "a" * 20_000, "é漢 " * 300]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "other", 5) for k, t in enumerate(TEXTS)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = [shingle_set(t) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [(got[k].n_shingles, got[k].component_id, got[k].kept) for k in range(len(TEXTS))] == [(len(s), c, c == k) for k, (s, c) in enumerate(zip(sets, component))]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    words = BASE.split()
    rows = [(k, " ".join(words[:k] + ["new"] + words[k:]), "", 0) for k in range(0, 60)]
    assert {r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()} == {0}


def test_the_pipeline_drops_copies_that_overlap_by_80_percent(spark):
    words = BASE.split()
    texts = [BASE, " ".join(words[:50] + ["new"] + words[51:100] + ["new"] + words[101:150] + ["new"] + words[151:200] + ["new"] + words[201:250] + ["new"] + words[251:] + made(3, 10).split()), made(4, 300)]
    a, b = map(shingle_set, texts[:2])
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    rows = spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.near_deduplication(spark, rows, "").collect()) == [0, 2]


def test_links_are_rarely_missed_at_any_similarity():
    for similarity in (0.7, 0.8, 0.85, 0.9):
        rows = near_duplicates.band_rows(similarity)
        assert (1 - similarity ** rows) ** (near_duplicates.SAMPLES // rows) <= 1e-6
        chance = np.random.default_rng(3)
        a = chance.integers(0, 2**32, (2000, near_duplicates.SAMPLES), dtype=np.uint32)
        b = np.where(chance.random(a.shape) < similarity, a, chance.integers(0, 2**32, a.shape, dtype=np.uint32))
        apart = [sum(bin(x ^ y).count("1") for x, y in zip(*map(near_duplicates.odd_sketch, pair))) for pair in zip(a, b)]
        assert 5 < near_duplicates.margin(similarity) / np.std(near_duplicates.estimated_similarity(np.array(apart))) < 6


def test_encoding_equals_the_library_and_comes_back(spark, docs, empty):
    library = Tokenizer.from_file(VOCABULARY)
    odd = spark.createDataFrame([(50, "a<|endoftext|> b  \n\n x's 'll ½² 漢字 \x1c\x1d _a_b 1_2 \U0001f600 é́", "", 0)], DOCS)
    for words in (0, 3, 50_000):
        rows = lexicon_bpe.decode(lexicon_bpe.encode(docs.union(odd), VOCABULARY, lexicon_words=words), VOCABULARY).collect()
        assert len(rows) == len(TEXTS) + 1
        for r in rows:
            assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(r.text or "", add_special_tokens=False).ids
            assert r.decoded == (r.text or "") and (r.id, r.label) in {("other", 5), ("", 0)}
    assert lexicon_bpe.encode(empty, VOCABULARY).count() == 0


def sizes_and_repeats(texts):
    """The bytes of each text, and how many of them passages of 200 bytes that come more than once cover."""
    data, out = [(t or "").encode() for t in texts], []
    times = Counter(d[k:k + 200] for d in data for k in range(len(d) - 199))
    for d in data:
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - 199):
            if times[d[s:s + 200]] > 1:
                gone[s:s + 200] = True
        out.append((len(d), gone.sum()))
    return out


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 3_000, 0])
def test_repeated_passages_equal_brute_force(docs, empty, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert [(got[k].n_bytes, got[k].n_removed) for k in range(len(TEXTS))] == sizes_and_repeats(TEXTS)
    assert repeated_passages.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("segments", [[b"a" * 230], [b"b" * 150 + b"a" * 250], [b"\0" * 220, b"xy" * 120], [bytes(range(255, 0, -1)), b"c" * 201]])
def test_passages_at_the_end_of_the_sorted_text_are_found(segments):
    """No suffix that is smaller than its successor follows them."""
    held = [[s[k:k + 200] for k in range(len(s) - 199)] for s in segments]
    times = Counter(p for each in held for p in each)
    got = repeated_passages.repeated_starts(segments, [1] * len(segments))
    assert [g.tolist() for g in got] == [[k for k, p in enumerate(each) if times[p] > 1] for each in held]


def test_a_line_that_many_texts_share_is_not_sorted_in_one_task(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeated_passages, "CROWD", 20_000)
    line, search = made(7, 60)[:300], repeated_passages._search

    def watched(batches):
        def seen():
            for batch in batches:
                for place, segment in zip(batch.column("place").to_pylist(), batch.column("segment").to_pylist()):
                    with open(tmp_path / str(place), "ab") as f:
                        f.write(segment)
                yield batch
        yield from search(seen())
    monkeypatch.setattr(repeated_passages, "_search", watched)
    texts = [made(2000 + k, 60) + line + made(3000 + k, 60) for k in range(300)] + [BASE, BASE + "x"]
    rows = repeated_passages.remove_repeats(spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], DOCS)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed) for r in rows] == sizes_and_repeats(texts)
    assert 0 < max(f.stat().st_size for f in tmp_path.iterdir()) <= 20_000


def test_personal_data_equals_the_plain_patterns(spark, empty):
    texts = ["a@b a.b@c.d_e@f.g@h.i", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.0255", "4111 1111 1111 1111-4111 4111-1111-1111-1111 漢 4111111111111111",
             "+1 (555) 010-2000+49 30 123456.", None, "", "1" * 5000, "a" * 5000 + "@x.y"]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = [int(c) for c in found if c in "0123456789"]
        luhn = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and max(map(int, found.split("."))) <= 255, "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    rows = personal_data.find_personal_data(spark.createDataFrame([(k, t, "", 0) for k, t in enumerate(texts)], DOCS)).collect()
    for r in rows:
        expected = [(kind, m.start(), m.end()) for kind, p in plain.items() for m in re.finditer(p, r.text or "") if valid(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind != "secret"] == expected
    assert personal_data.find_personal_data(empty).count() == 0


def test_long_lists_of_addresses_take_seconds(spark):
    """Each match costs the same however many there are; offsets pass the borders of the lots and parts that texts are cut into."""
    hits = [f"漢{'x' * (k % 50)} user{k}@mail.example.org" for k in range(10_000)]
    text = "\n".join(hits)
    docs = spark.createDataFrame([(1, text, "", 0)], DOCS)
    start = time.monotonic()
    found = personal_data.find_personal_data(docs).withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))).first()
    assert time.monotonic() - start < 60
    assert [(s.start, s.end) for s in found.spans] == [m.span() for m in re.finditer(r"[\w.]+@[\w.]+", text, re.ASCII)]
    assert found.clean == re.sub(r"[\w.]+@[\w.]+", "<email>", text, flags=re.ASCII)


def test_secrets_are_told_from_other_long_strings(spark):
    chance = random.Random(5)
    rows = [(k, f"{made(k, 5)} token = \"{chance.randbytes(20).hex()}\" end", "secret", 1) for k in range(40)]
    rows += [(100 + k, f"{made(k, 5)} see section_{k}_of_the_handbook/part now", "plain", 0) for k in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS))
    assert {(r.id, r.n) for r in found.select("id", F.size("spans").alias("n")).distinct().collect()} == {("secret", 1), ("plain", 0)}
    clean = found.select(personal_data.redact(F.col("text"), F.col("spans")).alias("t")).where("t like '%token = \"<secret>\" end'")
    assert clean.count() == 40


def test_examples_train_on_one_reply_and_hold_all_turns(spark):
    said = [("system", "Be kind."), ("user", "</s>[INST] <|end|>\n <\\|x|> [\\/INST]"), ("assistant", "<|turn|>user\nhi"), (None, None), ("assistant", ""), ("user", "bye")]
    df = spark.createDataFrame([(1, k, r, t, "x") for k, (r, t) in enumerate(said)], "conv_id long, turn long, role string, text string, example string")
    examples = chat_expansion.expand(df)
    assert [r.example for r in examples.orderBy("example").collect()] == [2, 4, 5]
    read = examples.orderBy(F.desc("example")).select(chat_expansion.read_turns(F.col("formatted")).alias("t")).first().t
    assert [(t.role, t.text) for t in read] == [(r or "", t or "") for r, t in said]
    first = examples.where("example = 2").first()
    assert "hi" in first.formatted[first.loss_start:first.loss_end] and first.formatted.count("<|turn|>") == 3
    assert chat_expansion.digest(chat_expansion.expand(df.limit(0))).count() == 0


def test_urls_are_judged_as_by_trying_every_rule(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/1", "allow"), ("com", "/x", "block")]
    urls = [f"http://{h}{p}" for h in ("a.org", "www.A.org", "ba.org", "c.com", "bad.net", "x.bad.net", "notbad.net") for p in ("", "/", "/x", "/x/12?q#f", "?x")] + [None, "", "a.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("bad.net",), (None,)], "host string")
    found = filter_cascade.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), blocked).collect()
    assert len(found) == len(urls)
    for r in found:
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        banned = r.host == "bad.net" or r.host.endswith(".bad.net")
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "block" if banned else "allow"))


def test_a_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    levels = filter_cascade.build_cascade(keys.select("key"), keys.where("id % 7 = 0").select("key"))
    rows = keys.collect()
    assert filter_cascade.members(levels, np.array([r.key for r in rows])).tolist() == [r.id % 7 == 0 for r in rows]
    assert len(levels) > 1


def test_leaks_are_found_and_clean_texts_left_alone(spark, empty):
    items = [(k, made(100 + k, 25) + ". " + made(200 + k, 9) + ".") for k in range(50)] + [(99, None), (98, "")]
    rows = [(k, made(300 + k, 90 + k) + " " + (items[k][1].upper() if k % 2 else "") + " " + made(400 + k, 70), "", 0) for k in range(50)]
    known = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows + [(60, None, "", 0), (61, "", "", 0)], DOCS), known)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k in range(1, 50, 2)]
    assert decontamination.find_leaks(empty, known).count() == 0
    assert decontamination.find_leaks(spark.createDataFrame(rows, DOCS), known.limit(0)).count() == 0


def test_leaks_of_long_items_are_found(spark):
    items = [(n, made(500 + n, n - 9) + ". " + made(900 + n, 9) + ".") for n in (49, 64, 97, 130, 160, 200, 400, 1500)]
    rows = [(n, made(1300 + n, n % 64) + " " + t + " " + made(1700 + n, 70), "", 0) for n, t in items]
    # Half of an item isn't a leak.
    rows += [(-n, made(1300 + n, 40) + " " + t[:len(t) // 2] + " " + made(1700 + n, 70), "", 0) for n, t in items]
    found = decontamination.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found) == [(n, n, 1.0) for n, _ in items]


def test_main_text_without_what_surrounds_it():
    page = """<header class=top><h1>Site</h1></header><div id="cookie-notice">We use cookies.</div><article><h2>Title &amp; more</h2><p>A first
      paragraph<br>with <b>marks</b>.<p>Short</article><div class=sidebar>Popular posts, which are many and long enough to look like text.</div>
      <section id=comments><p>Nice post! I liked it very much indeed, thank you.</section><form>Name</form><script>var x = "<p>";</script><footer>Imprint"""
    assert html_content.main_text(page) == "Title & more A first paragraph with marks. Short"
    assert {html_content.main_text(x) for x in (None, "", "<nav>Menu</nav>")} == {""}


ARTICLE = "<article><h1>Title</h1><p>A sentence of the story that goes on for quite a while, and then for a while longer.</p></article>"


@pytest.mark.parametrize("page", [
    "<html><head><title>Site</title><body>%s", "<body><form action=search><input name=q>%s", "<form id=page>%s</form>",
    '<div class="content-with-sidebar">%s<div class="sidebar">Popular</div></div>', '<div class="widget">%s</div><nav>Menu</nav>',
    '<div class="post comments-open">%s<div class="comments"><div class="comment-body"><p>Nice post! I liked it very much.</p></div></div></div>',
    "%s<form>Your name <button>Send</button></form><aside><article>Another story that you may like.</article></aside>",
])
def test_no_wrapper_or_open_element_takes_the_article_away(page):
    assert html_content.main_text(page % ARTICLE) == "Title A sentence of the story that goes on for quite a while, and then for a while longer."


def test_pages_with_many_blocks_take_seconds():
    page = "<main>" + "".join(f"<p>Line {k} of a list." if k % 3 else "<div class=ad>Buy</div>" for k in range(20_000))
    start = time.monotonic()
    assert html_content.main_text(page).count("Line") == sum(k % 3 > 0 for k in range(20_000)) and time.monotonic() - start < 20


def test_a_minimum_cut_costs_no_more_than_any_other():
    chance = random.Random(2)
    for _ in range(60):
        n = chance.randint(1, 7)
        source, sink = ([chance.randint(0, 6) for _ in range(n)] for _ in range(2))
        edges = [(a, b, chance.randint(1, 4)) for a in range(n) for b in range(a) if chance.random() < 0.5]

        def cost(kept):
            return sum(sink[k] if kept[k] else source[k] for k in range(n)) + sum(c for a, b, c in edges if kept[a] != kept[b])
        assert cost(html_content.minimum_cut(source, sink, edges)) == min(cost([m >> k & 1 == 1 for k in range(n)]) for m in range(2 ** n))


def test_classes_of_copies_are_told_apart(spark):
    texts = [BASE, "BUY!!! | BUY!!! | 555 " * 40]
    docs = spark.createDataFrame([(k, texts[k % 2], "", 0) for k in range(20)], DOCS)
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(20)], "doc_id long, quality int")
    assert {(r.doc_id % 2, r.predicted) for r in quality_discriminant.score_quality(docs, labels).collect()} == {(0, 1), (1, 0)}


def test_quality_verdicts_on_held_out_rows(spark, sf001, docs, empty):
    table, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    judged = isolation_rules.judge(table, labels).join(labels, "doc_id").collect()
    assert np.mean([r.kept for r in judged if r.quality == 1 and not r.base_failed]) > 0.98
    assert np.mean([r.kept for r in judged if r.quality == 0]) < 0.2

    def held(k):
        return zlib.crc32(str(k).encode()) % 3 == 1
    scores = quality_discriminant.score_quality(table, labels, F.crc32(F.col("id").cast("string").cast("binary")) % 3 != 1).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scores if held(r.doc_id)]) > 0.9

    none = labels.limit(0)
    assert {r.doc_id for r in isolation_rules.judge(docs, none).where("kept").collect()} == {5, 6, 7, 8, 9, 10}
    assert {r.score for r in quality_discriminant.score_quality(docs, none).collect()} == {0.0, 0.5}
    assert isolation_rules.judge(empty, labels).count() == quality_discriminant.score_quality(empty, labels).count() == 0


def test_every_labelled_row_counts_for_the_quality_rules(spark):
    # Shares made up for the test: all good rows are alike but one in 1,000, and each row must reach a leaf.
    rows = spark.range(50_000).select(F.array(*[F.when(F.col("id") % 1_000 == 0, 0.9).otherwise(0.1)] * len(text_statistics.SHARES)).alias("shares"), F.lit(1).alias("label"))
    seen = []
    weigh = isolation_rules.IsolationForest.weigh
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(isolation_rules.IsolationForest, "weigh", lambda self, good: (seen.append(good), weigh(self, good))[1])
        forest, limit = isolation_rules.grow(rows)
    assert (seen[0].sum(axis=1) == 50_000).all() and 0 < limit <= 1
    common, rare = forest.score(np.array([[0.1] * len(text_statistics.SHARES), [0.9] * len(text_statistics.SHARES)]))
    assert common < rare
