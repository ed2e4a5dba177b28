"""Passage search, ranked search and repeated runs against plain versions on small made-up rows."""

import collections
import itertools
import math
import random

import numpy as np
import pytest

from docflat.llm import decontamination, lexical_search, periodic_runs, word_index

SCHEMA = "doc_id long, text string, segment string, item long"
ITEMS = "item_id long, text string, row string"


def docs(spark, rows):
    """Rows ``(doc_id, text)`` with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    common = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(common, k=rng.randint(1, 60)))) for i in range(150)]
    rows += [rows[3], rows[3], (None, rows[5][1]), (200, None), (201, ""), (202, "..."), (203, "Élan w1 W2-w3 " * 300), (204, "w7 " * 70_000)]
    return rows


def joined(text):
    return [word.decode() for word in word_index.words((text or "").encode())]


def test_words_keep_digits_letters_and_characters_beyond_ascii():
    assert joined("Ab-c_9 É\x00x　y") == ["ab", "c", "9", "É", "x　y"]


def test_passages_match_a_plain_search(spark, corpus):
    rng = random.Random(4)
    items = [(i, " ".join(joined(rng.choice(corpus[:150])[1])[k:k + 14])) for i in range(12) for k in [rng.randint(0, 20)]]
    items += [items[0], (50, "w3 w4"), (None, "w5 w6"), (51, None), (52, "!"), (53, " ".join(["w7"] * 12)), (0, "w8 w9")]
    phrases = collections.defaultdict(set)
    for item, text in items:
        words = joined(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[i:i + 10])].add(item)
    want = []
    for doc_id, text in corpus:
        words, hit, found = joined(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(words) - size + 1):
                if named := phrases.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= named
        want.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    got = decontamination.contamination(docs(spark, corpus), spark.createDataFrame([(*r, "r") for r in items], ITEMS)).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in got)


def test_a_passage_with_a_word_put_in_is_near(spark):
    words = [f"p{i}" for i in range(10)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:5], "new", *words[5:]])), (3, " ".join([*words[:5], "new", *words[6:]]))]
    got = decontamination.contamination(docs(spark, rows), spark.createDataFrame([(1, " ".join(words), "r")], ITEMS)).collect()
    assert {r.doc_id: (r.n_hit, r.n_near > 0) for r in got} == {1: (10, False), 2: (0, True), 3: (0, False)}


def test_blocks_of_phrases_and_items_give_the_same(spark, corpus, monkeypatch):
    items = spark.createDataFrame([(i, text, "r") for i, text in corpus[:20]], ITEMS)
    table = docs(spark, corpus[:60])
    whole = (sorted(map(str, decontamination.contamination(table, items).collect())), sorted(map(str, lexical_search.search(table, items).collect())))
    monkeypatch.setattr(decontamination, "BLOCK", 100)
    monkeypatch.setattr(lexical_search, "BLOCK", 7)
    assert whole == (sorted(map(str, decontamination.contamination(table, items).collect())), sorted(map(str, lexical_search.search(table, items).collect())))


def test_ranking_matches_full_scores(spark, corpus):
    items = [(i, text) for i, (_, text) in enumerate(corpus[:15])] + [(30, "nowhere"), (31, None), (32, "w1"), (32, "w1"), (32, "w2 Élan")]
    counts = [(doc_id, collections.Counter(joined(text))) for doc_id, text in [*corpus, (205, "w1 w2")]]
    held = [c for _, c in counts if c]
    n, total = len(held), sum(c.total() for c in held)
    holding = collections.Counter(itertools.chain.from_iterable(held))
    want = []
    for item, text in {*items}:
        scores = []
        for doc_id, c in counts:
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * n // total))) for t in set(joined(text)) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        want += [(item, rank, None if no_id else doc_id, -score) for rank, (score, no_id, doc_id) in enumerate(sorted(scores)[:10], 1)]
    # In one partition the long text opens a segment of its own, so best documents carry over.
    got = lexical_search.search(docs(spark, [*corpus, (205, "w1 w2")]).coalesce(1), spark.createDataFrame([(*r, "r") for r in items], ITEMS))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got.collect())


def test_operators_take_empty_tables(spark):
    none, items = docs(spark, []), spark.createDataFrame([(1, "w1 w2", "r")], ITEMS)
    assert decontamination.contamination(none, items).count() == lexical_search.search(none, items).count() == periodic_runs.find(none).count() == 0
    some = docs(spark, [(1, "w1 w2")])
    assert [r.n_hit for r in decontamination.contamination(some, items.limit(0)).collect()] == [0]
    assert lexical_search.search(some, items.limit(0)).count() == 0


def plain_runs(words):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            size = at + period - start
            if size >= 2 * period and not any(period % q == 0 and s <= start and start + size <= s + n for s, n, q in found):
                found.add((start, size, period))
            at += 1
    return found


def test_runs_match_a_plain_search():
    rng = random.Random(6)
    for _ in range(600):
        texts = [[rng.randrange(letters) for _ in range(rng.randrange(30))] for letters in (1, 2, 3, 6)]
        sizes = np.array(list(map(len, texts)))
        symbols = np.array([word + 10 * k for k, text in enumerate(texts) for word in text], np.int64)
        got = periodic_runs.runs(symbols, np.cumsum(sizes) - sizes)
        assert [sorted(got.get(k, ())) for k in range(4)] == [sorted(plain_runs(text)) for text in texts]


def test_runs_of_odd_texts(spark):
    rows = [(1, "a b " * 4 + "c"), (2, None), (3, ""), (None, "x x x x x x"), (4, "x x x x x"), (5, "a b c " * 20_000), (1, "a b " * 4 + "c")]
    got = periodic_runs.find(docs(spark, rows)).collect()
    assert sorted(str(tuple(r)[:6]) for r in got) == sorted(map(str, [
        (1, 1, 0, 8, 2, 4000), (1, 1, 0, 8, 2, 4000), (2, 0, *[None] * 4), (3, 0, *[None] * 4), (None, 1, 0, 6, 1, 6000),
        (4, 0, *[None] * 4), (5, 1, 0, 60_000, 3, 20_000_000)]))
    assert len({r.collapsed_sha256 for r in got if r.doc_id in (2, 3)}) == 1
