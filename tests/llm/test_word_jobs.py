"""Phrases, ranked search and text probabilities against plain versions on small rows."""

from __future__ import annotations

import math
import random
import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trainyard.llm import language_model, lexical_search, phrase_mining

DOCS = "doc_id long, text string, lang string, rank int, item long, word string"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, with marks, repeats, null and empty ones, one very long."""
    r = random.Random(4)
    words = ["The", "of", "new", "york", "ÉTÉ", "x1", "zürich", "a\x1cb", "10"] + [f"w{i}" for i in range(60)]
    text = lambda n: "".join(r.choice(words[:5] if r.random() < 0.6 else words) + r.choice([" ", " ", " ", "\t", ". ", "\n"])
                             for _ in range(n))
    rows = [(i, text(r.randint(0, 60)), r.choice(["en", "de", None])) for i in range(200)]
    rows += [rows[3], (None, text(9), "en"), (7, None, "en"), (8, "", None), (9, "new york city hall " * 3000, "en")]
    return [(i, t, lang, 1, 2, "clash") for i, t, lang in rows]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_phrases_equal_counts_of_all_word_runs(spark, folder, rows):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            run = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(run)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*(run[i:] for i in range(size)), strict=False))
    expected = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        hidden = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        best = sorted((-min(2_000_000 * a // (f[p[:k]] + f[p[k:]]) for k in range(1, len(p))), -a, " ".join(p).encode())
                      for p, a in frequent.items() if p not in hidden)
        expected += [(lang, i + 1, p.decode(), -a, words[lang], -s) for i, (s, a, p) in enumerate(best[:50])]
    found = phrase_mining.collocations(spark.createDataFrame(rows, DOCS), folder, top=50)
    assert expected and sorted(tuple(r) for r in found.drop("l", "r").collect()) == sorted(expected)


def test_shard_index_extends_phrases_on_both_sides():
    ids = np.array([random.Random(1).choice([0, 1, 2, 3]) for _ in range(500)] + [0], np.int32)
    index = phrase_mining.ShardIndex(ids)
    pairs = index.extend(*index.words(), right=True)
    for right in (True, False):
        grown, _, sizes = index.extend(*pairs, right=right)
        expected = Counter(t for t in zip(ids.tolist(), ids[1:].tolist(), ids[2:].tolist(), strict=False) if 0 not in t)
        assert {tuple(p): n for p, n in zip(grown.tolist(), sizes.tolist(), strict=True)} == expected


def test_search_equals_scoring_every_document(spark, folder, rows):
    terms = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered(text))
    docs = [(r[0], Counter(terms(r[1]))) for r in rows if terms(r[1])]
    n, length = len(docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    items = [(1, "The new york of w3 w4 w5, w3!"), (2, "zürich w9"), (2, "W11 été w12"), (3, None), (4, "unheard")]
    expected = []
    for item, text in items:
        scores = []
        for doc, c in docs:
            m = 10 + 90 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            scores += [(-score, doc is not None, doc or 0)] if score else []
        expected += [(item, i + 1, d if known else None, -s) for i, (s, known, d) in enumerate(sorted(scores)[:10])]
    found = lexical_search.search(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"),
                                  folder)
    assert Counter(tuple(r) for r in found.collect()) == Counter(expected)


def test_pair_bounds_never_lose_a_document():
    r = np.random.default_rng(3)
    for _ in range(50):
        lists = {str(t): (np.sort(r.choice(300, size, replace=False)), r.integers(1, 1000, size))
                 for t, size in enumerate(r.integers(1, 200, 6))}
        shard = lexical_search.ShardLists(lists, 300, 5)
        terms = sorted(lists, key=lambda t: len(lists[t][0]))
        for pair in zip(terms, terms[1:], strict=False):
            shard.intersect(*pair)
        total = np.zeros(300, np.int64)
        for places, impacts in lists.values():
            total[places] += impacts
        assert sorted(shard.search(terms)[1])[-5:] == sorted(total[total > 0])[-5:]


def test_probabilities_equal_a_plain_backoff_model_and_add_up(spark, folder, rows):
    trains = lambda i: i is not None and i % 4 != 1
    texts = [(r[0], re.findall("[^ \t-\r]+", lowered(r[1])) + [None]) for r in rows]
    words, pairs = Counter(), Counter()
    for i, t in texts:
        if trains(i):
            words.update(t)
            pairs.update(zip([None, *t], t, strict=False))
    rare = lambda c: [sum(n == r for n in c.values()) for r in range(1, 7)]
    single = language_model.WordModel(words.total(), len(words), rare(words))
    alone = lambda w: float(single.probability(np.array([words[w]]))[0])
    assert math.isclose(sum(map(alone, words)) + alone("unheard"), 1)
    kept = language_model.discounts(rare(pairs))
    followers = defaultdict(dict)
    for (v, w), n in pairs.items():
        followers[v][w] = n * kept[n] if n <= 5 else n
    mass = {v: words[v] + all(pairs[v, w] > 5 for w in f) for v, f in followers.items()}
    back = {v: (1 - sum(f.values()) / mass[v]) / (1 - sum(map(alone, f))) for v, f in followers.items()}
    after = lambda v, w: followers[v][w] / mass[v] if pairs[v, w] else back.get(v, 1) * alone(w)
    for v in list(followers):
        assert math.isclose(sum(after(v, w) for w in words) + after(v, "unheard"), 1)

    expected = sorted((i or 0, len(t), sum(words[w] > 0 for w in t),
                       round(sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in t), 4),
                       round(sum(math.log10(after(v, w)) for v, w in zip([None, *t], t, strict=False)), 4)) for i, t in texts)
    found = language_model.score_texts(spark.createDataFrame(rows, DOCS), F.expr("doc_id % 4 != 1"), folder).collect()
    assert {r["train_tokens"] for r in found} == {words.total()}
    found = sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 4), round(r["score"], 4))
                   for r in found)
    assert np.allclose(found, expected, atol=2e-4)


def test_empty_tables_give_no_rows(spark, folder):
    none = spark.createDataFrame([], DOCS)
    assert phrase_mining.collocations(none, folder + "a").count() == 0
    assert language_model.score_texts(none, F.lit(True), folder + "b").count() == 0
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.search(none, items, folder + "c").count() == 0
