"""Search, URL filtering and importance resampling against plain Python. All texts and addresses are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hourcast.llm import resampling, search, url_reputation

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, `a.b` int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def made():
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdeÉé1") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    common = ["the", "of", "And"]

    def prose(n):
        return "".join(rng.choice(common if rng.random() < 0.4 else vocabulary) + rng.choice([" ", " ", ", ", "\n"]) for _ in range(n))

    texts = [prose(rng.randint(0, 90)) for _ in range(150)] + [None, "", " \n ", prose(5000), "the " * 400, "z" * 5000]
    copies = [texts[3]] * 20
    rows = [(i * 7 % 1000, t, "clash", 1) for i, t in enumerate(texts + copies)]
    return rows + [rows[3]], [(i, prose(15)) for i in range(8)] + [(8, None), (9, "unheard"), (10, texts[3]), (10, "extra bc"), (None, "the of")]


@pytest.fixture(scope="module")
def docs(spark, made):
    return spark.createDataFrame(made[0], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def queries(spark, made):
    return spark.createDataFrame(made[1], "item_id long, text string")


def expected_search(rows, items, top):
    counts = [(doc, Counter(TERM.findall(lower(text)))) for doc, text, *_ in rows]
    n, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    terms = defaultdict(set)
    for item, text in items:
        terms[item] |= set(TERM.findall(lower(text)))
    out = []
    for item, wanted in terms.items():
        scores = []
        for doc, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if t in c)
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return out


def as_set(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x) for x in r))


@pytest.mark.parametrize("limits", [(4096, 1 << 20, 64), (4, 300, 2)])
def test_search_finds_the_highest_scores(docs, queries, made, monkeypatch, limits):
    for name, value in zip(("QUERIES", "POSTINGS", "STEP"), limits, strict=True):
        monkeypatch.setattr(search, name, value)
    assert as_set(search.ranked_search(docs, queries).collect()) == as_set(expected_search(*made, 10))


def test_search_of_nothing(docs, queries):
    assert search.ranked_search(docs.limit(0), queries).count() == 0
    assert search.ranked_search(docs, queries.limit(0)).count() == 0


def test_range_maxima_skip_most_documents(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(4)
    impacts = rng.integers(1, 100, 20_000)
    impacts[777] = 5_000
    lists = search.PostingLists(np.zeros(20_000, int), np.arange(20_000), impacts, 1, 20_000)
    looked = []
    highest = lists.highest
    monkeypatch.setattr(lists, "highest", lambda left, right: looked.append(len(left)) or highest(left, right))
    assert lists.best(np.array([0]), 1, 1) == [(-5_000, 777)]
    assert sum(looked) <= 3


RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def test_urls_are_split_and_ruled(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "x://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "x://sub.example.com/de/1/": ("sub.example.com", "/de/1/", "example.com/de/", "block"),
        "x://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://planet": ("planet", "", None, "allow"), "http://a.net": ("a.net", "", None, "allow"),
        "http://ÉX.org?u=http://b.net/": ("Éx.org", "", None, "allow"), "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://a.org\n/fr/": ("a.org\n", "/fr/", None, "allow"),
        "x" * 200_000 + "://a.org/fr/z": ("a.org", "/fr/z", "org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(u, "clash", 1) for u in cases] * 2, "url string, host string, `a.b` int")
    nothing = spark.createDataFrame([], "url string, good int")
    got = url_reputation.judge_urls(pages, nothing, RULES).select("row.url", "host", "path", "rule", "verdict").collect()
    assert as_set(got) == as_set([(u, *rest) for u, rest in cases.items()] * 2)
    assert url_reputation.judge_urls(pages.limit(0), nothing, RULES).count() == 0


def test_reputation_shrinks_towards_the_domain(spark):
    seen = {"bad.spam.com": (0, 40), "worse.spam.com": (1, 60), "new.spam.com": (0, 1), "good.fine.com": (45, 50), "old.fine.com": (28, 30),
            "young.fine.com": (0, 1), "shop.fine.co.uk": (9, 10)}
    rows = [(f"http://{host}/{i}", int(i < good)) for host, (good, n) in seen.items() for i in range(n)]
    outcomes = spark.createDataFrame([*rows, ("http://new.spam.com/", None)], "url string, good int")
    pages = spark.createDataFrame([(f"http://{host}/x",) for host in [*seen, "unseen.spam.com", "unseen.fine.com"]], "url string")
    got = {row["host"]: row for row in url_reputation.judge_urls(pages, outcomes).collect()}
    assert {host for host, row in got.items() if row["verdict"] == "block"} >= {"bad.spam.com", "worse.spam.com"}
    assert all(got[host]["verdict"] == "allow" for host in got if "fine" in host)
    assert got["new.spam.com"]["reputation"] < got["young.fine.com"]["reputation"]
    assert 0 < got["unseen.spam.com"]["reputation"] < got["unseen.fine.com"]["reputation"] < 1
    assert abs(got["good.fine.com"]["reputation"] - 0.9) < 0.05


def plain_counts(texts, longest, buckets):
    out = Counter()
    for text in texts:
        words = WORD.findall(lower(text))
        out.update(zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_features_of_equal_lines_count_for_each_occurrence(docs, made, longest):
    got = dict(resampling.feature_counts(docs, longest, 500).collect())
    assert got == plain_counts([row[1] for row in made[0]], longest, 500)


def test_draw_follows_the_scores(spark, docs, queries, made):
    own, target = (plain_counts([row[1] for row in rows], 1, 10_000) for rows in made)
    total, wanted = own.total() + 10_000, target.total() + 10_000
    scored = []
    for doc, text, *_ in made[0]:
        words = WORD.findall(lower(text))
        gains = [math.floor(1000 * math.log((target[b] + 1) * total / ((own[b] + 1) * wanted)))
                 for b in (zlib.crc32(w.encode()) % 10_000 for w in words)]
        weight = math.floor(Fraction(sum(gains), len(gains))) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        scored.append((doc, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((row for row in scored if row[1] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = able[:len(able) * 40 // 100]
    weighted = resampling.importance(docs, queries).select("row.doc_id", "n_words", "n_features", "weight")
    got = resampling.draw(weighted, "doc_id", percent=40)
    assert as_set(got.select("doc_id", "n_features", "weight", "score").collect()) == as_set(scored)
    ranked = got.where("rank is not null").orderBy("rank").select("doc_id", "rank").collect()
    assert [tuple(row) for row in ranked] == [(row[0], i) for i, row in enumerate(drawn, 1)]
    assert resampling.draw(weighted.limit(0), "doc_id", 40).where(F.col("rank").isNotNull()).count() == 0
