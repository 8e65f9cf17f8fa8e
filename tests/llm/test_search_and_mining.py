"""Address verdicts, ranked search and hard negatives against brute force.

All addresses, texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tidewater.llm import hard_negatives, lexical_search, url_filter
from tidewater.llm.url_examples import labelled_urls

RULES = [("allow", "org/"), ("block", "a.org/x/"), ("allow", "a.org/x/y"), ("block", "net/de/"), ("block", "b.net/de/")]
URLS = [
    None,
    "",
    "no address",
    "http://",
    "https://A.ORG/x/1?q=://b.net/de/",
    "http://www.a.org/x/y/2#top",
    "http://nota.org/X/1",
    "ftp://a.org",
    "http://b.net/de/" + "long/" * 5000,
    "http://c.b.net/de?x",
    "http://cb.net/de/\n1",
    "http://ünï.net/dé/\U0001f600",
    "http://b.net/de/1",
    "http://b.net/de/1",
]


def test_urls_are_split_and_longest_rules_win(spark):
    rows = [(i, u, "x", "y", "z") for i, u in enumerate(URLS)]
    pages = spark.createDataFrame(rows, "page_id LONG, url STRING, rule STRING, features STRING, text STRING")
    split = pages.select("page_id", url_filter.host_of(pages.url).alias("host"), url_filter.path_of(pages.url).alias("path"))
    model = url_filter.UrlModel([0.0] * (url_filter.BUCKETS + 1))
    got = {r["page_id"]: r for r in url_filter.judge(split, model, RULES).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        _, _, rest = (url or "").partition("://")
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [
            (len(rule), rule, verdict)
            for verdict, rule in RULES
            if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])
        ]
        _, rule, verdict = max(fits, default=(0, None, "block"))
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, rule, verdict)
    assert url_filter.judge(split.limit(0), model, []).count() == 0


def test_url_model_judges_new_hosts(spark):
    pick = random.Random(9)
    rows = []
    for i in range(200):
        word = pick.choice(["casino", "pills", "adult", "bets", "ads"]) if i % 2 else pick.choice(["maple", "river", "tower", "violin"])
        other = "".join(pick.choices("bdfghklmnprst", k=2)) + pick.choice(["an", "ore", "ist"])
        host = "-".join(pick.sample([word, other], 2))
        rows.append((f"https://{pick.choice(['', 'www.', 'm.'])}{host}.example.{pick.choice(['com', 'net'])}/en/{i}.html", i % 2 == 1))
    urls = spark.createDataFrame(rows, "url STRING, blocked BOOLEAN")
    model = url_filter.train(labelled_urls(spark))
    score = model.blocked(url_filter.host_of(urls.url), url_filter.path_of(urls.url))
    judged = urls.select("blocked", (score >= 0.5).alias("found")).collect()
    assert sum(r["found"] for r in judged if not r["blocked"]) <= 0.05 * 100
    assert sum(r["found"] for r in judged if r["blocked"]) >= 0.7 * 100


def test_url_model_without_examples_is_undecided(spark):
    empty = spark.createDataFrame([(None, True), ("http://a.org/", None)], "url STRING, blocked BOOLEAN")
    model = url_filter.train(empty, steps=2)
    host, path = url_filter.host_of(empty.url), url_filter.path_of(empty.url)
    assert {r[0] for r in empty.select(model.blocked(host, path)).collect()} == {0.5}


def ranked(docs, items, k):
    """The best ``k`` documents of each item, computed one by one."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    counts = [(i, terms(t)) for i, t in docs if i is not None]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, found in counts:
            n = sum(found.values())
            norm = 50 + 50 * n * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                * (10**9 * found[t] // (1000 * found[t] + 20 * norm))
                for t in terms(text)
                if found[t]
            )
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def test_search_finds_the_best_documents(spark, monkeypatch):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcÜñ9", k=pick.randint(1, 3))) for _ in range(60)]
    texts = [pick.choice(" .,\n`{").join(pick.choices(words, k=pick.randint(1, 40))) for _ in range(300)]
    docs = [*enumerate(texts), *((1000 + i, texts[0]) for i in range(40)), (2000, None), (2001, ""), (2002, "ABC " * 9000)]
    docs += [(None, texts[1]), (3, texts[3])]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(1, 12)))) for i in range(12)]
    items += [(50, texts[0]), (51, None), (52, "--"), (53, "absent")]
    table = spark.createDataFrame([(i, t, i, 7) for i, t in docs], "doc_id LONG, text STRING, score LONG, search INT")
    asked = spark.createDataFrame(items, "item_id LONG, text STRING")
    want = ranked(docs, items, 7)
    for block, searches in ((4096, 2000), (16, 5)):
        monkeypatch.setattr(lexical_search, "BLOCK", block)
        monkeypatch.setattr(lexical_search, "SEARCHES", searches)
        got = lexical_search.search(table, asked, k=7).collect()
        assert sorted(map(tuple, got), key=repr) == want
    assert lexical_search.search(table.limit(0), asked).count() == 0
    assert lexical_search.search(table, asked.limit(0)).count() == 0


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(0, 0.3, 24).tolist(), int(draw.integers(0, 3))) for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(60)]  # equal vectors
    odd = [(2000, None, 1), (2001, rows[1][1], None), (2002, [math.nan] * 24, 1), (2003, [None] * 24, 1), (None, rows[1][1], 1)]
    odd += [(2004, [math.inf] + [0.0] * 23, 1), (2005, [], 1), rows[10], rows[10]]
    table = spark.createDataFrame(
        [(*r, 0, "x") for r in rows + odd], "vec_id LONG, embedding ARRAY<FLOAT>, label INT, score INT, cell STRING"
    )
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows}
    whole[2005] = np.zeros(24, int), 1
    want = []
    for anchor in range(0, 3000, 20):
        if anchor not in whole:
            continue
        scores = sorted((-int(whole[anchor][0] @ v), i) for i, (v, _) in whole.items() if i != anchor)
        same = [(-s, i) for s, i in scores if whole[i][1] == whole[anchor][1]][:3]
        for score, positive in same:
            others = [(-s, i) for s, i in scores if whole[i][1] != whole[anchor][1] and 70 * score <= -100 * s <= 100 * score]
            want += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(others[:4], 1)]
    for anchors in (4096, 7):
        monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
        monkeypatch.setattr(hard_negatives, "BANDS", 3)
        got = hard_negatives.hard_negatives(table, table.vec_id % 20 == 0, positives=3, negatives=4, percent=70)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(table.limit(0), table.vec_id % 20 == 0).count() == 0
