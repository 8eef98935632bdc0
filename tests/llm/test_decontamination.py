"""Benchmark passages against a plain search of every window."""

from __future__ import annotations

import random
import re

import pytest

from weft.llm.decontamination import benchmark_hits

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(doc, items, window):
    have = words(doc)
    hit, found = set(), set()
    for item_id, text in items:
        want = words(text)
        n = min(window, len(want))
        for w in {tuple(want[i:i + n]) for i in range(len(want) - n + 1)} if want else ():
            for i in range(len(have) - n + 1):
                if tuple(have[i:i + n]) == w:
                    hit.update(range(i, i + n))
                    found |= {str(item_id)} - {"None"}
    return len(have), len(hit), len(found), sorted(found)


def check(spark, docs, items, window):
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, item_id int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in benchmark_hits(df, bench, window).collect()]
    want = [(i, *plain_hits(t, items, window)) for i, t in docs]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    return want


@pytest.mark.parametrize("window", [4, 10])
def test_planted_passages(spark, window):
    # made-up texts over few words, so that windows repeat, overlap and almost occur
    rng = random.Random(window)
    text = lambda n: " ".join(rng.choice(["a", "B", "c1", "été", "d-e", "F."]) for _ in range(n))
    items = [(i, text(rng.choice([3, 12, 30]))) for i in range(12)] + [(3, "a B"), (None, text(15)), (40, None), (41, "?!")]
    items.append((50, items[0][1]))
    docs = []
    for i in range(60):
        planted = rng.choice([t for _, t in items if t])
        docs.append((i, f"{text(rng.randint(0, 30))} {planted.upper() if i % 2 else planted} {text(5)}"))
    docs += [(100, None), (101, ""), (102, "..."), (None, docs[1][1]), (1, docs[2][1]), docs[5], docs[5],
             (103, (items[2][1] + " ") * 300)]
    want = check(spark, docs, items, window)
    assert sum(w[2] > 0 for w in want) > 20


def test_no_items_and_no_documents(spark):
    check(spark, [(1, "a b"), (2, None)], [], 10)
    check(spark, [], [(1, "a b")], 10)


def test_tables(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    check(spark, docs, items, 10)
