"""Phrases against a plain count of every run of words."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from weft.llm.phrases import phrase_collocations


def plain_phrases(rows, min_count, k, most_words=5):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, most_words + 1)
                          for i in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    covered = Counter()
    for (lang, words), a in found.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                covered[lang, words[i:i + n]] = max(a, covered[lang, words[i:i + n]])
    out = []
    for (lang, words), a in found.items():
        if covered[lang, words] >= a:
            continue
        score, _, left, right = min((1000 * a * total[lang] // (left * right), cut, left, right)
                                    for cut in range(1, len(words))
                                    for left, right in [(counts[lang, words[:cut]], counts[lang, words[cut:]])])
        out.append((lang, " ".join(words), a, left, right, total[lang], score))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    ranked = []
    for row in out:
        ranks[row[0]] += 1
        if ranks[row[0]] <= k:
            ranked.append((row[0], ranks[row[0]], *row[1:]))
    return ranked


def _found(df, **options):
    return sorted(tuple(r) for r in phrase_collocations(df, **options).collect())


@pytest.mark.parametrize("min_count, k", [(2, 2000), (3, 4)])
def test_odd_texts(spark, min_count, k):
    # made-up texts: repeats, pieces of one word, tabs, odd spaces and a shared prefix
    rows = [("The cat sat. the CAT sat, the cat ran", "en"), ("the cat\tsat  down\x0bthe cat sat down", "en"),
            ("a a a a a a a", None), ("a a a", "und"), (None, "en"), ("", None), ("...", "en"),
            ("É é É é É é x É é", "fr"), ("the cat sat", "fr"), ("the cat sat", "fr"),
            ("one two three four five six. " * 40, "en"), ("x" * 5000 + " y " + "x" * 5000 + " y", "en")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    assert _found(df, min_count=min_count, k=k) == sorted(plain_phrases(rows, min_count, k))


def test_documents(spark, sf001):
    df = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.text, r.lang) for r in df.collect()]
    found = _found(df, min_count=40)
    assert len(found) > 50 and found == sorted(plain_phrases(rows, 40, 2000))


def test_empty_table(spark):
    assert _found(spark.createDataFrame([], "doc_id long, text string, lang string")) == []
