"""Tokens, pairs and the NPMI score on hand-made articles."""

from __future__ import annotations

import math
import re

from weft.plans import text as T


def _docs(spark, lines):
    return T.documents(spark.createDataFrame([(x,) for x in lines], "line string"))


def test_tokens(spark):
    # made-up articles
    rows = _docs(spark, ["1\tÉté don't a_b", "2\t", "3\tword", "no tab here", "4\tx\ty"]).collect()
    tokens = {r.doc_id: r.tokens for r in rows}
    assert tokens == {"1": ["été", "don", "t", "a_b"], "2": [], "3": ["word"], "4": ["x", "y"]}
    # superscripts, letter-like numerals, mathematical digits and sharp s are
    # word characters; a combining accent splits a word, as Python's \w does
    odd = _docs(spark, ["5\tX² e\u0301t ⅷ 𝟘 ß"]).collect()[0].tokens
    assert odd == re.findall(r"\w+", "X² e\u0301t ⅷ 𝟘 ß".lower()) == ["x²", "e", "t", "ⅷ", "𝟘", "ß"]
    pairs = {(r.word_a, r.word_b) for r in T.bigram_counts(_docs(spark, ["1\ta b", "2\tc"])).collect()}
    assert pairs == {("a", "b")}


def test_npmi_example(spark):
    docs = _docs(spark, ["1\ta b a b"])
    row = T.collocations(docs, min_count=2).collect()[0]
    assert (row.word_a, row.word_b, row.bigram) == ("a", "b", "a_b")
    assert row.npmi == round(math.log(1.6) / -math.log(0.4), 3) == 0.513


def test_stop_words_removed_before_pairing(spark):
    docs = _docs(spark, ["1\tNew the York", "2\tthe"])
    stops = spark.createDataFrame([("the",)], "word string")
    content = T.without_stop_words(docs, stops)
    assert {r.doc_id: r.tokens for r in content.collect()} == {"1": ["new", "york"], "2": []}
    rows = T.collocations(content, min_count=1).collect()
    assert [(r.word_a, r.word_b) for r in rows] == [("new", "york")]
    # W = 2 remaining tokens, N = 2 documents, so p_ab = 1/4 and p_a = p_b = 1/2
    assert rows[0].npmi == round(math.log(0.25 / 0.25) / -math.log(0.25), 3)


def test_document_frequency_counts_documents_not_lines(spark):
    # made-up article lines: doc 1 spans two lines, doc 3 has no tokens and
    # the last line has no tab, so it is not a document
    docs = _docs(spark, ["1\tRed fox, red fox", "1\tred sky", "2\tBlue sky", "3\t", "no tab red"])
    got = {r.word: (r.documents, r.occurrences, round(r.idf, 9))
           for r in T.document_frequency(docs).collect()}
    assert got == {"red": (1, 3, round(math.log(3), 9)), "fox": (1, 2, round(math.log(3), 9)),
                   "sky": (2, 2, round(math.log(1.5), 9)), "blue": (1, 1, round(math.log(3), 9))}


def test_stop_list_of_any_length(spark):
    docs = T.documents(spark.createDataFrame([("1\tthe cat saw the dog",), ("2\tcat the",), ("3\tdog",)], "line string"))
    stops = spark.range(150_000).selectExpr("concat('w', id) AS word").union(spark.sql("SELECT 'the'"))
    kept = T.without_stop_words(docs, stops)
    assert {r.doc_id: r.tokens for r in kept.collect()} == {"1": ["cat", "saw", "dog"], "2": ["cat"], "3": ["dog"]}
