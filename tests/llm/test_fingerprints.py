"""Document fingerprints against plain sets of paragraphs. Texts are made up."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from weft.llm.fingerprints import fingerprint_documents, likeness, paragraph_digests


def plain_likeness(a, b):
    first, second = (set(paragraph_digests(pa.array([t]))[0].tolist()) for t in (a, b))
    return len(first & second) / len(first | second) if first | second else 1.0


def made_up_text(rng, words):
    return "".join(f"w{rng.randrange(500)}{rng.choice(['  ', ' ', ' ', chr(10)])}" for _ in range(words))


def test_peeling_recovers_every_difference():
    rng = random.Random(4)
    old = [made_up_text(rng, n) for n in (0, 3, 40, 400, 5000)]
    new = [old[0], old[1] + "more", old[2], old[3][:len(old[3]) // 2], made_up_text(rng, 5000)]
    found = likeness(paragraph_digests(pa.array(old)), paragraph_digests(pa.array(new)), len(old))
    assert np.allclose(found, [plain_likeness(a, b) for a, b in zip(old, new)])


def test_documents_and_their_edited_texts(spark):
    rng = random.Random(5)
    texts = {k * 7: made_up_text(rng, rng.choice([1, 5, 60, 300])) for k in range(40)}
    texts |= {3: None, 4: "", 5: "é\U0001f600 \n\n", 6: texts[7], 1000: made_up_text(rng, 30_000)}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, own string")
    rows = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(rows) == len(texts)
    falling = sorted(texts, reverse=True)
    for doc_id, after in zip(falling, falling[1:] + falling[:1]):
        text, following, row = texts[doc_id] or "", texts[after] or "", rows[doc_id]
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == pytest.approx(plain_likeness(text, edited))
        assert row.near_next == pytest.approx(plain_likeness(text, following))
    assert rows[6].fingerprint == rows[7].fingerprint
    assert rows[3].fingerprint == rows[4].fingerprint


def test_empty_table(spark):
    assert fingerprint_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
