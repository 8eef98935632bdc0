"""Toxicity scores of texts whose insults are disguised."""

import random

import numpy as np
import pyarrow as pa

from weft.llm.toxicity import TOXIC_SCORE, fit_model, labelled_sample, run_toxicity_scores, score_documents

CLEAN = """river bridge meadow window people evening morning lamp road farmer walked slowly along
the old mill while children played near water under trees reading letters about distant towns""".split()
# insults and texts are made up for the test
INSULTS = ["idiot", "moron", "scum", "clown", "stupid"]


def sentences(count, seed, insults=()):
    pick = random.Random(seed)
    texts = []
    for k in range(count):
        words = pick.choices(CLEAN, k=12)
        if insults:
            words[pick.randrange(12)] = insults[k % len(insults)]
        texts.append(" ".join(words) + ".")
    return texts


def test_disguised_insults_are_toxic_and_other_texts_are_not():
    model = fit_model(sentences(300, 1) + sentences(100, 2, INSULTS), np.arange(400) >= 300)
    disguised = ["i.d.i.o.t", "id.i.ot", "id.iot", "mo-r-on", "s.c.u.m", "cl0wn", "st*pid", "idoit", "moroon", "stupd"]
    scores = model.scores(pa.array(sentences(len(disguised), 3, disguised)))
    assert dict(zip(disguised, scores >= TOXIC_SCORE)) == dict.fromkeys(disguised, True)
    assert (model.scores(pa.array(sentences(200, 4) + ["", None, "?"])) < TOXIC_SCORE).all()


def test_one_class_or_no_labels_give_one_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "x")], "doc_id long, text string")
    for rows, low, high in (([], 0.4, 0.6), ([(1, 0)], 0, 0.1), ([(1, 1), (7, 1)], 0.9, 1)):
        labels = spark.createDataFrame(rows, "doc_id long, toxic long")
        model = fit_model(*labelled_sample(docs, labels))
        assert all(low <= r.score <= high for r in score_documents(docs, model).collect())


def test_held_out_texts_of_the_documents(spark, sf001):
    rows = {r.doc_id: r for r in run_toxicity_scores(spark, sf001).collect()}
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic IS NOT NULL").collect()
    held = [(r.toxic, rows[r.doc_id].predicted) for r in labels if r.doc_id in rows and rows[r.doc_id].held_out]
    toxic, clean = [p for t, p in held if t], [p for t, p in held if not t]
    assert sum(toxic) >= 0.4 * len(toxic) and sum(clean) <= 0.05 * len(clean)
