"""The whole pipeline over small documents. All texts are made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randrange(3, 9))) for _ in range(900)]

    def prose(lines):
        return "\n".join(" ".join(rng.choices(vocabulary, k=14)) + "." for _ in range(lines))

    shared, long_text = prose(6), prose(12)
    rows = [(k, prose(9), "en", f"src{k % 3}") for k in range(40)]
    rows += [(100, prose(5) + "\n" + shared, "en", "src0"), (101, prose(5) + "\n" + shared, "en", "src1"),
             (110, long_text, "en", "src0"), (111, long_text, "en", "src0"),
             (120, "too short", "en", "src1"), (121, None, None, None), (122, "", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.selectExpr("*", "cast(char_length(text) as long) AS n_chars").write.parquet(f"{scratch}/documents.parquet")

    pieces = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in pieces}
    assert kept <= {*range(40), 100, 101, 110}
    assert len(kept) > 30
    filled = {}
    for r in pieces:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 2048
