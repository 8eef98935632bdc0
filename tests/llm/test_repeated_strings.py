"""Removal of repeated byte strings against a search through all of them."""

import random
import time

from weft.llm.repeated_strings import LENGTH, remove_repeated_strings, repeated_stretches


def expected(rows):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - LENGTH + 1):
            string = data[k:k + LENGTH]
            if doc_id is not None:
                first[string] = min(doc_id, first.get(string, doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - LENGTH + 1):
            if doc_id is not None and first[data[k:k + LENGTH]] < doc_id:
                gone[k:k + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((doc_id, bytes(b for b, g in zip(data, gone) if not g), spans))
    return sorted(out, key=repr)


def found(spark, rows):
    docs = spark.createDataFrame([(d, t, "old") for d, t in rows], "doc_id long, text string, kept string")
    cut = remove_repeated_strings(docs)
    assert cut.columns == ["doc_id", "text", "removed", "kept"]
    return sorted([(r.doc_id, bytes(r.kept), len(r.removed)) for r in cut.collect()], key=repr)


def test_random_texts_with_shared_passages(spark):
    rng = random.Random(5)

    def prose(n):
        return "".join(rng.choice("abc déж\n") for _ in range(n))

    passages = [prose(n) for n in (30, 45, 49, 50, 51, 60, 90, 200, 700)]
    rows = [(k, "".join(prose(rng.randrange(60)) + rng.choice(passages)[rng.randrange(9):]
                        for _ in range(rng.randrange(6)))) for k in range(120)]
    assert found(spark, rows) == expected(rows)


def test_odd_rows(spark):
    line = "The same sentence of more than fifty bytes stands here. "
    rows = [(None, line), (None, line), (1, None), (2, ""), (3, line), (3, line), (3, "x" + line),
            (4, "a" * 300), (5, "a" * 49), (6, "b" + "a" * 170), (-7, line + "z"), (8, line * 3),
            (9, "ab" * 100), (10, "ba" * 60), (11, line[:50]), (12, line[:49])]
    assert found(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert found(spark, []) == []


def shuffle_bytes(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = manager.getAllFiles()
    return sum(files.apply(k).length() for k in range(files.size()) if files.apply(k).getName().startswith("shuffle_"))


def test_comparing_leaves_no_shuffle_files_behind(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(4000)) for _ in range(200)]
    docs = spark.createDataFrame([(k, k, t) for k, t in enumerate(texts)], "doc_id long, code long, text string")
    before = shuffle_bytes(spark)
    repeated_stretches(docs)
    for _ in range(50):
        if shuffle_bytes(spark) - before < 50_000:
            return
        time.sleep(0.1)
    raise AssertionError(f"{shuffle_bytes(spark) - before} bytes of shuffle files are left")
