"""Removal of repeated lines against a plain search for every shared run."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from weft.llm.repeated_lines import GROUP_WORDS, RUN_WORDS, _read_lines, remove_repeated_lines


def runs(lines: list[str], words: int):
    """Every stretch of lines with at least ``words`` words and fewer without its last line."""
    for a in range(len(lines)):
        n = 0
        for b in range(a, len(lines)):
            n += len(lines[b].split())
            if n >= words:
                yield a, b + 1
                # longer stretches matter too: their last lines may lie in no shorter one
                if n - len(lines[a].split()) >= words:
                    break


def due_lines(texts: dict[int, str], words: int) -> dict[int, set[int]]:
    """Per document, the lines inside a run of ``words`` words that an earlier place has."""
    seen, due = {}, {}
    docs = {i: [(n, x) for n, x in enumerate(t.split("\n")) if x.split()] for i, t in sorted(texts.items())}
    for i, numbered in docs.items():
        lines = [x for _, x in numbered]
        due[i] = set()
        for a, b in runs(lines, words):
            key = tuple(lines[a:b])
            if key in seen:
                due[i] |= {numbered[x][0] for x in range(a, b)}
            seen.setdefault(key, (i, a))
    return due


def line(draw: random.Random) -> str:
    return " ".join(str(draw.randrange(10**6)) for _ in range(draw.choice([1, 3, 6, 9, 30])))


def test_every_line_of_a_shared_run_goes(spark):
    draw = random.Random(11)
    texts, doc = {}, 0
    for _ in range(80):
        # the first document holds only part of a passage that later ones share in full
        passage = [line(draw) for _ in range(16)]
        a, b = sorted(draw.sample(range(17), 2))
        for part in (passage[a:b], passage, passage[draw.randrange(3):], passage):
            around = [line(draw) for _ in range(6)]
            texts[doc] = "\n".join(around[:3] + part + [""] + around[3:])
            doc += 1
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    left = {r.doc_id: r for r in remove_repeated_lines(df).collect()}
    due, allowed = due_lines(texts, RUN_WORDS), due_lines(texts, GROUP_WORDS)
    assert sum(map(len, due.values())) > 2000
    for i, text in texts.items():
        lines, kept = text.split("\n"), left[i].text.split("\n")
        must_stay = [x for n, x in enumerate(lines) if x.split() and n not in allowed[i]]
        assert not {lines[n] for n in due[i]} & set(kept), i
        assert [x for x in kept if x in set(must_stay)] == must_stay
        assert left[i].n_lines == len(lines) and left[i].n_lines - left[i].n_removed == len(kept)


def test_odd_rows(spark):
    long = "\n".join(f"word {i} of a long text" for i in range(30))
    rows = [(1, None, "a"), (2, "", "a"), (3, long, "a"), (3, long, "b"), (4, long, None), (None, "x", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = sorted(remove_repeated_lines(df).select("doc_id", "text", "n_removed").collect(), key=repr)
    assert got == sorted([(1, None, 0), (2, "", 0), (3, long, 0), (3, long, 0), (4, "", 30), (None, "x", 0)], key=repr)
    assert remove_repeated_lines(df.where("false")).collect() == []


def test_memory_does_not_follow_the_batch():
    draw = random.Random(4)
    text = "\n".join(line(draw) for _ in range(3000))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(100), "code": range(100), "text": [text] * 100})
    assert batch.nbytes > 16 << 20
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in _read_lines([batch])) == 100
        assert tracemalloc.get_traced_memory()[1] < 120 << 20
    finally:
        tracemalloc.stop()
