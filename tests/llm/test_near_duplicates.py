"""Near-duplicate groups against a comparison of all pairs. Texts are made up."""

import random
import re

from weft.llm import near_duplicates
from weft.llm.near_duplicates import near_duplicate_groups


def expected(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = ({tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5
                        else {tuple(words)} if words else set())
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {(d, len(s), group[d]) for d, s in sets.items()}


def test_groups_of_edited_copies(spark):
    rng = random.Random(8)
    rows = [(500, None), (501, ""), (502, " \n"), (503, "Two words"), (504, "two WORDS"), (505, "other words")]
    for family in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 20, 60, 300]))]
        for copy in range(6):
            edited = list(words)
            for _ in range(copy * len(words) // 90):
                edited[rng.randrange(len(edited))] = "changed"
            rows.append((family * 10 + copy, " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == expected(rows)


def test_long_lists_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LONG_LIST", 3)
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 4)
    rng = random.Random(2)
    shared = " ".join(f"s{k}" for k in range(40))
    rows = [(k, f"{shared} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([2, 4, 9, 40]))))
            for k in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == expected(rows)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
