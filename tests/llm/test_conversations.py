"""The prefix trie against one built turn by turn in memory."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from weft.llm import conversations as C

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    nodes = defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        turns = own.get(c - c % 20, [])[:h] + turns[h:]
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append((c, d == len(turns)))
    below = defaultdict(set)
    for node in nodes:
        for d in range(len(node) + 1):
            below[node[:d]].add(node)
    childless = {n for n in nodes if len(below[n]) == 1}
    words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
    out = []
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(c for c, last in members if last))
        out.append((min(members)[0], len(node), min(nodes[node[:-1]])[0] if node else None, len(members),
                    sum(len(n) == len(node) + 1 for n in below[node]), len(below[node] & childless),
                    sum((len(nodes[n]) - 1) * words(n) for n in below[node]), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def check(spark, rows, ranges):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        df = spark.createDataFrame([(*r, "x") for r in rows], f"{TURNS}, path string")
        found = [tuple(r) for r in C.prefix_trie(C.branched(C.conversation_rows(df))).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(str, found)) == sorted(map(str, plain_trie(rows)))
    return found


@pytest.mark.parametrize("ranges", [1, 7])
def test_shared_openings_copies_and_odd_rows(spark, monkeypatch, ranges):
    monkeypatch.setattr(C, "MATRIX_COLUMNS", 3)
    rng = random.Random(ranges)
    # made-up chat turns: few texts, so that openings are shared; one dialogue is copied often
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "who are  you", "a b c d"]))
            for c in range(1, 90) for t in range(rng.randint(1, 9))]
    rows += [(c, t, "user", f"copy {t}") for c in range(200, 320) for t in range(5)]
    rows += [(400, t, "user", str(t % 3)) for t in range(60)]
    rows += [(0, None, None, None), (0, 1, "user", None), (500, 0, "user", ""), (500, 0, "user", "z"),
             (500, 0, "user", "z"), (501, 0, "", "userz"), (None, 0, "user", "lost")]
    assert len(check(spark, rows, ranges)) > 200


def test_table_and_no_rows(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/conversations.parquet")
            .select("conv_id", "turn", "role", "text").collect()]
    check(spark, rows, 5)
    assert check(spark, [], 3) == []
