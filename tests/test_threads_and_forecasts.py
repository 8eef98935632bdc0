"""Forum threads against a plain version, and forecasts against their error bounds."""

from __future__ import annotations

import datetime
import json
import math
import xml.etree.ElementTree as ET
from pathlib import Path

from pyspark.sql import functions as F

from weft.plans.search import search, write_word_index
from weft.plans.threads import export_threads, question_threads, run_question_threads
from weft.plans.traffic import concurrent_visits, forecast_requests


def plain_threads(lines: list[str]) -> dict[str, tuple]:
    posts = {}
    for line in lines:
        try:
            row = ET.fromstring(line.strip()).attrib if line.strip().startswith("<row") else {}
        except ET.ParseError:
            continue
        if "Id" in row and "CreationDate" in row:
            posts[row["Id"]] = min(posts.get(row["Id"], (row["CreationDate"], line, row)),
                                   (row["CreationDate"], line, row), key=lambda p: p[:2])
    threads = {i: (created, row.get("Title"), list(dict.fromkeys(row.get("Tags", "").strip("<>").split("><"))), [])
               for i, (created, _, row) in posts.items() if row.get("PostTypeId") == "1"}
    for i, (created, _, row) in posts.items():
        if row.get("PostTypeId") == "2" and row.get("ParentId") in threads:
            score = int(row["Score"]) if row.get("Score", "").lstrip("-").isdigit() else None
            threads[row["ParentId"]][3].append((i, created, score))
    for thread in threads.values():
        thread[3].sort(key=lambda a: (a[2] is None, -(a[2] or 0), a[1], a[0]))
    return {i: (c, t, [x for x in tags if x], answers) for i, (c, t, tags, answers) in threads.items()}


def as_plain(rows) -> dict[str, tuple]:
    return {r.question_id: (r.created, r.title, r.tags, [tuple(a) for a in r.answers]) for r in rows}


def test_threads_equal_a_plain_version(spark, sf001):
    lines = [r.line for r in spark.read.parquet(f"{sf001}/forum_posts.parquet").collect()]
    rows = run_question_threads(spark, sf001).collect()
    assert as_plain(rows) == plain_threads(lines) and len(rows) > 100


def test_threads_of_odd_posts_survive_the_export(spark, scratch):
    # posts made up for the test
    lines = ['<row Id="1" PostTypeId="1" CreationDate="2012-01-02" Title="A &lt;b&gt; &quot;c&quot;&#10;d" Tags="&lt;x&gt;&lt;y&gt;&lt;x&gt;" />',
             '<row Id="1" PostTypeId="1" CreationDate="2013-01-02" Title="later copy" />',
             '<row Id="2" PostTypeId="1" CreationDate="2012-01-03" />', '<row Id=" 2 " PostTypeId="1" CreationDate="2012-01-01" Title=" spaced " />',
             '<row Id="3" PostTypeId="2" CreationDate="2012-01-04" ParentId="1" Score="-2" />',
             '<row Id="4" PostTypeId="2" CreationDate="2012-01-04" ParentId="1" Score="many" />',
             '<row Id="5" PostTypeId="2" CreationDate="2012-01-04" ParentId="1" Score="7" />',
             '<row Id="10" PostTypeId="2" CreationDate="2012-01-04" ParentId="1" Score="7" />',
             '<row Id="6" PostTypeId="2" CreationDate="2012-01-04" ParentId="9" Score="7" />', '<row Id="7"', ""]
    df = spark.createDataFrame([(x,) for x in lines * 2], "line string")
    rows = as_plain(export_threads(question_threads(df), f"{scratch}/threads").collect())
    assert rows == {"1": ("2012-01-02", 'A <b> "c"\nd', ["x", "y"],
                          [("10", "2012-01-04", 7), ("5", "2012-01-04", 7), ("3", "2012-01-04", -2), ("4", "2012-01-04", None)]),
                    "2": ("2012-01-03", None, [], []), " 2 ": ("2012-01-01", " spaced ", [], [])}
    written = [json.loads(x) for p in Path(f"{scratch}/threads").glob("*.json") for x in p.read_text().splitlines()]
    assert len(written) == 3 and all(set(x) == {"question_id", "created", "title", "tags", "answers"} for x in written)


def _logs(spark, counts: dict[str, list[int]]):
    start = datetime.date(2024, 1, 1)
    rows = [(f"http://{host}/a", (start + datetime.timedelta(d)).strftime("%Y%m%d"), n)
            for host, days in counts.items() for d, n in enumerate(days) if n]
    return (spark.createDataFrame(rows, "request string, date string, n int")
            .select("request", "date", F.explode(F.sequence(F.lit(1), "n"))).drop("col"))


def _errors(rows, counts: dict[str, list[int]]) -> tuple[float, float]:
    """Root mean squared error of the forecasts and of each host's 28-day mean."""
    mean = {h: sum(days[-35:-7]) / 28 for h, days in counts.items()}
    squares = [((r.forecast - r.requests) ** 2, (mean[r.host] - r.requests) ** 2) for r in rows]
    return tuple(math.sqrt(sum(s) / len(squares)) for s in zip(*squares))


def test_forecast_repeats_exact_weeks(spark, scratch):
    counts = {"a.example": [3, 5, 0, 9, 2, 0, 40] * 9, "b.example": [0, 0, 0, 0, 0, 1, 0] * 9, "c.example": [4] * 63}
    rows = forecast_requests(_logs(spark, counts), f"{scratch}/coming").collect()
    error, _ = _errors(rows, counts)
    assert len(rows) == 21 and error < 1e-6
    coming = {(r.host, r.day): r.forecast for r in spark.read.parquet(f"{scratch}/coming").collect()}
    first = datetime.date(2024, 1, 1) + datetime.timedelta(63)
    assert {k: round(v, 6) for k, v in coming.items()} == {
        (h, first + datetime.timedelta(d)): days[d] for h, days in counts.items() for d in range(7)}


def test_forecast_of_noise_is_close_to_the_mean(spark, scratch):
    import numpy as np
    draw = np.random.default_rng(5)
    counts = {f"h{i}.example": [int(x) for x in draw.poisson(2 + i % 9, 60)] for i in range(60)}
    rows = forecast_requests(_logs(spark, counts), f"{scratch}/coming").collect()
    error, plain = _errors(rows, counts)
    assert len(rows) == 420 and all(r.forecast >= 0 for r in rows) and error <= 0.1 + 1.1 * plain


def test_forecast_of_short_and_empty_logs(spark, scratch):
    for i, days in enumerate([0, 1, 7, 8, 14]):
        rows = forecast_requests(_logs(spark, {"a.example": [2] * days} if days else {"a.example": [0]}),
                                 f"{scratch}/{i}").collect()
        assert [r.forecast for r in rows] == [2.0] * (7 if days > 7 else 0)
        assert spark.read.parquet(f"{scratch}/{i}").count() == (7 if days else 0)


def test_visits_past_midnight_count_on_every_day(spark):
    def at(text):
        return datetime.datetime.fromisoformat(text)
    sessions = spark.createDataFrame([
        ("a", at("2024-01-01 23:50:00"), at("2024-01-03 00:00:00")), ("b", at("2024-01-01 23:59:59"), at("2024-01-01 23:59:59")),
        ("c", at("2024-01-02 08:00:00"), at("2024-01-02 08:00:05")), ("d", at("2024-01-02 08:00:06"), at("2024-01-02 09:00:00"))],
        "ip string, session_start timestamp, session_end timestamp")
    rows = concurrent_visits(sessions).orderBy("day").select(F.col("day").cast("string"), "visits", "peak", F.col("peak_at").cast("string"))
    assert [tuple(r) for r in rows.collect()] == [("2024-01-01", 2, 2, "2024-01-01 23:59:59"),
                                                  ("2024-01-02", 3, 2, "2024-01-02 08:00:00"),
                                                  ("2024-01-03", 1, 1, "2024-01-03 00:00:00")]


def test_search_ignores_case_order_and_repeats(spark, scratch):
    lines = ["1\tred fox", "1\tred fox", "2\tRed red hen", "3\t", "4\tblue", "5\tfox red", "no tab"]
    write_word_index(spark.createDataFrame([(x,) for x in lines], "line string"), f"{scratch}/index")
    found = {}
    for r in search(spark, f"{scratch}/index", ["red fox", "FOX, red red", "green", ""]).collect():
        found.setdefault(r.query, []).append((r["rank"], r.doc_id, r.score))
    assert set(found) == {"red fox", "FOX, red red"} and found["red fox"] == found["FOX, red red"]
    assert [x[:2] for x in found["red fox"]] == [(1, "1"), (2, "5"), (3, "2")]
