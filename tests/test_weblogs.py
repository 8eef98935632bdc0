"""Log parsing rules, partitioned storage, file profiles and the
approximate statistics, on hand-made rows and on the test tables."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from weft.plans import weblogs as W


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_parse_rules(spark):
    # made-up lines: a normal one, junk, an agent with nothing after it (which
    # re-parses with shifted groups), an empty size and several tabs after the IP
    values = ["10.0.0.1\t20140120093000\t/a\t900\t200\tChrome/5.0 (X11)",
              "GET / HTTP/1.1",
              "10.0.0.2\t\t\t20140120093000\t/b\t900\t200\tChrome/5.0",
              "10.0.0.3\t\t\t20140121093000\t/c\t\t404\tSafari/7.0 (Mac)",
              ""]
    rows = W.parse_log_lines(_lines(spark, values)).collect()
    assert rows[0].ip == "10.0.0.1" and rows[0].date == "20140120" and rows[0].page_size == 900
    assert rows[0].user_agent == "Chrome/5.0"
    assert all(v is None for v in rows[1].asDict().values())
    assert rows[2].raw_date == "" and rows[2].date is None and rows[2].user_agent == "/b"
    assert rows[2].http_status is None
    assert rows[3].page_size is None and rows[3].http_status == 404 and rows[3].date == "20140121"
    assert all(v is None for v in rows[4].asDict().values())
    reasons = [r.reason for r in W.line_problem(W.parse_log_lines(_lines(spark, values))).collect()]
    assert reasons == [None, "no_match", "bad_date", None, "no_match"]


def test_partition_overwrite_keeps_other_days(spark, scratch):
    path = os.path.join(scratch, "logs")
    day_a = "10.0.0.1\t20140120093000\t/a\t1\t200\tA/1 x"
    day_b = "10.0.0.1\t20140121093000\t/b\t2\t200\tB/1 x"
    W.store_logs(W.logs_from_lines(_lines(spark, [day_a, day_b])), path)
    W.store_logs(W.logs_from_lines(_lines(spark, [day_b.replace("/b", "/b2")])), path)
    table = W.read_logs(spark, path)
    assert table.schema["date"].dataType.simpleString() == "string"
    assert sorted((r.date, r.request) for r in table.collect()) == [("20140120", "/a"), ("20140121", "/b2")]


def test_join_fan_out_and_ties(spark):
    logs = W.logs_from_lines(_lines(spark, ["10.0.0.9\t20140120093000\t/a\t1\t200\tA/1 x"] * 2))
    users = spark.createDataFrame([("10.0.0.9", "Opera", "male", 30)] * 3 + [("10.0.0.9", "Opera", "Male", 30)],
                                  "ip string, browser string, sex string, age int")
    row = W.visits_by_browser_and_sex(logs, users).collect()[0]
    assert (row.browser, row.male, row.female) == ("Opera", 6, 0)
    days = W.logs_from_lines(_lines(spark, [f"1\t2014012{d}000000\t/\t1\t200\tA/1 x" for d in "2211"]))
    assert [r.date for r in W.busiest_days(days, k=1).collect()] == ["20140121"]


def test_files_profiles_and_compaction(spark, sf001):
    inventory = W.run_file_inventory(spark, sf001).collect()
    logs = W.run_load_logs(spark, sf001)
    per_date = {r.date: r["count"] for r in logs.groupBy("date").count().collect()}
    assert sum(r.rows for r in inventory) == logs.count()
    assert all(r.bytes > 0 for r in inventory)
    sizes = {r.date: r for r in W.run_dataset_size(spark, sf001).collect()}
    assert {d: r.rows for d, r in sizes.items()} == per_date
    assert all(r.files >= 1 for r in sizes.values())
    compacted = W.run_compact_log_files(spark, sf001)
    files = compacted.select(F.input_file_name().alias("f"), "date").distinct().groupBy("date").count()
    assert files.agg(F.max("count")).first()[0] == 1
    assert compacted.exceptAll(logs).count() == 0 and logs.exceptAll(compacted).count() == 0


def test_compaction_sized_by_bytes(spark, sf001, scratch):
    source = f"{scratch}/logs"
    W.store_logs(W.logs_from_lines(spark.read.parquet(f"{sf001}/access_log_lines.parquet")), source)
    sizes = {r.date: r.bytes for r in W.log_dataset_size(spark, source).collect()}
    target = max(sizes.values()) // 3
    # adaptive execution would merge this small shuffle into one task; at
    # scale a large day's buckets exceed the merge size and stay apart
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        compacted = W.compact_logs(spark, source, f"{scratch}/compacted", target_bytes=target)
    finally:
        spark.conf.set(key, before)
    stored = W.read_logs(spark, source)
    assert compacted.exceptAll(stored).count() == 0 and stored.exceptAll(compacted).count() == 0
    files = {r.date: r["count"] for r in compacted.select(F.input_file_name().alias("f"), "date").distinct()
             .groupBy("date").count().collect()}
    assert all(files[d] <= max(1, -(-b // target)) for d, b in sizes.items())
    assert max(files.values()) > 1


def test_approximations(spark, sf001):
    exact = {r.date: r.ips for r in W.run_unique_ips_per_day(spark, sf001).collect()}
    for r in W.run_approx_unique_ips_per_day(spark, sf001).collect():
        assert abs(r.approx_ips - exact[r.date]) <= 0.15 * exact[r.date]
    sizes = sorted(r.page_size for r in W.run_load_logs(spark, sf001).collect() if r.page_size is not None)
    p = W.run_page_size_percentiles(spark, sf001).collect()[0]
    n = len(sizes)
    assert p.n == n
    for value, q in ((p.p50, 0.5), (p.p90, 0.9), (p.p99, 0.99)):
        ranks = [i for i, s in enumerate(sizes) if s == value]
        assert ranks and min(abs(i - q * n) for i in (ranks[0], ranks[-1] + 1)) <= 0.01 * n


def test_sessions_by_brute_force(spark):
    base = datetime.datetime(2026, 1, 1, 0, 0, 0)
    offsets = [0, 60, 1860, 3661, 3662, 3662, 9000, 90000]
    values = [f"10.0.0.1\t{(base + datetime.timedelta(seconds=o)):%Y%m%d%H%M%S}\t/\t1\t200\tA/1 x" for o in offsets]
    values.append("10.0.0.2\t20260230000000\t/\t1\t200\tA/1 x")
    sessions = W.ip_sessions(W.parse_log_lines(_lines(spark, values)), bucket_seconds=600).orderBy("session_start")
    got = [((r.session_start - base).total_seconds(), (r.session_end - base).total_seconds(), r.requests)
           for r in sessions.collect()]
    assert got == [(0, 1860, 3), (3661, 3662, 3), (9000, 9000, 1), (90000, 90000, 1)]


def test_size_range_excludes_both_ends(spark):
    rows = [(size, agent) for size in (500, 501, 1499, 1500) for agent in ("Chrome/5.0", "Chrome/5.01")]
    logs = spark.createDataFrame(rows, "page_size int, user_agent string")
    assert W.selective_count(logs).first()[0] == 2


def test_error_pages_rank_ties_and_skip_clean_pages(spark):
    # made-up log rows: (date, request, status)
    rows = ([("20260101", "/b", 500)] * 3 + [("20260101", "/a", 503)] * 3 + [("20260101", "/a", 200)] * 4
            + [("20260101", "/c", 502), ("20260101", "/ok", 200), ("20260101", "", 500),
               (None, "/a", 500), ("20260102", "/c", 599), ("20260102", "/d", 404)])
    logs = spark.createDataFrame(rows, "date string, request string, http_status int")
    got = [tuple(r) for r in W.error_pages_by_day(logs, k=2).orderBy("date", "rank").collect()]
    assert got == [("20260101", 1, "/a", 3, 7), ("20260101", 2, "/b", 3, 3),
                   ("20260102", 1, "/c", 1, 1)]


def test_new_and_returning_ips(spark):
    # made-up log rows: (ip, date); 1.1.1.1 is the hot IP
    rows = ([("1.1.1.1", "20260101")] * 50 + [("1.1.1.1", "20260103")] * 20
            + [("2.2.2.2", "20260102"), ("2.2.2.2", "20260103"), ("3.3.3.3", "20260103"),
               (None, "20260101"), ("4.4.4.4", None)])
    logs = spark.createDataFrame(rows, "ip string, date string")
    got = [tuple(r) for r in W.new_and_returning_ips_per_day(logs).orderBy("date").collect()]
    assert got == [("20260101", 50, 1, 1, 0), ("20260102", 1, 1, 1, 0), ("20260103", 22, 3, 1, 2)]
