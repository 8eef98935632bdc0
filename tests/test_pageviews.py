"""Page-view streams: decoding rules, stream results against the same
transforms run as batch queries, and restarts over new files."""

from __future__ import annotations

import datetime
import os
import shutil

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from weft.plans import pageviews as pv
from weft.sources.messages import MESSAGE_SCHEMA, read_message_files
from weft.streaming.runner import finish, read_result, start_complete, start_console


def _messages(spark, values, start=0):
    rows = [(0, start + i, None, "page_views", v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decoding_rules(spark):
    # made-up messages: one field only, a bad URL, an upper-case host with a
    # port, a fractional time, tabs only, an empty uid and an extra field
    values = ["1767261600", "1767261601\tu1\tnot a url", "1767261602\tu2\thttp://A.RU:8080/x",
              "1767261603.9\tu3\thttps://www.site.example.ru/a", "\t\t", "1767261604\t\thttp://b.example.org/",
              "1767261605\tu4\thttp://m.c.example.ru/\textra"]
    rows = {r.kafka_offset: r for r in pv.decode_page_views(_messages(spark, values)).collect()}
    assert rows[0].uid is None and rows[0].url is None
    assert rows[1].host is None
    assert rows[2].host == "A.RU"
    assert rows[3].event_ts.timestamp() == 1767261603
    assert rows[4].event_ts is None and rows[4].uid == ""
    assert rows[5].uid == "" and rows[5].host == "b.example.org"
    assert rows[6].url == "http://m.c.example.ru/"
    zones = {(r.zone, r.view) for r in pv.tumbling_zone_counts(pv.decode_page_views(_messages(spark, values))).collect()}
    assert ("not ru", 3) in zones and ("ru", 2) in zones


def _batch_views(spark, data_dir):
    return pv.decode_page_views(spark.read.parquet(f"{data_dir}/page_view_messages.parquet"))


def test_stream_results_equal_batch(spark, sf001):
    views = _batch_views(spark, sf001)
    cases = [
        (pv.run_domain_stats_exact, pv.rank_domains(pv.domain_counts(views, exact=True))),
        (pv.run_zone_stats_exact, pv.rank_zone_windows(pv.zone_windows(views, exact=True))),
        (pv.run_tumbling_zone_stats, pv.tumbling_zone_counts(views)),
        (pv.run_views_per_host_per_minute, pv.host_minute_counts(views)),
        (pv.run_top_viewers, pv.rank_viewers(pv.viewer_counts(views))),
        (pv.run_hourly_zone_share, pv.hourly_zone_share(views)),
    ]
    for job, batch in cases:
        assert_same_rows(job(spark, sf001).collect(), batch.collect())


def test_exact_distinct_counts_by_brute_force(spark, sf001):
    rows = _batch_views(spark, sf001).collect()
    users, views = {}, {}
    for r in rows:
        if r.uid is not None:
            users.setdefault(r.host, set()).add(r.uid)
            views[r.host] = views.get(r.host, 0) + 1
    ranked = sorted(views, key=lambda h: (-views[h], (h is not None, h or "")))[:10]
    got = {r.domain: (r.view, r.unique) for r in pv.run_domain_stats_exact(spark, sf001).collect()}
    assert got == {h: (views[h], len(users[h])) for h in ranked}


def test_approximate_uniques_within_tolerance(spark, sf001):
    exact = {r.domain: r.unique for r in pv.run_domain_stats_exact(spark, sf001).collect()}
    approx = {r.domain: (r.view, r.unique) for r in pv.run_domain_stats(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for host, (_, unique) in approx.items():
        assert abs(unique - exact[host]) <= 0.15 * exact[host]
    zones = pv.run_zone_stats(spark, sf001).collect()
    exact_zones = {(r.window_start, r.zone): r.unique for r in pv.run_zone_stats_exact(spark, sf001).collect()}
    for r in zones:
        assert abs(r.unique - exact_zones[(r.window_start, r.zone)]) <= 0.15 * exact_zones[(r.window_start, r.zone)]


def test_restart_continues_and_late_events_count(spark, sf001, scratch):
    source = os.path.join(scratch, "topic")
    os.makedirs(source)
    messages = spark.read.parquet(f"{sf001}/page_view_messages.parquet")
    first = messages.where(F.col("kafka_offset") < 500)
    second = messages.where(F.col("kafka_offset") >= 500)
    late = _messages(spark, ["1767261600\tlate-user\thttp://late.example.ru/"], start=10_000_000)
    first.coalesce(1).write.parquet(os.path.join(scratch, "part1"))
    for name in os.listdir(os.path.join(scratch, "part1")):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(scratch, "part1", name), os.path.join(source, "a.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        views = pv.decode_page_views(read_message_files(spark, source))
        finish(start_complete(pv.tumbling_zone_counts(views), out, ckpt))
        return read_result(spark, out, "window_start timestamp, window_end timestamp, zone string, view bigint, "
                                       "messages bigint")

    assert_same_rows(run().collect(), pv.tumbling_zone_counts(pv.decode_page_views(first)).collect())
    for i, part in enumerate([second, late]):
        tmp = os.path.join(scratch, f"more{i}")
        part.coalesce(1).write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(tmp, name), os.path.join(source, f"b{i}.parquet"))
    everything = first.unionByName(second).unionByName(late)
    assert_same_rows(run().collect(), pv.tumbling_zone_counts(pv.decode_page_views(everything)).collect())


def test_decoded_table_and_quarantine(spark, sf001):
    table = pv.run_decode_page_views(spark, sf001)
    messages = spark.read.parquet(f"{sf001}/page_view_messages.parquet")
    decoded = pv.decode_page_views(messages).where(F.col("event_ts").isNotNull())
    assert_same_rows(table.collect(), decoded.collect())
    keys = table.groupBy("kafka_partition", "kafka_offset").count().where("count > 1").count()
    assert keys == 0


def test_table_stored_as_folder_streams_the_same_rows(spark, sf001, scratch):
    messages = spark.read.parquet(f"{sf001}/page_view_messages.parquet")
    messages.repartition(3).write.parquet(os.path.join(scratch, "page_view_messages.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, folder in enumerate((sf001, scratch)):
        views = pv.decode_page_views(pv.message_stream(spark, folder))
        finish(start_complete(pv.tumbling_zone_counts(views), f"{out}-{i}", f"{ckpt}-{i}"))
    schema = "window_start timestamp, window_end timestamp, zone string, view bigint, messages bigint"
    expected = pv.tumbling_zone_counts(pv.decode_page_views(messages)).collect()
    for i in range(2):
        assert_same_rows(read_result(spark, f"{out}-{i}", schema).collect(), expected)


def test_hourly_zone_share_by_brute_force(spark, sf001):
    want = {}
    for r in _batch_views(spark, sf001).collect():
        if r.event_ts is None:
            continue
        hour = datetime.datetime.fromtimestamp(int(r.event_ts.timestamp()) // 3600 * 3600)
        views, inside = want.get(hour, (0, 0))
        has_uid = r.uid is not None
        want[hour] = (views + has_uid, inside + (has_uid and r.host is not None and r.host.endswith(".ru")))
    got = {r.window_start: (r.views, r.zone_views, r.zone_share)
           for r in pv.run_hourly_zone_share(spark, sf001).collect()}
    assert {k: v[:2] for k, v in got.items()} == want
    assert all(abs(v[2] - v[1] / v[0]) < 1e-12 for v in got.values() if v[0])


def test_late_event_grows_both_sliding_windows(spark, scratch):
    source = os.path.join(scratch, "topic")
    os.makedirs(source)
    # made-up messages: two recent views, then a view from 10 minutes earlier
    # arriving in a later batch
    first = _messages(spark, ["1767261600\tu1\thttp://a.example.ru/", "1767261601\tu2\thttp://b.example.org/"])
    late = _messages(spark, ["1767261000\tu3\thttp://c.example.ru/"], start=10)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = "window_start timestamp, window_end timestamp, zone string, view bigint, unique bigint"

    def add(df, name):
        tmp = os.path.join(scratch, f"tmp-{name}")
        df.coalesce(1).write.parquet(tmp)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(tmp, f), os.path.join(source, f"{name}.parquet"))

    def run():
        views = pv.decode_page_views(read_message_files(spark, source))
        finish(start_complete(pv.zone_windows(views, exact=True), out, ckpt))
        return {(r.window_start, r.zone): r.view for r in read_result(spark, out, schema).collect()}

    add(first, "a")
    before = run()
    add(late, "b")
    after = run()
    grown = {k for k in after if after[k] != before.get(k, 0)}
    # collected timestamps are local wall-clock times, as fromtimestamp gives
    assert grown == {(datetime.datetime.fromtimestamp(t), "ru") for t in (1767260999, 1767261000)}
    assert all(after[k] == 1 for k in grown)
    assert {k: v for k, v in after.items() if k not in grown} == before



def test_delivery_lag_by_brute_force(spark, sf001):
    messages = read_message_files(spark, sf001, "page_view_messages.parquet", stream=False)
    want = {}
    for r in messages.select("broker_ts", "value").collect():
        head = r.value.decode().split("\t")[0]
        try:
            event = int(float(head))
        except ValueError:
            event = None
        minute = r.broker_ts.replace(second=0, microsecond=0)
        lag = None if event is None else r.broker_ts.timestamp() - event
        n, lags = want.get(minute, (0, []))
        want[minute] = (n + 1, lags + ([lag] if lag is not None else []))
    got = {r.window_start: r for r in pv.run_delivery_lag_by_minute(spark, sf001).collect()}
    assert set(got) == set(want)
    for minute, (n, lags) in want.items():
        r = got[minute]
        assert (r.messages, r.timed, r.late_messages) == (n, len(lags), sum(x > 60 for x in lags))
        if lags:
            assert abs(r.avg_lag_seconds - sum(lags) / len(lags)) < 1e-6
            assert abs(r.max_lag_seconds - max(lags)) < 1e-6
    assert any(r.late_messages for r in got.values())


def test_offset_report_from_chosen_offsets_by_interval_and_after_a_restart(spark, scratch, capsys):
    # made-up messages: offsets 98-103 and 107, one without a time, then a late file with 105 and an old 99
    source = os.path.join(scratch, "topic")
    os.makedirs(source)
    values = ["1767261600\tu1\thttp://a.example.ru/a-rather-long-path-that-must-not-be-cut"] * 6

    def add(df, name):
        df.coalesce(1).write.parquet(os.path.join(scratch, f"tmp-{name}"))
        for f in os.listdir(os.path.join(scratch, f"tmp-{name}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(scratch, f"tmp-{name}", f), os.path.join(source, f"{name}.parquet"))

    out, checkpoint = os.path.join(scratch, "report"), os.path.join(scratch, "ckpt")

    def report(every=None):
        messages = read_message_files(spark, source, starting_offsets={0: 100})
        query = pv.report_offsets(messages, out, checkpoint, every)
        if every:
            query.processAllAvailable()
            query.stop()
        else:
            finish(query)
        return [tuple(r) for r in read_result(spark, out, pv.OFFSET_REPORT_SCHEMA).collect()]

    add(_messages(spark, values, 98).union(_messages(spark, ["\t\t"], 107)), "a")
    assert report(every="1 second") == [(0, 5, 100, 107, 3, 1)]
    add(_messages(spark, values[:1], 105).union(_messages(spark, values[:1], 99)), "b")
    assert report() == [(0, 6, 100, 107, 2, 1)]
    assert report() == [(0, 6, 100, 107, 2, 1)]
    printed = capsys.readouterr().out
    assert "|0              |5       |100         |107        |3      |1          |" in printed
    assert "|0              |6       |100         |107        |2      |1          |" in printed


def test_console_output_has_every_row_uncut(spark, sf0001):
    # the console belongs to the JVM, so the sink's own report is checked
    messages = pv.message_stream(spark, sf0001)
    total = read_message_files(spark, sf0001, "page_view_messages.parquet", stream=False).count()
    query = start_console(pv.decode_page_views(messages).select("kafka_offset"), mode="append", once=True)
    finish(query)
    assert sum(p["sink"]["numOutputRows"] for p in query.recentProgress) == total
