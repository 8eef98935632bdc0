"""Page-view stream statistics.

Messages carry ``ts<TAB>uid<TAB>url`` text: ts in epoch seconds (a fraction
is dropped), the user id and the viewed URL; extra fields are ignored and
missing ones are NULL. A view is a message with a uid (an empty uid counts).
The host is the URL's host with case kept and port dropped, NULL for an
invalid or scheme-less URL; a NULL host forms its own group.

The transforms below work on batch and streaming DataFrames alike. With no
watermark a late event updates its window whatever its age, so state is kept
for the life of the query, as complete-mode ranking requires; callers that
can bound lateness add ``withWatermark`` and use update mode.

Exact distinct users are counted without holding a set per group: a
de-duplication operator keyed by (group, uid) emits each pair once, and the
aggregate counts those first sightings. Its state is spread over tasks by
key, so a popular host does not gather its users in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.functions.scalar import epoch_to_timestamp, url_host, zone_of
from weft.session import run_dir
from weft.sources.messages import read_message_files
from weft.streaming.runner import finish, read_result, start_append, start_complete

DECODED_SCHEMA = ("kafka_partition int, kafka_offset bigint, event_ts timestamp, uid string, "
                  "url string, host string")


def decode_page_views(messages: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, event_ts, uid, url, host`` per
    message; ``event_ts`` is NULL when ts is not a number."""
    parts = F.split(F.col("value").cast("string"), "\t")
    url = F.get(parts, 2)
    return messages.select(
        "kafka_partition", "kafka_offset",
        epoch_to_timestamp(F.get(parts, 0)).alias("event_ts"),
        F.get(parts, 1).alias("uid"), url.alias("url"), url_host(url).alias("host"))


def _distinct_users(views: DataFrame, keys: list[Column | str], key_names: list[str],
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Per group: ``view`` (messages with a uid), ``unique`` (exact distinct
    uids) and any ``extra`` message counts."""
    keyed = views.select(*[(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in zip(keys, key_names)],
                         "uid", *[c.alias(n) for n, c in (extra or {}).items()])
    all_rows = keyed.select(*key_names, "uid", F.lit(1).alias("_msg"), F.lit(0).alias("_first"),
                            *(extra or {}).keys())
    firsts = (keyed.where(F.col("uid").isNotNull()).dropDuplicates(key_names + ["uid"])
              .select(*key_names, "uid", F.lit(0).alias("_msg"), F.lit(1).alias("_first"),
                      *[F.lit(0).alias(n) for n in (extra or {})]))
    aggs = [F.count_if((F.col("_msg") == 1) & F.col("uid").isNotNull()).alias("view"),
            F.sum("_first").cast("bigint").alias("unique")]
    aggs += [F.sum(F.when(F.col("_msg") == 1, F.col(n))).cast("bigint").alias(n) for n in (extra or {})]
    return all_rows.unionByName(firsts).groupBy(*key_names).agg(*aggs)


def domain_counts(views: DataFrame, exact: bool = False, rsd: float = 0.05) -> DataFrame:
    """``domain, view, unique`` per host over everything seen so far."""
    if exact:
        return _distinct_users(views, ["host"], ["domain"])
    return views.groupBy(F.col("host").alias("domain")).agg(
        F.count("uid").alias("view"), F.approx_count_distinct("uid", rsd).alias("unique"))


def rank_domains(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most views, ties by host, NULL first."""
    return counts.orderBy(F.col("view").desc(), F.col("domain").asc_nulls_first()).limit(k)


def zone_windows(views: DataFrame, size: str = "2 seconds", slide: str = "1 second", suffix: str = ".ru",
                 exact: bool = False, rsd: float = 0.05) -> DataFrame:
    """``window_start, window_end, zone, view, unique`` per event-time window
    and zone; events with no time are left out."""
    timed = views.where(F.col("event_ts").isNotNull()).select(
        F.window("event_ts", size, slide).alias("w"), zone_of("host", suffix).alias("zone"), "uid")
    if exact:
        counted = _distinct_users(timed, ["w", "zone"], ["w", "zone"])
    else:
        counted = timed.groupBy("w", "zone").agg(
            F.count("uid").alias("view"), F.approx_count_distinct("uid", rsd).alias("unique"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "zone", "view", "unique")


def rank_zone_windows(counts: DataFrame, k: int = 20) -> DataFrame:
    """Earliest windows first, then most views, then zone; the first ``k``."""
    return counts.orderBy(F.col("window_start").asc(), F.col("view").desc(), F.col("zone").asc()).limit(k)


def tumbling_zone_counts(views: DataFrame, size: str = "1 minute", suffix: str = ".ru") -> DataFrame:
    """Views and messages per non-overlapping window and zone."""
    timed = views.where(F.col("event_ts").isNotNull())
    counted = timed.groupBy(F.window("event_ts", size).alias("w"), zone_of("host", suffix).alias("zone")).agg(
        F.count("uid").alias("view"), F.count(F.lit(1)).alias("messages"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "zone", "view", "messages")


def hourly_zone_share(views: DataFrame, size: str = "1 hour", suffix: str = ".ru") -> DataFrame:
    """Per non-overlapping window: views, views inside the zone and their
    share. One aggregation keyed by window only, so a stream needs no second
    stateful step and the share is a projection of the running counts."""
    timed = views.where(F.col("event_ts").isNotNull())
    inside = F.col("host").endswith(suffix) & F.col("uid").isNotNull()
    counted = timed.groupBy(F.window("event_ts", size).alias("w")).agg(
        F.count("uid").alias("views"), F.count_if(inside).alias("zone_views"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "views", "zone_views",
                          F.try_divide(F.col("zone_views").cast("double"), F.col("views")).alias("zone_share"))


def host_minute_counts(views: DataFrame, size: str = "1 minute") -> DataFrame:
    """Views per non-overlapping window and host."""
    timed = views.where(F.col("event_ts").isNotNull())
    counted = timed.groupBy(F.window("event_ts", size).alias("w"), "host").agg(F.count("uid").alias("view"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "host", "view")


def delivery_lag(messages: DataFrame, size: str = "1 minute", late_seconds: int = 60) -> DataFrame:
    """Per non-overlapping window of broker time: messages, messages with an
    event time, the mean and largest lag of broker time behind event time in
    seconds, and messages delivered more than ``late_seconds`` after their
    event, to watch how far the pipeline runs behind.

    Works on the raw message columns, so undecodable messages still count;
    one aggregation keyed by window, partial on the map side.
    """
    event_ts = epoch_to_timestamp(F.get(F.split(F.col("value").cast("string"), "\t"), 0))
    lag = (F.unix_micros("broker_ts") - F.unix_micros(event_ts)) / F.lit(1_000_000.0)
    rows = messages.select("broker_ts", lag.alias("lag"))
    counted = rows.groupBy(F.window("broker_ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("lag").alias("timed"),
        F.avg("lag").alias("avg_lag_seconds"), F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > late_seconds).alias("late_messages"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "messages", "timed", "avg_lag_seconds", "max_lag_seconds", "late_messages")


def undecodable(messages: DataFrame) -> Column:
    """True for a message whose event time is not a number."""
    return epoch_to_timestamp(F.get(F.split(F.col("value").cast("string"), "\t"), 0)).isNull()


def offset_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages read, the first and last offset, offsets
    between them with no message, and messages that cannot be decoded.

    Gaps follow from the counts alone, so the state of a stream is four numbers
    for each partition, whatever the order of arrival.
    """
    counted = messages.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"), F.count_if(undecodable(messages)).alias("undecodable"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return counted.select("kafka_partition", "messages", "first_offset", "last_offset", missing.alias("missing"),
                          "undecodable")


def viewer_counts(views: DataFrame) -> DataFrame:
    """Per uid: messages and exact distinct non-NULL hosts."""
    with_uid = views.where(F.col("uid").isNotNull()).select("uid", "host")
    all_rows = with_uid.select("uid", "host", F.lit(1).alias("_msg"), F.lit(0).alias("_first"))
    firsts = (with_uid.where(F.col("host").isNotNull()).dropDuplicates(["uid", "host"])
              .select("uid", "host", F.lit(0).alias("_msg"), F.lit(1).alias("_first")))
    return all_rows.unionByName(firsts).groupBy("uid").agg(
        F.sum("_msg").cast("bigint").alias("views"), F.sum("_first").cast("bigint").alias("hosts"))


def rank_viewers(counts: DataFrame, k: int = 10) -> DataFrame:
    return counts.orderBy(F.col("views").desc(), F.col("uid").asc()).limit(k)


# ---------------------------------------------------------------- jobs over a data folder


def message_stream(spark: SparkSession, data_dir: str, table: str = "page_view_messages",
                   starting_offsets: str | dict = "earliest") -> DataFrame:
    """The captured page-view topic of ``data_dir`` replayed as a stream."""
    name = f"{table}.parquet"
    path = f"{data_dir.rstrip('/')}/{name}"
    # a stream source reads a folder: a table stored as one file is picked out
    # of its parent folder by name, a table stored as a folder is read whole
    files = spark.read.schema("value binary").parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return read_message_files(spark, data_dir, name, starting_offsets)
    return read_message_files(spark, path, "*.parquet", starting_offsets)


def _complete(spark: SparkSession, result: DataFrame, label: str, schema: str,
              single_file: bool = False) -> DataFrame:
    base = run_dir(spark, label)
    finish(start_complete(result, f"{base}/result", f"{base}/checkpoint", single_file=single_file))
    return read_result(spark, f"{base}/result", schema)


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_page_views(message_stream(spark, data_dir))


def run_domain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rank_domains(domain_counts(_views(spark, data_dir)))
    return _complete(spark, ranked, "domain-stats", "domain string, view bigint, unique bigint", True)


def run_domain_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rank_domains(domain_counts(_views(spark, data_dir), exact=True))
    return _complete(spark, ranked, "domain-stats-exact", "domain string, view bigint, unique bigint", True)


ZONE_SCHEMA = "window_start timestamp, window_end timestamp, zone string, view bigint, unique bigint"


def run_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rank_zone_windows(zone_windows(_views(spark, data_dir)))
    return _complete(spark, ranked, "zone-stats", ZONE_SCHEMA, True)


def run_zone_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rank_zone_windows(zone_windows(_views(spark, data_dir), exact=True))
    return _complete(spark, ranked, "zone-stats-exact", ZONE_SCHEMA, True)


def run_tumbling_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(spark, tumbling_zone_counts(_views(spark, data_dir)), "tumbling-zones",
                     "window_start timestamp, window_end timestamp, zone string, view bigint, messages bigint")


def run_views_per_host_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(spark, host_minute_counts(_views(spark, data_dir)), "host-minutes",
                     "window_start timestamp, window_end timestamp, host string, view bigint")


def run_hourly_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(spark, hourly_zone_share(_views(spark, data_dir)), "zone-share",
                     "window_start timestamp, window_end timestamp, views bigint, zone_views bigint, "
                     "zone_share double")


def run_delivery_lag_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(spark, delivery_lag(message_stream(spark, data_dir)), "delivery-lag",
                     "window_start timestamp, window_end timestamp, messages bigint, timed bigint, "
                     "avg_lag_seconds double, max_lag_seconds double, late_messages bigint")


OFFSET_REPORT_SCHEMA = ("kafka_partition int, messages bigint, first_offset bigint, last_offset bigint, "
                        "missing bigint, undecodable bigint")


def report_offsets(messages: DataFrame, out_path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep :func:`offset_report` current at ``out_path`` and print it on each
    trigger: once over the messages at hand, or ``every`` so often (such as
    ``"5 seconds"``) until stopped. Started again with the same ``checkpoint``,
    it goes on where it stopped."""
    return start_complete(offset_report(messages), out_path, checkpoint, once=every is None, processing_time=every,
                          show=True)


def run_topic_offset_report(spark: SparkSession, data_dir: str, start: dict[int, int] | None = None) -> DataFrame:
    """Report on the topic from the first offset to read of each partition
    named in ``start``, by default from offset 100 of partition 0."""
    base = run_dir(spark, "offset-report")
    messages = message_stream(spark, data_dir, starting_offsets={0: 100} if start is None else start)
    finish(report_offsets(messages, f"{base}/result", f"{base}/checkpoint"))
    return read_result(spark, f"{base}/result", OFFSET_REPORT_SCHEMA)


def run_top_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = rank_viewers(viewer_counts(_views(spark, data_dir)))
    return _complete(spark, ranked, "top-viewers", "uid string, views bigint, hosts bigint", True)


def store_page_views(spark: SparkSession, messages: DataFrame, table_path: str, quarantine_path: str,
                     checkpoint_base: str, once: bool = True) -> None:
    """Append decodable messages to the page-view table and messages with no
    numeric ts to the quarantine, each with its own checkpoint so that a
    restart resumes without gaps or repeats."""
    decoded = decode_page_views(messages)
    good = decoded.where(F.col("event_ts").isNotNull())
    bad = messages.where(undecodable(messages))
    finish(start_append(good, table_path, f"{checkpoint_base}/table", once=once),
           start_append(bad, quarantine_path, f"{checkpoint_base}/quarantine", once=once))


def run_decode_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "page-views")
    store_page_views(spark, message_stream(spark, data_dir), f"{base}/table", f"{base}/quarantine",
                     f"{base}/checkpoint")
    return spark.read.schema(DECODED_SCHEMA).parquet(f"{base}/table")


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

TOPIC_OFFSET_REPORT_SQL = r"""
SELECT kafka_partition, count(*) AS messages, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       count(*) FILTER (value IS NULL OR NOT regexp_matches(decode(value), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*(\t|$)'))
           AS undecodable
FROM page_view_messages WHERE kafka_partition <> 0 OR kafka_offset >= 100 GROUP BY 1
"""
