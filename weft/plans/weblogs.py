"""Web access-log warehouse: parse raw lines, store a day-partitioned table,
and answer traffic questions over it.

A raw line is ``ip``, one to three tabs, a ``yyyyMMddHHmmss`` time, then tab
separated request, page size, status and user agent. The parse keeps only the
first token of the agent. A line that does not match the whole pattern
becomes a row of NULLs, so the table always has one row per line.

Joins with the user and region tables pre-aggregate the log side per IP: the
busiest IPs hold a large share of all lines, and counting them before the
join turns a skewed many-to-many join into a join of one row per IP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from weft.functions.scalar import date_prefix, is_digits
from weft.operators.relational import top_k, top_k_per_group, with_share
from weft.operators.sessions import chain_pieces, cut_pieces
from weft.session import run_dir
from weft.sinks.tables import (
    ORC_TUNING,
    append_rows,
    compact_files,
    overwrite_partitions,
    register_table,
    write_orc,
)
from weft.sources.files import read_regex, read_table
from weft.sources.inventory import dataset_size, file_inventory

# The access-log line pattern; groups are ip, raw time, request, page size,
# HTTP status and the first token of the user agent.
LOG_PATTERN = r"(\S*)\t*(\S*)\t(\S*)\t(\d*)\t(\d*)\t(\S*)\s.*"

LOG_GROUPS = [("ip", "string"), ("raw_date", "string"), ("request", "string"),
              ("page_size", "int"), ("http_status", "int"), ("user_agent", "string")]

LOG_SCHEMA = StructType([
    StructField("ip", StringType()), StructField("request", StringType()),
    StructField("page_size", IntegerType()), StructField("http_status", IntegerType()),
    StructField("user_agent", StringType()), StructField("date", StringType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

USERS_SCHEMA = StructType([
    StructField("ip", StringType()), StructField("browser", StringType()),
    StructField("sex", StringType()), StructField("age", IntegerType()),
])
REGIONS_SCHEMA = StructType([StructField("ip", StringType()), StructField("region", StringType())])


# ---------------------------------------------------------------- parsing


def parse_log_lines(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Raw lines to ``ip, raw_date, request, page_size, http_status,
    user_agent, date`` (``date`` is the first 8 characters of the time)."""
    parsed = read_regex(lines, LOG_PATTERN, LOG_GROUPS, line_col=line_col, keep_line=keep_line)
    return parsed.withColumn("date", date_prefix("raw_date", 8))


def logs_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The rows of the logs table, one per raw line."""
    return parse_log_lines(lines, line_col).select(*LOG_COLUMNS)


def line_problem(parsed: DataFrame) -> DataFrame:
    """Add ``reason``: 'no_match' when the line does not match the pattern,
    'bad_date' when its time is not 14 digits, NULL for a good line."""
    reason = (F.when(F.col("raw_date").isNull(), F.lit("no_match"))
              .when(~is_digits("raw_date", 14), F.lit("bad_date")))
    return parsed.withColumn("reason", reason)


def request_epoch(raw_date_col: str = "raw_date"):
    """Seconds since the epoch of a ``yyyyMMddHHmmss`` time read as UTC, NULL
    unless it is 14 digits forming a real date and time."""
    raw = F.col(raw_date_col)
    ts = F.try_to_timestamp(F.concat(raw, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))
    return F.when(is_digits(raw, 14), F.unix_seconds(ts))


# ---------------------------------------------------------------- storage


def store_logs(logs: DataFrame, path: str) -> None:
    """Write (or rewrite) the day partitions of ``logs`` under ``path``;
    days not present in ``logs`` keep their files."""
    overwrite_partitions(logs.select(*LOG_COLUMNS), path, "date")


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """The stored logs table; ``date`` reads back as text."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def load_logs(spark: SparkSession, lines: DataFrame, path: str, table: str = "logs") -> DataFrame:
    """Parse ``lines``, store them partitioned by day at ``path``, register
    the table as ``table`` and return it."""
    store_logs(logs_from_lines(lines), path)
    return register_table(spark, table, path, LOG_SCHEMA, partition_by=["date"])


def append_logs(spark: SparkSession, lines: DataFrame, path: str, split_day: str = "20260301") -> DataFrame:
    """Store the lines dated before ``split_day``, then append the rest
    (later days, undated rows and late rows of stored days) to the same table
    without rewriting any stored file."""
    logs = logs_from_lines(lines)
    early = F.col("date") < F.lit(split_day)
    store_logs(logs.where(early), path)
    append_rows(logs.where(~early | F.col("date").isNull()), path, by="date")
    return read_logs(spark, path)


def compact_logs(spark: SparkSession, source_path: str, target_path: str, max_files: int = 1,
                 target_bytes: int | None = None) -> DataFrame:
    """Rewrite the stored logs at a new location with at most ``max_files``
    data files per day; the source stays untouched. With ``target_bytes``
    each day instead gets one file per ``target_bytes`` of its stored data
    (at least one), so a large day is written by several tasks."""
    sizes = None
    if target_bytes is not None:
        sizes = log_dataset_size(spark, source_path).select(
            "date", F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes)).cast("int").alias("files"))
    compact_files(read_logs(spark, source_path), target_path, "date", max_files, files_per_partition=sizes)
    return read_logs(spark, target_path)


def log_file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of the stored logs: file, date, bytes, rows."""
    return file_inventory(spark, path, schema=LOG_SCHEMA, partition_col="date").select(
        "file", "date", "bytes", "rows")


def log_dataset_size(spark: SparkSession, path: str) -> DataFrame:
    """Files, bytes and rows per day partition of the stored logs."""
    return dataset_size(log_file_inventory(spark, path), "date").select("date", "files", "bytes", "rows")


def store_logs_orc(logs: DataFrame, path: str, tuning: dict[str, str] | None = None) -> None:
    """Store the logs again as ORC with writer tuning (``ORC_TUNING`` keys),
    rows sorted by agent and size so stripe statistics can skip data."""
    t = dict(ORC_TUNING, **(tuning or {}))
    write_orc(logs.select(*LOG_COLUMNS), path, codec=t["orc.compress"],
              buffer_size=int(t["orc.compress.size"]), stripe_size=int(t["orc.stripe.size"]),
              strategy=t["orc.compression.strategy"], sort_by=["user_agent", "page_size"])


# ---------------------------------------------------------------- queries


def busiest_days(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days with the most rows, ties by date ascending."""
    counts = logs.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("num"))
    return top_k(counts, [F.col("num").desc(), F.col("date").asc()], k)


def visits_by_browser_and_sex(logs: DataFrame, users: DataFrame, k: int = 10,
                              shuffled: bool = False) -> DataFrame:
    """Joined (log row, user row) pairs per browser, split into exact 'male'
    and 'female' counts; the first ``k`` browsers, NULL first.

    Equal to counting the inner join on ip, but each side is first reduced
    to one row per ip (and browser): a pair count is then a product.
    ``shuffled`` forces a sort-merge join on ip, for clusters where the
    profile table must never be broadcast; by default the adaptive planner
    picks the strategy from the measured sizes.
    """
    per_ip = logs.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("n_logs"))
    per_user = users.groupBy("ip", "browser").agg(
        F.count_if(F.col("sex") == "male").alias("n_male"),
        F.count_if(F.col("sex") == "female").alias("n_female"))
    joined = per_ip.join(per_user.hint("merge") if shuffled else per_user, "ip")
    totals = joined.groupBy("browser").agg(
        F.sum(F.col("n_logs") * F.col("n_male")).alias("male"),
        F.sum(F.col("n_logs") * F.col("n_female")).alias("female"))
    return top_k(totals, [F.col("browser").asc_nulls_first()], k)


def selective_count(logs: DataFrame, agent: str = "Chrome/5.0", low: int = 500, high: int = 1500) -> DataFrame:
    """Rows from ``agent`` with ``low < page_size < high``."""
    hit = (F.col("user_agent") == agent) & (F.col("page_size") > low) & (F.col("page_size") < high)
    return logs.where(hit).agg(F.count(F.lit(1)).alias("count"))


def requests_by_region(logs: DataFrame, regions: DataFrame) -> DataFrame:
    """Joined rows and distinct client IPs per region (NULL region a group)."""
    per_ip = logs.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("n_logs"))
    joined = per_ip.join(regions.select("ip", "region"), "ip")
    return joined.groupBy("region").agg(F.sum("n_logs").alias("requests"),
                                        F.count_distinct("ip").alias("ips"))


def error_rate_by_region(logs: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region (NULL region a group): joined rows, server (5xx) and
    client (4xx) errors and their combined share, to see where failures
    cluster. An IP listed under several regions counts in each.

    Rows are counted per IP before the join, so a hot IP reaches the join as
    one row, and the join fans out per-IP totals rather than raw rows.
    """
    status = F.col("http_status")
    per_ip = logs.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(status.between(500, 599)).alias("n5"),
        F.count_if(status.between(400, 499)).alias("n4"))
    joined = per_ip.join(regions.select("ip", "region"), "ip")
    per_region = joined.groupBy("region").agg(
        F.sum("n").alias("requests"), F.sum("n5").alias("server_errors"),
        F.sum("n4").alias("client_errors"))
    rate = (F.col("server_errors") + F.col("client_errors")) / F.col("requests")
    return per_region.withColumn("error_rate", rate.cast("double"))


def visits_by_age_band(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Joined rows and distinct IPs per ten-year age band of the visitor."""
    per_ip = logs.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("n_logs"))
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    per_user = users.select("ip", band.alias("age_band")).groupBy("ip", "age_band").agg(
        F.count(F.lit(1)).alias("n_users"))
    joined = per_ip.join(per_user, "ip")
    return joined.groupBy("age_band").agg(
        F.sum(F.col("n_logs") * F.col("n_users")).alias("visits"),
        F.count_distinct("ip").alias("ips"))


def status_counts_by_day(logs: DataFrame) -> DataFrame:
    """Rows per (date, http_status)."""
    return (logs.where(F.col("date").isNotNull()).groupBy("date", "http_status")
            .agg(F.count(F.lit(1)).alias("requests")))


def error_rate_by_day(logs: DataFrame) -> DataFrame:
    """Per day: all rows, 5xx rows, 4xx rows and their combined share."""
    status = F.col("http_status")
    per_day = logs.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.count_if(status.between(400, 499)).alias("client_errors"))
    rate = (F.col("server_errors") + F.col("client_errors")) / F.col("requests")
    return per_day.withColumn("error_rate", rate.cast("double"))


def error_pages_by_day(logs: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` URLs with the most server errors (5xx): ``date,
    rank, request, server_errors, requests`` where ``requests`` counts every
    request to that URL on that day. Ties go to the smaller URL.

    One grouped count per (day, URL) combines partially on the map side;
    the ranking window lets Spark keep at most ``k`` rows per day in each
    task before the rows of a day meet, so a busy day costs no more memory
    than any other.
    """
    req = F.col("request")
    per_page = (logs.where(F.col("date").isNotNull() & req.isNotNull() & (req != ""))
                .groupBy("date", "request")
                .agg(F.count_if(F.col("http_status").between(500, 599)).alias("server_errors"),
                     F.count(F.lit(1)).alias("requests"))
                .where(F.col("server_errors") > 0))
    ranked = top_k_per_group(per_page, ["date"], [F.col("server_errors").desc(), req.asc()], k,
                             rank_col="rank")
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "request", "server_errors",
                         "requests")


def bytes_by_day(logs: DataFrame) -> DataFrame:
    """Per day: rows, rows with a size, total and mean size."""
    per_day = logs.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("page_size").alias("sized"),
        F.sum(F.col("page_size").cast("bigint")).alias("total_bytes"))
    return per_day.withColumn("avg_bytes", F.try_divide(F.col("total_bytes").cast("double"), F.col("sized")))


def top_requested_pages(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested URLs with their distinct client IPs."""
    req = F.col("request")
    per_page = logs.where(req.isNotNull() & (req != "")).groupBy("request").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("ips"))
    return top_k(per_page, [F.col("hits").desc(), F.col("request").asc()], k)


def top_user_agents(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent agent tokens and their share of agent rows."""
    agent = F.col("user_agent")
    named = logs.where(agent.isNotNull() & (agent != ""))
    per_agent = named.groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests"))
    total = per_agent.agg(F.sum("requests").alias("total"))
    top = top_k(per_agent, [F.col("requests").desc(), F.col("user_agent").asc()], k)
    return with_share(top, "requests", total, "total")


def hourly_request_profile(parsed: DataFrame) -> DataFrame:
    """Rows per hour of day (as written in the time) and their share."""
    timed = parsed.where(is_digits("raw_date", 14)).select(
        F.substring("raw_date", 9, 2).cast("int").alias("hour"))
    per_hour = timed.groupBy("hour").agg(F.count(F.lit(1)).alias("requests"))
    total = per_hour.agg(F.sum("requests").alias("total"))
    return with_share(per_hour, "requests", total, "total")


def peak_ip_request_rates(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` client IPs with the most requests in any one minute (as
    written in the time), with their total requests and active minutes, to
    spot crawlers and floods. Ties go to the smaller IP.

    Requests are counted per (IP, minute) first, combining on the map side,
    so a flooding IP reaches the per-IP step as one row per minute; the final
    ranking keeps k rows per task.
    """
    timed = parsed.where(F.col("ip").isNotNull() & is_digits("raw_date", 14)).select(
        "ip", F.substring("raw_date", 1, 12).alias("minute"))
    per_minute = timed.groupBy("ip", "minute").agg(F.count(F.lit(1)).alias("n"))
    per_ip = per_minute.groupBy("ip").agg(
        F.max("n").alias("peak_per_minute"), F.sum("n").alias("requests"),
        F.count(F.lit(1)).alias("active_minutes"))
    return top_k(per_ip, [F.col("peak_per_minute").desc(), F.col("ip").asc()], k)


def unique_ips_per_day(logs: DataFrame) -> DataFrame:
    """Rows and exact distinct IPs per day."""
    return logs.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("ips"))


def new_and_returning_ips_per_day(logs: DataFrame) -> DataFrame:
    """Per day: rows with a client IP, distinct IPs, IPs seen that day for
    the first time in the whole table and IPs seen on an earlier day.

    Rows are first reduced to one per (IP, day), combining partially on the
    map side, so the per-IP window that finds each IP's first day sees at
    most one row per day of a hot IP, never its raw requests.
    """
    ip = F.col("ip")
    per_ip_day = (logs.where(F.col("date").isNotNull() & ip.isNotNull())
                  .groupBy("ip", "date").agg(F.count(F.lit(1)).alias("n")))
    first_day = F.min("date").over(Window.partitionBy("ip"))
    flagged = per_ip_day.withColumn("_new", (F.col("date") == first_day).cast("int"))
    per_day = flagged.groupBy("date").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("ips"),
        F.sum("_new").cast("bigint").alias("new_ips"))
    return per_day.withColumn("returning_ips", F.col("ips") - F.col("new_ips"))


def approx_unique_ips_per_day(logs: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Rows and HyperLogLog++ distinct-IP estimates per day."""
    return logs.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd).alias("approx_ips"))


def page_size_percentiles(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50/90/99th percentiles of page size.

    ``accuracy`` bounds the rank error at ``n / accuracy``; the sketches are
    merged across tasks, so no task sees all sizes.
    """
    q = F.percentile_approx("page_size", [0.5, 0.9, 0.99], accuracy)
    return logs.agg(F.count("page_size").alias("n"), q.alias("_q")).select(
        "n", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"), F.get("_q", 2).alias("p99"))


def dedup_log_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct raw lines and how many input rows hold each."""
    return lines.groupBy(F.col(line_col).alias("line")).agg(F.count(F.lit(1)).alias("copies"))


def ip_sessions(parsed: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Visits per IP: a new session starts when more than ``gap_seconds``
    pass between consecutive requests.

    Work is bounded however hot one IP is. Requests are first counted per
    (ip, second). Sessions are then cut inside (ip, time bucket) groups,
    which hold at most ``bucket_seconds`` rows, and the pieces are chained
    per IP; an IP has at most (time span / gap + time span / bucket) pieces
    whatever its traffic.
    """
    t = request_epoch()
    seconds = (parsed.where(F.col("ip").isNotNull()).select("ip", t.alias("t"))
               .where(F.col("t").isNotNull())
               .groupBy("ip", "t").agg(F.count(F.lit(1)).alias("n")))
    pieces = cut_pieces(seconds, "ip", "t", gap_seconds, bucket_seconds).groupBy("ip", "bucket", "piece").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.sum("n").alias("n"))
    pieces = chain_pieces(pieces, "ip", "first_t", "last_t", gap_seconds)
    sessions = pieces.groupBy("ip", "session").agg(
        F.min("first_t").alias("start"), F.max("last_t").alias("end"), F.sum("n").alias("requests"))
    return sessions.select("ip", F.timestamp_seconds("start").alias("session_start"),
                           F.timestamp_seconds("end").alias("session_end"),
                           F.col("requests").cast("bigint").alias("requests"))


# Visit-length bands: (label, longest visit in the band in seconds), shortest
# band first; longer visits fall in "2h+".
SESSION_BANDS = [("0s", 0), ("1s-1m", 60), ("1m-5m", 300), ("5m-30m", 1800), ("30m-2h", 7200)]


def session_length_profile(sessions: DataFrame) -> DataFrame:
    """How long visits last and how many requests they hold, per length
    band: ``band_order, length_band, sessions, requests, avg_requests,
    avg_seconds``. The bands are a fixed list, so the shuffle carries one
    partial row per band and task."""
    seconds = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    order, label = F.lit(len(SESSION_BANDS)), F.lit("2h+")
    for i, (name, upper) in reversed(list(enumerate(SESSION_BANDS))):
        order = F.when(F.col("_s") <= upper, F.lit(i)).otherwise(order)
        label = F.when(F.col("_s") <= upper, F.lit(name)).otherwise(label)
    banded = sessions.select(seconds.alias("_s"), "requests").select(
        order.alias("band_order"), label.alias("length_band"), "_s", "requests")
    return banded.groupBy("band_order", "length_band").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("requests").cast("bigint").alias("requests"),
        F.avg(F.col("requests").cast("double")).alias("avg_requests"),
        F.avg(F.col("_s").cast("double")).alias("avg_seconds"))


def register_user_tables(spark: SparkSession, users: DataFrame, regions: DataFrame) -> DataFrame:
    """Register the profile and region inputs as ``users`` and ``ip_regions``
    with their declared schemas, replacing earlier definitions, and report
    the rows readable through each name."""
    typed_users = users.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in USERS_SCHEMA.fields])
    typed_regions = regions.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REGIONS_SCHEMA.fields])
    typed_users.createOrReplaceTempView("users")
    typed_regions.createOrReplaceTempView("ip_regions")
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n in ("users", "ip_regions")]
    return counts[0].unionByName(counts[1])


# ---------------------------------------------------------------- jobs over a data folder


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log_lines", spread=True)


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs_from_lines(_lines(spark, data_dir))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log_lines(_lines(spark, data_dir))


def run_load_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_logs(spark, _lines(spark, data_dir), run_dir(spark, "logs"), table="logs")


def run_busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_days(_logs(spark, data_dir))


def run_visits_by_browser_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_by_browser_and_sex(_logs(spark, data_dir), read_table(spark, data_dir, "web_users"))


def run_selective_log_count(spark: SparkSession, data_dir: str, table: str = "logs_orc") -> DataFrame:
    path = run_dir(spark, "logs-orc")
    store_logs_orc(_logs(spark, data_dir), path)
    register_table(spark, table, path, LOG_SCHEMA, fmt="orc")
    return selective_count(spark.table(table))


def run_load_user_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return register_user_tables(spark, read_table(spark, data_dir, "web_users"),
                                read_table(spark, data_dir, "ip_regions"))


def run_error_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rate_by_region(_logs(spark, data_dir), read_table(spark, data_dir, "ip_regions"))


def run_requests_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests_by_region(_logs(spark, data_dir), read_table(spark, data_dir, "ip_regions"))


def run_append_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_logs(spark, _lines(spark, data_dir), run_dir(spark, "logs-appended"))


def run_compact_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    source = run_dir(spark, "logs")
    store_logs(_logs(spark, data_dir), source)
    return compact_logs(spark, source, run_dir(spark, "logs-compacted"), max_files=1)


def run_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "logs")
    store_logs(_logs(spark, data_dir), path)
    return log_file_inventory(spark, path)


def run_dataset_size(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "logs")
    store_logs(_logs(spark, data_dir), path)
    return log_dataset_size(spark, path)


def run_status_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts_by_day(_logs(spark, data_dir))


def run_error_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rate_by_day(_logs(spark, data_dir))


def run_bytes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return bytes_by_day(_logs(spark, data_dir))


def run_error_pages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_pages_by_day(_logs(spark, data_dir))


def run_top_requested_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_requested_pages(_logs(spark, data_dir))


def run_top_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_user_agents(_logs(spark, data_dir))


def run_peak_ip_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_ip_request_rates(_parsed(spark, data_dir))


def run_hourly_request_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_request_profile(_parsed(spark, data_dir))


def run_new_and_returning_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_and_returning_ips_per_day(_logs(spark, data_dir))


def run_unique_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_ips_per_day(_logs(spark, data_dir))


def run_approx_unique_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_unique_ips_per_day(_logs(spark, data_dir))


def run_page_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_size_percentiles(_logs(spark, data_dir))


def run_visits_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits_by_age_band(_logs(spark, data_dir), read_table(spark, data_dir, "web_users"))


def run_quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bad lines with their reason to a quarantine folder, load the good
    ones into the logs table, and return the quarantine."""
    checked = line_problem(parse_log_lines(_lines(spark, data_dir), keep_line=True))
    quarantine = run_dir(spark, "logs-quarantine")
    checked.where(F.col("reason").isNotNull()).select("line", "reason").write.mode("overwrite").parquet(quarantine)
    good = run_dir(spark, "logs")
    store_logs(checked.where(F.col("reason").isNull()), good)
    register_table(spark, "logs", good, LOG_SCHEMA, partition_by=["date"])
    return spark.read.schema("line string, reason string").parquet(quarantine)


def run_dedup_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_log_lines(_lines(spark, data_dir))


def run_ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ip_sessions(_parsed(spark, data_dir))


def run_session_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_length_profile(ip_sessions(_parsed(spark, data_dir)))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests
# Each statement computes a job's result from the raw tables, as an
# independent check of the Spark plan. They share the parse below.

PARSED_LOGS_CTE = r"""
WITH matched AS (
    SELECT line,
           regexp_full_match(line, '(?s)(\S*)\t*(\S*)\t(\S*)\t(\d*)\t(\d*)\t(\S*)\s.*') AS ok,
           regexp_extract(line, '(?s)^(\S*)\t*(\S*)\t(\S*)\t(\d*)\t(\d*)\t(\S*)\s.*$',
                          ['ip', 'raw_date', 'request', 'page_size', 'http_status', 'user_agent']) AS g
    FROM access_log_lines
), parsed AS (
    SELECT line,
           CASE WHEN ok THEN g.ip END AS ip,
           CASE WHEN ok THEN g.raw_date END AS raw_date,
           CASE WHEN ok THEN g.request END AS request,
           CASE WHEN ok THEN TRY_CAST(g.page_size AS INTEGER) END AS page_size,
           CASE WHEN ok THEN TRY_CAST(g.http_status AS INTEGER) END AS http_status,
           CASE WHEN ok THEN g.user_agent END AS user_agent,
           CASE WHEN ok AND g.raw_date <> '' THEN substr(g.raw_date, 1, 8) END AS date
    FROM matched
), logs AS (
    SELECT ip, request, page_size, http_status, user_agent, date FROM parsed
)
"""

LOGS_TABLE_SQL = PARSED_LOGS_CTE + "SELECT * FROM logs"

BUSIEST_DAYS_SQL = PARSED_LOGS_CTE + """
SELECT date, count(*)::BIGINT AS num FROM logs WHERE date IS NOT NULL
GROUP BY date ORDER BY num DESC, date LIMIT 10
"""

VISITS_BY_BROWSER_AND_SEX_SQL = PARSED_LOGS_CTE + """
SELECT u.browser,
       count(*) FILTER (WHERE u.sex = 'male')::BIGINT AS male,
       count(*) FILTER (WHERE u.sex = 'female')::BIGINT AS female
FROM logs l JOIN web_users u ON l.ip = u.ip
GROUP BY u.browser ORDER BY u.browser NULLS FIRST LIMIT 10
"""

SELECTIVE_LOG_COUNT_SQL = PARSED_LOGS_CTE + """
SELECT count(*)::BIGINT AS count FROM logs
WHERE user_agent = 'Chrome/5.0' AND page_size > 500 AND page_size < 1500
"""

LOAD_USER_TABLES_SQL = """
SELECT 'users' AS table_name, count(*)::BIGINT AS rows FROM web_users
UNION ALL SELECT 'ip_regions', count(*)::BIGINT FROM ip_regions
"""

REQUESTS_BY_REGION_SQL = PARSED_LOGS_CTE + """
SELECT r.region, count(*)::BIGINT AS requests, count(DISTINCT l.ip)::BIGINT AS ips
FROM logs l JOIN ip_regions r ON l.ip = r.ip GROUP BY r.region
"""

ERROR_RATE_BY_REGION_SQL = PARSED_LOGS_CTE + """
SELECT r.region, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE l.http_status BETWEEN 500 AND 599)::BIGINT AS server_errors,
       count(*) FILTER (WHERE l.http_status BETWEEN 400 AND 499)::BIGINT AS client_errors,
       (count(*) FILTER (WHERE l.http_status BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_rate
FROM logs l JOIN ip_regions r ON l.ip = r.ip GROUP BY r.region
"""

STATUS_COUNTS_BY_DAY_SQL = PARSED_LOGS_CTE + """
SELECT date, http_status, count(*)::BIGINT AS requests FROM logs WHERE date IS NOT NULL
GROUP BY date, http_status
"""

ERROR_RATE_BY_DAY_SQL = PARSED_LOGS_CTE + """
SELECT date, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599)::BIGINT AS server_errors,
       count(*) FILTER (WHERE http_status BETWEEN 400 AND 499)::BIGINT AS client_errors,
       (count(*) FILTER (WHERE http_status BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_rate
FROM logs WHERE date IS NOT NULL GROUP BY date
"""

BYTES_BY_DAY_SQL = PARSED_LOGS_CTE + """
SELECT date, count(*)::BIGINT AS requests, count(page_size)::BIGINT AS sized,
       sum(page_size)::BIGINT AS total_bytes,
       CASE WHEN count(page_size) > 0 THEN sum(page_size)::DOUBLE / count(page_size) END AS avg_bytes
FROM logs WHERE date IS NOT NULL GROUP BY date
"""

ERROR_PAGES_BY_DAY_SQL = PARSED_LOGS_CTE + """
, per_page AS (
    SELECT date, request, count(*) FILTER (WHERE http_status BETWEEN 500 AND 599)::BIGINT AS server_errors,
           count(*)::BIGINT AS requests
    FROM logs WHERE date IS NOT NULL AND request IS NOT NULL AND request <> '' GROUP BY date, request
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY server_errors DESC, request) AS rank
    FROM per_page WHERE server_errors > 0
)
SELECT date, rank::INTEGER AS rank, request, server_errors, requests FROM ranked WHERE rank <= 5
"""

TOP_REQUESTED_PAGES_SQL = PARSED_LOGS_CTE + """
SELECT request, count(*)::BIGINT AS hits, count(DISTINCT ip)::BIGINT AS ips
FROM logs WHERE request IS NOT NULL AND request <> ''
GROUP BY request ORDER BY hits DESC, request LIMIT 20
"""

TOP_USER_AGENTS_SQL = PARSED_LOGS_CTE + """
, named AS (SELECT user_agent FROM logs WHERE user_agent IS NOT NULL AND user_agent <> '')
SELECT user_agent, count(*)::BIGINT AS requests,
       count(*)::DOUBLE / (SELECT count(*) FROM named) AS share
FROM named GROUP BY user_agent ORDER BY requests DESC, user_agent LIMIT 10
"""

PEAK_IP_REQUEST_RATES_SQL = PARSED_LOGS_CTE + """
, per_minute AS (
    SELECT ip, substr(raw_date, 1, 12) AS minute, count(*) AS n FROM parsed
    WHERE ip IS NOT NULL AND regexp_full_match(raw_date, '[0-9]{14}') GROUP BY 1, 2
)
SELECT ip, max(n)::BIGINT AS peak_per_minute, sum(n)::BIGINT AS requests, count(*)::BIGINT AS active_minutes
FROM per_minute GROUP BY ip ORDER BY peak_per_minute DESC, ip LIMIT 20
"""

HOURLY_REQUEST_PROFILE_SQL = PARSED_LOGS_CTE + """
, timed AS (SELECT CAST(substr(raw_date, 9, 2) AS INTEGER) AS hour FROM parsed
            WHERE regexp_full_match(raw_date, '[0-9]{14}'))
SELECT hour, count(*)::BIGINT AS requests, count(*)::DOUBLE / (SELECT count(*) FROM timed) AS share
FROM timed GROUP BY hour
"""

UNIQUE_IPS_PER_DAY_SQL = PARSED_LOGS_CTE + """
SELECT date, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS ips
FROM logs WHERE date IS NOT NULL GROUP BY date
"""

NEW_AND_RETURNING_IPS_PER_DAY_SQL = PARSED_LOGS_CTE + """
, per_ip_day AS (
    SELECT ip, date, count(*) AS n FROM logs WHERE date IS NOT NULL AND ip IS NOT NULL GROUP BY ip, date
), firsts AS (SELECT ip, min(date) AS first_date FROM per_ip_day GROUP BY ip)
SELECT date, sum(n)::BIGINT AS requests, count(*)::BIGINT AS ips,
       count(*) FILTER (WHERE date = first_date)::BIGINT AS new_ips,
       count(*) FILTER (WHERE date > first_date)::BIGINT AS returning_ips
FROM per_ip_day JOIN firsts USING (ip) GROUP BY date
"""

VISITS_BY_AGE_BAND_SQL = PARSED_LOGS_CTE + """
SELECT CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, count(*)::BIGINT AS visits,
       count(DISTINCT l.ip)::BIGINT AS ips
FROM logs l JOIN web_users u ON l.ip = u.ip GROUP BY 1
"""

QUARANTINE_LOG_LINES_SQL = PARSED_LOGS_CTE + """
SELECT line, CASE WHEN raw_date IS NULL THEN 'no_match' ELSE 'bad_date' END AS reason
FROM parsed WHERE raw_date IS NULL OR NOT regexp_full_match(raw_date, '[0-9]{14}')
"""

DEDUP_LOG_LINES_SQL = """
SELECT line, count(*)::BIGINT AS copies FROM access_log_lines GROUP BY line
"""

IP_SESSIONS_SQL = PARSED_LOGS_CTE + """
, timed AS (
    SELECT ip, epoch(strptime(raw_date, '%Y%m%d%H%M%S'))::BIGINT AS t FROM parsed
    WHERE ip IS NOT NULL AND regexp_full_match(raw_date, '[0-9]{14}')
      AND try_strptime(raw_date, '%Y%m%d%H%M%S') IS NOT NULL
), flagged AS (
    SELECT ip, t, CASE WHEN t - lag(t) OVER (PARTITION BY ip ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS new
    FROM timed
), numbered AS (
    SELECT ip, t, sum(new) OVER (PARTITION BY ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS s FROM flagged
)
SELECT ip, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS session_end,
       count(*)::BIGINT AS requests
FROM numbered GROUP BY ip, s
"""

SESSION_LENGTH_PROFILE_SQL = """
WITH sessions AS (""" + IP_SESSIONS_SQL + """), banded AS (
    SELECT epoch(session_end)::BIGINT - epoch(session_start)::BIGINT AS s, requests FROM sessions
)
SELECT CASE WHEN s <= 0 THEN 0 WHEN s <= 60 THEN 1 WHEN s <= 300 THEN 2 WHEN s <= 1800 THEN 3
            WHEN s <= 7200 THEN 4 ELSE 5 END AS band_order,
       CASE WHEN s <= 0 THEN '0s' WHEN s <= 60 THEN '1s-1m' WHEN s <= 300 THEN '1m-5m'
            WHEN s <= 1800 THEN '5m-30m' WHEN s <= 7200 THEN '30m-2h' ELSE '2h+' END AS length_band,
       count(*)::BIGINT AS sessions, sum(requests)::BIGINT AS requests, avg(requests::DOUBLE) AS avg_requests,
       avg(s::DOUBLE) AS avg_seconds
FROM banded GROUP BY 1, 2
"""
