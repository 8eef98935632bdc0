"""Traffic over time from the stored logs: each site against its own recent
past and its coming week, visitors coming back week after week, and how many
visits are under way at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.scalar import is_digits, url_host
from weft.plans.weblogs import IP_SESSIONS_SQL, PARSED_LOGS_CTE, run_ip_sessions, run_load_logs
from weft.session import ensure_checkpoint_dir, run_dir


def _day(date: str = "date") -> Column:
    """The calendar day of a ``yyyyMMdd`` text, NULL unless it is a real one."""
    return F.when(is_digits(date, 8), F.try_to_date(F.col(date), "yyyyMMdd"))


def _requests_per_host_and_day(logs: DataFrame) -> DataFrame:
    return (logs.select(url_host("request").alias("host"), _day().alias("day"))
            .where((F.col("host") != "") & F.col("day").isNotNull())
            .groupBy("host", "day").agg(F.count(F.lit(1)).alias("n")))


def host_traffic_changes(logs: DataFrame, days: int = 7) -> DataFrame:
    """Per site and day: requests, their mean over the up to ``days`` calendar
    days before, and the ratio of the two, to spot outages and surges.

    Days without requests count as 0, and a site that falls silent is reported
    for as long as its mean is above 0. ``mean_before`` is NULL on the first
    day of the calendar.

    No calendar is built: each daily count is added to the following days
    as well, so a silent day appears exactly when an earlier one reaches it.
    """
    daily = _requests_per_host_and_day(logs)
    calendar = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    reach = F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later")
    held = (daily.select("host", "day", "n", reach)
            .select("host", F.date_add("day", F.col("later")).alias("day"),
                    F.when(F.col("later") == 0, F.col("n")).otherwise(0).alias("now"),
                    F.when(F.col("later") > 0, F.col("n")).otherwise(0).alias("before"))
            .where(F.col("day") <= calendar.getField("last"))
            .groupBy("host", "day").agg(F.sum("now").alias("requests"), F.sum("before").alias("_before")))
    span = F.least(F.lit(days), F.date_diff("day", calendar.getField("first")))
    mean = F.when(span > 0, F.col("_before") / span)
    return held.select("host", "day", "requests", mean.alias("mean_before")).withColumn(
        "change", F.try_divide(F.col("requests").cast("double"), F.col("mean_before")))


def visitor_retention(logs: DataFrame) -> DataFrame:
    """Per week of first visit and later week: the visitors seen again and
    their share of all visitors first seen in that week. Weeks start on Monday.

    A visitor's requests are reduced to one row per week before anything else,
    so the busiest address weighs no more than the weeks of the table.
    """
    weeks = (logs.where(F.col("ip") != "").select("ip", F.date_trunc("week", _day()).cast("date").alias("week"))
             .where(F.col("week").isNotNull()).distinct())
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("ip")))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counted = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("visitors"))
    started = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("share", F.col("visitors") / started)


DAY = 86_400


def concurrent_visits(sessions: DataFrame) -> DataFrame:
    """Per calendar day (UTC): the visits open in it, the most open in one
    second, and the first second with that many.

    A visit is open from its first to its last request, both included. It is
    cut at midnight, and each day then adds up its own openings and closings
    per second, so a day is at most 86,400 rows however many visits it has.
    """
    start, end = F.unix_seconds("session_start"), F.unix_seconds("session_end")
    days = F.explode(F.sequence(F.floor(start / DAY), F.floor(end / DAY))).alias("d")
    parts = sessions.select(start.alias("start"), end.alias("end"), days)
    opened = F.greatest(F.col("start"), F.col("d") * DAY)
    changes = F.array(F.struct(opened.alias("t"), F.lit(1).alias("change"), F.lit(1).alias("visits")),
                      F.struct((F.col("end") + 1).alias("t"), F.lit(-1).alias("change"), F.lit(0).alias("visits")))
    steps = (parts.select("d", F.explode(changes).alias("c")).where(F.col("c.t") < (F.col("d") + 1) * DAY)
             .groupBy("d", F.col("c.t").alias("t"))
             .agg(F.sum("c.change").alias("change"), F.sum("c.visits").alias("visits")))
    so_far = Window.partitionBy("d").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peaks = steps.withColumn("open", F.sum("change").over(so_far)).groupBy("d").agg(
        F.sum("visits").alias("visits"), F.max(F.struct("open", (-F.col("t")).alias("before"))).alias("top"))
    return peaks.select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "visits",
                        F.col("top.open").alias("peak"), F.timestamp_seconds(-F.col("top.before")).alias("peak_at"))


def forecast_week(daily: DataFrame, first_day: Column, last_day: Column, days: int = 28) -> DataFrame:
    """``host, day, forecast``: requests expected on each of the seven days
    after ``last_day``, for every host of ``daily`` (``host, day, n``) seen by then.

    A host's mean over the last ``days`` days (fewer where the calendar, from
    ``first_day`` on, is shorter) is moved towards the mean of the same weekday,
    by as much as weekdays differ beyond what chance alone would give: not at
    all for noise, fully where weeks repeat exactly.
    """
    span = F.least(F.lit(days), F.date_diff(last_day, first_day) + 1)
    # days back from the end: 0 is the last day, and a weekday is this number modulo 7
    back = F.date_diff(last_day, F.col("day"))
    sums = (daily.where(back >= 0).groupBy("host", F.pmod(back, F.lit(7)).alias("weekday"))
            .agg(F.coalesce(F.sum(F.when(back < span, F.col("n"))), F.lit(0)).cast("double").alias("total"),
                 F.coalesce(F.sum(F.when(back < span, F.col("n") * F.col("n").cast("double"))), F.lit(0.0)).alias("squares"))
            .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("weekday", "total"))).alias("totals"),
                                 F.sum("total").alias("total"), F.sum("squares").alias("squares")))
    week = sums.select("host", "total", "squares", span.alias("span"), F.transform(
        F.sequence(F.lit(0), F.lit(6)), lambda d: F.struct(
            F.coalesce(F.try_element_at("totals", d), F.lit(0.0)).alias("total"),
            F.ceil((span - d) / 7).alias("days"))).alias("weekdays"))
    mean = F.col("total") / F.col("span")
    explained = F.aggregate("weekdays", F.lit(0.0), lambda s, w: s + F.coalesce(
        F.try_divide(w["total"] * w["total"], w["days"]), F.lit(0.0)))
    between = (explained - F.col("total") * mean) / 6
    within = F.try_divide(F.greatest(F.col("squares") - explained, F.lit(0.0)), F.col("span") - 7)
    weight = F.when((F.col("span") >= 14) & (between > 0),
                    F.greatest(1 - F.try_divide(within, between), F.lit(0.0))).otherwise(0.0)
    ahead = week.select("host", mean.alias("mean"), weight.alias("weight"), "weekdays",
                        F.explode(F.sequence(F.lit(1), F.lit(7))).alias("ahead"))
    same = F.get("weekdays", 7 - F.col("ahead"))
    usual = F.coalesce(F.try_divide(same["total"], same["days"]), F.col("mean"))
    return ahead.select("host", F.date_add(last_day, F.col("ahead")).alias("day"),
                        (F.col("mean") + F.col("weight") * (usual - F.col("mean"))).alias("forecast"))


def forecast_requests(logs: DataFrame, path: str) -> DataFrame:
    """Write the requests expected per host on the seven days after the logs to
    ``path``, and return a test of the method: the last seven known days as
    forecast from the days before them, beside what came (0 on silent days).
    """
    ensure_checkpoint_dir(logs.sparkSession)
    daily = _requests_per_host_and_day(logs).checkpoint()
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    forecast_week(daily, first, last).write.parquet(path)
    tested = forecast_week(daily, first, F.date_sub(last, 7))
    return tested.join(daily, ["host", "day"], "left").select(
        "host", "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("requests"), "forecast")


def run_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrent_visits(run_ip_sessions(spark, data_dir))


def run_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_requests(run_load_logs(spark, data_dir), run_dir(spark, "coming-days"))


def run_host_traffic_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_traffic_changes(run_load_logs(spark, data_dir))


def run_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_retention(run_load_logs(spark, data_dir))


VISITOR_RETENTION_SQL = PARSED_LOGS_CTE + """
, weeks AS (
    SELECT DISTINCT ip, date_trunc('week', try_strptime(date, '%Y%m%d'))::DATE AS week FROM logs
    WHERE ip <> '' AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY ip) AS cohort_week FROM weeks),
sizes AS (SELECT cohort_week, count(DISTINCT ip) AS size FROM cohorts GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS visitors, count(*) / any_value(size) AS share
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""

HOST_TRAFFIC_CHANGES_SQL = PARSED_LOGS_CTE + r"""
, daily AS (
    SELECT regexp_extract(request, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)', 1) AS host,
           try_strptime(date, '%Y%m%d')::DATE AS day, count(*) AS n
    FROM logs WHERE regexp_full_match(date, '[0-9]{8}') GROUP BY 1, 2),
kept AS (SELECT * FROM daily WHERE host <> '' AND day IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM kept),
filled AS (
    SELECT host, day, coalesce(n, 0) AS requests
    FROM (SELECT DISTINCT host FROM kept) CROSS JOIN days LEFT JOIN kept USING (host, day)),
meant AS (
    SELECT *, avg(requests) OVER (PARTITION BY host ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_before
    FROM filled)
SELECT host, day, requests::BIGINT AS requests, mean_before,
       CASE WHEN mean_before > 0 THEN requests / mean_before END AS change
FROM meant WHERE requests > 0 OR mean_before > 0
"""

# the most visits at once are reached in a second in which one opens
CONCURRENT_VISITS_SQL = "WITH sessions AS (" + IP_SESSIONS_SQL + """
), parts AS (
    SELECT d::DATE AS day, greatest(session_start, d) AS s, least(session_end, d + INTERVAL 86399 SECOND) AS e
    FROM (SELECT *, unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS d
          FROM sessions)),
openings AS (SELECT DISTINCT day, s AS second FROM parts),
counted AS (
    SELECT o.day, o.second, count(*) AS visits_open
    FROM openings o JOIN parts p ON p.day = o.day AND p.s <= o.second AND p.e >= o.second
    GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY visits_open DESC, second) AS place FROM counted)
SELECT day, (SELECT count(*) FROM parts p WHERE p.day = best.day) AS visits, visits_open AS peak, second AS peak_at
FROM best WHERE place = 1
"""
