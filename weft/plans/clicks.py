"""Moves between pages, and the pages where visits begin and end, from requests
that kept their referrer.

A request whose referrer is known is one move from the referring page to the
requested one. Pages are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.operators.sessions import chain_pieces, cut_pieces
from weft.plans.weblogs import request_epoch
from weft.sources.files import read_table


def moves(requests: DataFrame) -> DataFrame:
    """``ip, requested_at, from_page, to_page``: the requests that followed a
    link. ``-`` and empty text stand for a referrer that is not known."""
    known = ((F.col("request") != "") & (F.col("referrer") != "") & (F.col("referrer") != "-"))
    return requests.where(known).select("ip", "requested_at", F.col("referrer").alias("from_page"),
                                        F.col("request").alias("to_page"))


def page_moves(requests: DataFrame) -> DataFrame:
    """Per pair of pages: moves, distinct visitors and the share of all moves
    that leave the first page.

    Moves are counted per visitor first, which combines on the map side, so a
    very active visitor is one row per pair of pages afterwards.
    """
    per_visitor = moves(requests).groupBy("from_page", "to_page", "ip").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_visitor.groupBy("from_page", "to_page").agg(
        F.sum("n").alias("moves"), F.count("ip").alias("visitors"))
    leaving = F.sum("moves").over(Window.partitionBy("from_page"))
    return pairs.withColumn("share", F.col("moves") / leaving)


def click_paths(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visitors per route of three pages: a move to the second page, then at
    most ``gap_seconds`` later one from it to the third. Moves from a page to
    itself and requests without a valid time are left out.

    Time is cut into buckets of one gap, so the second move lies in the bucket
    of the first or in the next one. In the same bucket only the order
    matters: the last second move must not be before the earliest first move.
    In the next one only the distance matters: from the latest first move to
    the earliest second one. Two times per visitor, move and bucket therefore
    decide, and a visitor with very many requests brings no more than its
    distinct moves to the join.
    """
    bucket = F.floor(F.col("t") / gap_seconds)
    timed = (moves(requests).where(F.col("from_page") != F.col("to_page"))
             .select("ip", "from_page", "to_page", request_epoch("requested_at").alias("t"))
             .where(F.col("t").isNotNull())
             .groupBy("ip", "from_page", "to_page", bucket.alias("bucket"))
             .agg(F.min("t").alias("earliest"), F.max("t").alias("latest")))
    first = timed.select(
        "ip", F.col("from_page").alias("first_page"), F.col("to_page").alias("second_page"),
        F.explode(F.array(
            F.struct("bucket", F.lit(True).alias("same"), F.col("earliest").alias("t")),
            F.struct((F.col("bucket") + 1).alias("bucket"), F.lit(False).alias("same"),
                     F.col("latest").alias("t")))).alias("a")).select("*", "a.bucket").alias("first")
    second = timed.select("ip", F.col("from_page").alias("second_page"), F.col("to_page").alias("third_page"),
                          "bucket", "earliest", "latest")
    in_time = F.when(F.col("a.same"), F.col("latest") >= F.col("a.t")).otherwise(
        F.col("earliest") - F.col("a.t") <= gap_seconds)
    taken = (first.join(second, ["ip", "second_page", "bucket"]).where(in_time)
             .select("first_page", "second_page", "third_page", "ip").distinct())
    return taken.groupBy("first_page", "second_page", "third_page").agg(F.count(F.lit(1)).alias("visitors"))


def entry_and_exit_pages(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per page: the visits that request it, begin with it, end with it or
    request nothing else, and the share of its entries that leave at once.

    A visit is a visitor's requests with no pause over ``gap_seconds``.
    Requests of one second are ordered by page, repeated rows count once, and
    requests without a page or a valid time are left out.

    Visits are cut inside hours and chained from one row per piece, which holds
    its first and last page, so the requests of a very active visitor are
    spread over its hours.
    """
    rows = (requests.where((F.col("request") != "") & F.col("ip").isNotNull())
            .select("ip", request_epoch("requested_at").alias("t"), F.col("request").alias("page"))
            .where(F.col("t").isNotNull()).distinct())
    rows = cut_pieces(rows, "ip", "t", gap_seconds)
    pieces = rows.groupBy("ip", "bucket", "piece").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"),
        F.min(F.struct("t", "page")).alias("first"), F.max(F.struct("t", "page")).alias("last"))
    pieces = chain_pieces(pieces, "ip", "first_t", "last_t", gap_seconds)
    ends = pieces.groupBy("ip", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    none, one = F.lit(0), F.lit(1)
    ends = ends.select(F.explode(F.array(
        F.struct(F.col("first.page").alias("page"), none.alias("visits"), one.alias("entries"), none.alias("exits"),
                 (F.col("n") == 1).cast("int").alias("bounces")),
        F.struct(F.col("last.page").alias("page"), none.alias("visits"), none.alias("entries"), one.alias("exits"),
                 none.alias("bounces")))).alias("e")).select("e.*")
    seen = (rows.select("ip", "bucket", "piece", "page").distinct()
            .join(pieces.select("ip", "bucket", "piece", "session"), ["ip", "bucket", "piece"])
            .select("ip", "session", "page").distinct()
            .select("page", one.alias("visits"), none.alias("entries"), none.alias("exits"), none.alias("bounces")))
    counts = seen.unionByName(ends).groupBy("page").agg(
        *[F.sum(c).alias(c) for c in ("visits", "entries", "exits", "bounces")])
    return counts.withColumn("bounce_share", F.try_divide(F.col("bounces").cast("double"), F.col("entries")))


def run_page_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_moves(read_table(spark, data_dir, "referred_requests"))


def run_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_paths(read_table(spark, data_dir, "referred_requests"))


def run_entry_and_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return entry_and_exit_pages(read_table(spark, data_dir, "referred_requests"))


MOVES_CTE = """
WITH moves AS (
    SELECT ip, requested_at, referrer AS from_page, request AS to_page FROM referred_requests
    WHERE request <> '' AND referrer NOT IN ('', '-'))
"""

PAGE_MOVES_SQL = MOVES_CTE + """
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT ip) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
"""

CLICK_PATHS_SQL = MOVES_CTE + """
, timed AS (
    SELECT ip, from_page, to_page, try_strptime(requested_at, '%Y%m%d%H%M%S') AS t FROM moves
    WHERE from_page <> to_page AND regexp_full_match(requested_at, '[0-9]{14}')
      AND try_strptime(requested_at, '%Y%m%d%H%M%S') IS NOT NULL)
SELECT a.from_page AS first_page, a.to_page AS second_page, b.to_page AS third_page, count(DISTINCT a.ip) AS visitors
FROM timed a JOIN timed b ON a.ip = b.ip AND a.to_page = b.from_page
 AND b.t >= a.t AND b.t <= a.t + INTERVAL 30 MINUTE
GROUP BY ALL
"""

ENTRY_AND_EXIT_PAGES_SQL = """
WITH rows AS (
    SELECT DISTINCT ip, try_strptime(requested_at, '%Y%m%d%H%M%S') AS t, request AS page FROM referred_requests
    WHERE request <> '' AND regexp_full_match(requested_at, '[0-9]{14}')
      AND try_strptime(requested_at, '%Y%m%d%H%M%S') IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN t <= lag(t) OVER v + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM rows
    WINDOW v AS (PARTITION BY ip ORDER BY t, page)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY t, page ROWS UNBOUNDED PRECEDING) AS visit FROM flagged),
placed AS (
    SELECT ip, visit, page, row_number() OVER (PARTITION BY ip, visit ORDER BY t, page) AS place,
           count(*) OVER (PARTITION BY ip, visit) AS n
    FROM numbered)
SELECT page, count(DISTINCT (ip, visit)) AS visits, count(*) FILTER (WHERE place = 1) AS entries,
       count(*) FILTER (WHERE place = n) AS exits, count(*) FILTER (WHERE n = 1) AS bounces,
       CASE WHEN entries > 0 THEN bounces / entries END AS bounce_share
FROM placed GROUP BY page
"""
