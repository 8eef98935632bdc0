"""Catalogue cleaning and keyed-table behaviour."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from weft.plans import movies as M

RAW = "movie_id string, title string, genres string"


def test_cleaning_rules(spark):
    # made-up catalogue rows
    raw = spark.createDataFrame([("1", "Fog (12) (1984)", "Horror|Drama|Horror"),
                                 ("2", "Show (2007-2010)", "Drama"),
                                 ("3", "A (1999) (2001) ", "Comedy"),
                                 ("4", "B (1990)", "(no genres listed)"),
                                 ("5", "C (1991)", None)], RAW)
    rows = {r.movieid: r for r in M.clean_movies(raw).collect()}
    assert set(rows) == {1, 3}
    assert (rows[1].title, rows[1].year, rows[1].genres) == ("Fog", 1984, ["Drama", "Horror"])
    assert (rows[3].title, rows[3].year) == ("A", 1999)


def test_keyed_loads(spark, scratch):
    raw = spark.createDataFrame([("1", "X (1980)", "Horror"), ("1", "X (1980)", "Horror"),
                                 ("1", "x (1980)", "Horror|Sci-Fi")], RAW)
    clean = M.clean_movies(raw)
    first = M.store_movies(M.movies_table(clean), f"{scratch}/v1")
    second = M.store_movies(M.movies_table(clean, existing=first), f"{scratch}/v2")
    assert sorted(first.collect()) == sorted(second.collect())
    assert first.count() == 2
    newer = spark.createDataFrame([(1, "X", 1980, ["Comedy"])], M.MOVIES_SCHEMA)
    third = {(r.title, r.year, r.movieid): r.genres for r in M.movies_table(newer, existing=second).collect()}
    assert third[("X", 1980, 1)] == ["Comedy"] and third[("x", 1980, 1)] == ["Horror", "Sci-Fi"]
    bad = spark.createDataFrame([("n/a", "Y (1980)", "Horror")], RAW)
    with pytest.raises(Exception):
        M.movies_table(M.clean_movies(bad)).collect()


def test_genre_layouts_agree(spark, sf001):
    assert M.run_movies_by_genre(spark, sf001).collect() == M.run_movies_containing_genre(spark, sf001).collect()


def test_ratings_keep_distinct_users(spark):
    movies = M.genre_rows(M.clean_movies(spark.createDataFrame([("1", "X (2005)", "Sci-Fi")], RAW)))
    ratings = M.parse_ratings(spark.createDataFrame(
        [("5", "1", "4.0", "100"), ("6", "1", "4", "100"), ("6", "1", "4", "100"), ("7", "1", "n/a", "100"),
         ("8", "2", "3", "100")], "user_id string, movie_id string, rating string, rated_at string"))
    table = M.ratings_table(movies, ratings)
    assert table.count() == 2
    stats = M.rating_stats(table).collect()[0]
    assert (stats.min_rating, stats.avg_rating, stats.max_rating) == (4.0, 4.0, 4.0)
    empty = M.rating_stats(table, genre="Horror").collect()[0]
    assert empty.min_rating is None and empty.avg_rating is None


def test_summary_from_per_movie_statistics_equals_table_summary(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    genres = M.genre_rows(M.clean_movies(spark.read.parquet(f"{odd}/movies_raw.parquet")))
    ratings = M.parse_ratings(spark.read.parquet(f"{odd}/movie_ratings.parquet"))
    direct = M.genre_rating_summary(M.ratings_table(genres, ratings)).collect()
    assert_same_rows(M.genre_rating_summary_from(genres, ratings).collect(), direct)


def test_year_range_includes_both_ends(spark):
    clean = spark.createDataFrame([(i, f"t{i}", year, ["Horror"]) for i, year in enumerate([1979, 1980, 1990, 1991])],
                                  "movieid int, title string, year int, genres array<string>")
    assert M.count_genre_years(M.genre_rows(clean), "Horror", 1980, 1990).first()[0] == 2
    assert M.count_containing_genre(M.genre_list_rows(clean), "Horror", 1980, 1990).first()[0] == 2


def test_genre_pairs_count_each_movie_once(spark):
    # made-up catalogue rows; movie 1 is listed twice with different genres
    raw = spark.createDataFrame([("1", "P (1980)", "Drama|Comedy|Drama"), ("1", "P (1980)", "Comedy|Drama|War"),
                                 ("2", "Q (1981)", "Comedy|Drama"), ("3", "R (1982)", "Drama"),
                                 ("4", "S (1983)", None), ("5", "T (1984)", "War|Comedy")], RAW)
    got = {(r.genre_a, r.genre_b): r.movies for r in M.genre_pairs(M.clean_movies(raw), min_movies=1).collect()}
    assert got == {("Comedy", "Drama"): 2, ("Comedy", "War"): 2, ("Drama", "War"): 1}
    assert M.genre_pairs(M.clean_movies(raw), min_movies=2).count() == 2


def test_rating_hour_ignores_session_zone_and_handles_early_times(spark):
    # made-up rating rows; -1 is 23:59:59 on the last day of 1969 (UTC)
    raw = spark.createDataFrame([("1", "10", "4.0", "3600"), ("1", "10", "4.0", "3600"),
                                 ("2", "10", "2.0", "7199"), ("3", "11", "5.0", "-1"),
                                 ("4", "11", "bad", "-1")], "user_id string, movie_id string, rating string, rated_at string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = sorted(tuple(r) for r in M.rating_by_hour_of_day(raw).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(1, 2, 3.0, 2), (23, 1, 5.0, 1)]


def test_genre_files_hold_separate_years(spark, sf001, scratch):
    rows = M.genre_rows(M.clean_movies(spark.read.parquet(f"{sf001}/movies_raw.parquet")))
    table = M.store_genre_key_ranges(rows, f"{scratch}/ranges")
    files = M.years_per_file(table).collect()
    years = {r.genre: (r.n, r.years) for r in
             rows.groupBy("genre").agg(F.count("*").alias("n"), F.count_distinct("year").alias("years")).collect()}
    assert {f.genre for f in files} == set(years)
    for genre, (n, distinct) in years.items():
        ranges = sorted((f.min_year, f.max_year, f.rows) for f in files if f.genre == genre)
        assert sum(r[2] for r in ranges) == n
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
        assert (2 if distinct > 1 else 1) <= len(ranges) <= 4
