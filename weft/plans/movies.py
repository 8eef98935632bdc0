"""Movie catalogue and ratings: cleaning, keyed tables and summaries.

Cleaning keeps movies with genres and a ``(yyyy)`` year in the title, takes
the year out of the title and stores genres as a sorted set. Keyed tables
hold one row per primary key, as a key-value store would after repeated
writes: loading the same rows again changes nothing, an incoming row
replaces a stored row with the same key, and a NULL key part fails the load.
Tables are written for the reads they serve: equality keys of low
cardinality (genre) become folders, and range keys (year) are sorted inside
files so that row-group statistics skip data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.scalar import (
    FIRST_SECOND,
    LAST_SECOND,
    as_set,
    clean_title,
    ordered_pairs,
    plain_number,
    split_list,
    title_year,
)
from weft.operators.relational import top_k, top_k_per_group, upsert_by_key
from weft.session import run_dir
from weft.sinks.tables import write_clustered, write_key_ranges
from weft.sources.files import read_table

MOVIE_KEY = ["title", "year", "movieid"]
GENRE_KEY = ["genre", "year", "movieid"]
GENRE_LIST_KEY = ["genres", "year", "movieid"]
RATING_KEY = ["genre", "year", "rating", "movieid", "userid", "timestamp"]

MOVIES_SCHEMA = "movieid int, title string, year int, genres array<string>"
GENRE_SCHEMA = "movieid int, title string, year int, genre string"
RATINGS_SCHEMA = ("movieid int, title string, year int, genre string, "
                  "rating float, userid int, timestamp string")


# ---------------------------------------------------------------- cleaning


def clean_movies(raw: DataFrame) -> DataFrame:
    """``movieid, title, year, genres`` for catalogue rows with genres and a
    four-digit year in parentheses."""
    genres = F.col("genres")
    kept = raw.where(genres.isNotNull() & (genres != "(no genres listed)"))
    cleaned = kept.select(
        F.col("movie_id").try_cast("int").alias("movieid"),
        clean_title("title").alias("title"),
        title_year("title").alias("year"),
        as_set(split_list(F.trim(genres), "|")).alias("genres"))
    return cleaned.where(F.col("year").isNotNull())


def movies_table(clean: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per (title, year, movieid); incoming rows replace stored ones."""
    return upsert_by_key(existing, clean.select("movieid", "title", "year", "genres"), MOVIE_KEY)


def genre_rows(clean: DataFrame) -> DataFrame:
    """One row per (genre, year, movieid) with a title."""
    exploded = clean.select("movieid", "title", "year", F.explode("genres").alias("genre"))
    return upsert_by_key(None, exploded, GENRE_KEY)


def genre_list_rows(clean: DataFrame) -> DataFrame:
    """One row per (genres list, year, movieid) with a title."""
    return upsert_by_key(None, clean.select("movieid", "title", "year", "genres"), GENRE_LIST_KEY)


def parse_ratings(raw: DataFrame) -> DataFrame:
    """Typed ratings with ``valid`` false when a key value does not parse."""
    typed = raw.select(
        F.col("user_id").try_cast("int").alias("userid"),
        F.col("movie_id").try_cast("int").alias("movieid"),
        plain_number("rating", "float").alias("rating"),
        F.col("rated_at").cast("string").alias("timestamp"))
    valid = (F.col("userid").isNotNull() & F.col("movieid").isNotNull() & F.col("rating").isNotNull()
             & F.col("timestamp").isNotNull())
    return typed.withColumn("valid", valid)


def bad_ratings(raw: DataFrame) -> DataFrame:
    """Raw rating rows, as read, whose key values do not parse."""
    valid = (F.col("user_id").try_cast("int").isNotNull() & F.col("movie_id").try_cast("int").isNotNull()
             & plain_number("rating", "float").isNotNull() & F.col("rated_at").isNotNull())
    return raw.where(~valid)


def ratings_table(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings of known movies per genre, one row per
    (genre, year, rating, movieid, userid, timestamp)."""
    good = ratings.where("valid").select("userid", "movieid", "rating", "timestamp")
    joined = good.join(genres.select("movieid", "title", "year", "genre"), "movieid")
    return upsert_by_key(None, joined.select("movieid", "title", "year", "genre", "rating", "userid",
                                              "timestamp"), RATING_KEY)


def typed_ratings(raw: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at`` as numbers; rows where any
    does not parse are dropped."""
    typed = raw.select(
        F.col("user_id").try_cast("bigint").alias("user_id"),
        F.col("movie_id").try_cast("bigint").alias("movie_id"),
        plain_number("rating", "double").alias("rating"),
        F.col("rated_at").try_cast("bigint").alias("rated_at"))
    return typed.dropna(subset=["user_id", "movie_id", "rating", "rated_at"])


# ---------------------------------------------------------------- storage


def store_movies(movies: DataFrame, path: str) -> DataFrame:
    """Write the movies table sorted by its key (the title is far too
    selective to make folders from)."""
    write_clustered(movies, path, cluster_by=MOVIE_KEY)
    return movies.sparkSession.read.schema(MOVIES_SCHEMA).parquet(path)


def store_by_genre(rows: DataFrame, path: str, schema: str) -> DataFrame:
    """Write genre-keyed rows with one folder per genre, sorted by year."""
    write_clustered(rows, path, partition_by=["genre"], cluster_by=["year", "movieid"])
    return rows.sparkSession.read.schema(schema).parquet(path)


def store_genre_key_ranges(rows: DataFrame, path: str, files: int = 4) -> DataFrame:
    """Write genre-keyed rows with one folder per genre and a separate range
    of years in each of its up to ``files`` files."""
    write_key_ranges(rows, path, "genre", "year", files)
    return rows.sparkSession.read.schema(GENRE_SCHEMA).parquet(path)


def years_per_file(table: DataFrame) -> DataFrame:
    """Per data file of a stored genre-keyed table: ``file, genre, min_year,
    max_year, rows``."""
    return table.groupBy(F.col("_metadata.file_path").alias("file"), "genre").agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year"), F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- queries


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count"))


def count_genre_years(table: DataFrame, genre: str, first_year: int, last_year: int) -> DataFrame:
    """Rows of ``genre`` (exact) with ``first_year <= year <= last_year``."""
    return count_rows(table.where((F.col("genre") == genre) & F.col("year").between(first_year, last_year)))


def count_containing_genre(table: DataFrame, genre: str, first_year: int, last_year: int) -> DataFrame:
    """Rows whose genre list contains ``genre`` with the year in range."""
    hit = F.array_contains("genres", genre) & F.col("year").between(first_year, last_year)
    return count_rows(table.where(hit))


def rating_stats(table: DataFrame, genre: str = "Sci-Fi", min_year: int = 2000) -> DataFrame:
    """Minimum, mean and maximum rating of one genre from ``min_year`` on."""
    chosen = table.where((F.col("genre") == genre) & (F.col("year") >= min_year))
    return chosen.agg(F.min("rating").alias("min_rating"),
                      F.avg(F.col("rating").cast("double")).alias("avg_rating"),
                      F.max("rating").alias("max_rating"))


def genre_rating_summary(table: DataFrame) -> DataFrame:
    """Rating count, minimum, mean and maximum for every genre."""
    return table.groupBy("genre").agg(
        F.count(F.lit(1)).alias("ratings"), F.min("rating").alias("min_rating"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"), F.max("rating").alias("max_rating"))


def _distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings, each (movie, user, rating, time) once. The key includes
    the user and time, so no single movie concentrates the shuffle."""
    return ratings.where("valid").select("movieid", "userid", "rating", "timestamp").distinct()


def genre_rating_summary_from(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """:func:`genre_rating_summary` of ``ratings_table(genres, ratings)``
    without building that table: ratings are first reduced to one row of
    partial statistics per movie, and only those rows meet the genre rows.
    A movie with a third of all ratings is then one row in the join."""
    per_movie = _distinct_ratings(ratings).groupBy("movieid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_sum"),
        F.min("rating").alias("_min"), F.max("rating").alias("_max"))
    joined = genres.select("genre", "year", "movieid").join(per_movie, "movieid")
    return joined.groupBy("genre").agg(
        F.sum("_n").cast("bigint").alias("ratings"), F.min("_min").alias("min_rating"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"), F.max("_max").alias("max_rating"))


def rating_drift_by_year(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and rating year (UTC): ratings, mean rating, and the change
    of the mean from the genre's previous calendar year (NULL when the genre
    has no ratings that year). Rows whose time is not a number are left out.

    Ratings are reduced to one row per (movie, rating year) before they meet
    the genre rows. The year comes from whole days since the epoch, so it
    does not depend on the session time zone. A genre has one row per year,
    so the previous year is a ``lag`` over the genre's short history, not a
    self-join.
    """
    days = F.floor(F.col("timestamp").try_cast("bigint") / 86400).cast("int")
    per_movie = (_distinct_ratings(ratings)
                 .select("movieid", F.year(F.date_from_unix_date(days)).alias("rating_year"), "rating")
                 .where(F.col("rating_year").isNotNull())
                 .groupBy("movieid", "rating_year")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_sum")))
    yearly = (genres.select("genre", "year", "movieid").join(per_movie, "movieid")
              .groupBy("genre", "rating_year")
              .agg(F.sum("_n").cast("bigint").alias("ratings"), (F.sum("_sum") / F.sum("_n")).alias("avg_rating")))
    history = Window.partitionBy("genre").orderBy("rating_year")
    change = F.when(F.lag("rating_year").over(history) == F.col("rating_year") - 1,
                    F.col("avg_rating") - F.lag("avg_rating").over(history))
    return yearly.select("genre", "rating_year", "ratings", "avg_rating", change.alias("avg_change"))


def movies_per_year(movies: DataFrame) -> DataFrame:
    return movies.groupBy("year").agg(F.count_distinct("movieid").alias("movies"))


def genre_counts(genres: DataFrame) -> DataFrame:
    return genres.groupBy("genre").agg(F.count_distinct("movieid").alias("movies"))


def genre_share_by_decade(genres: DataFrame) -> DataFrame:
    """Per (decade, genre): distinct movies of the genre released in the
    decade and their share of the decade's distinct movies, to follow how
    the mix of genres changes over time.

    The decade totals hold one row per decade of a four-digit year, at most
    1,000 rows whatever the catalogue size, so they are broadcast.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    rows = genres.where(F.col("year").isNotNull()).select(decade.alias("decade"), "genre", "movieid")
    per_genre = rows.distinct().groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("movies"))
    totals = rows.select("decade", "movieid").distinct().groupBy("decade").agg(
        F.count(F.lit(1)).alias("_decade_movies"))
    return (per_genre.join(F.broadcast(totals), "decade")
            .select("decade", "genre", "movies", (F.col("movies") / F.col("_decade_movies")).alias("share")))


def genre_pairs(movies: DataFrame, min_movies: int = 10) -> DataFrame:
    """Pairs ``genre_a < genre_b`` listed together on at least ``min_movies``
    distinct movies (by id) of the catalogue.

    Pairs come from one movie's short genre list, never from joining movies
    to each other, so the work grows with the catalogue, not its square. A
    movie stored under several keys counts once per pair.
    """
    pairs = movies.select("movieid", F.explode(ordered_pairs("genres", "genre_a", "genre_b")).alias("p"))
    distinct = pairs.select("movieid", "p.genre_a", "p.genre_b").distinct()
    counts = distinct.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("movies"))
    return counts.where(F.col("movies") >= min_movies)


def top_rated_movies(movies: DataFrame, ratings: DataFrame, min_ratings: int = 50, k: int = 20) -> DataFrame:
    """The ``k`` best average ratings among movies with at least
    ``min_ratings`` distinct ratings; ratings are aggregated per movie before
    they meet the catalogue."""
    good = ratings.where("valid").select("userid", "movieid", "rating", "timestamp").distinct()
    per_movie = good.groupBy("movieid").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    titles = movies.groupBy("movieid").agg(F.min("title").alias("title"))
    scored = per_movie.where(F.col("ratings") >= min_ratings).join(titles, "movieid")
    top = top_k(scored, [F.col("avg_rating").desc(), F.col("ratings").desc(), F.col("movieid").asc()], k)
    return top.select(F.col("movieid").cast("bigint"), "title", "ratings", "avg_rating")


def latest_rating_per_user_movie(raw: DataFrame) -> DataFrame:
    """Each (user, movie)'s latest rating, ties by the larger rating, with
    the number of distinct (rating, time) versions."""
    versions = typed_ratings(raw).distinct()
    latest = versions.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("_last"), F.count(F.lit(1)).alias("versions"))
    return latest.select("user_id", "movie_id", F.col("_last.rating").alias("rating"),
                         F.col("_last.rated_at").alias("rated_at"), "versions")


def score_history(raw: DataFrame) -> DataFrame:
    """Each movie's score at the end of every month in which it was rated, one
    rating per user, the latest so far: users new to it, all its users, and
    their mean rating.

    A user's month is reduced to its last rating, which then counts as a change
    against the user's rating before. Only these changes are added up per movie
    and month, so no month looks at all earlier ratings again.
    """
    rows = typed_ratings(raw).where(F.col("rated_at").between(FIRST_SECOND, LAST_SECOND))
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    monthly = (rows.groupBy("movie_id", "user_id", F.date_format(day, "yyyy-MM").alias("month"))
               .agg(F.max(F.struct("rated_at", "rating")).alias("_last"))
               .select("movie_id", "user_id", "month", F.col("_last.rating").alias("rating")))
    before = F.lag("rating").over(Window.partitionBy("movie_id", "user_id").orderBy("month"))
    changes = monthly.withColumn("_before", before).groupBy("movie_id", "month").agg(
        F.count_if(F.col("_before").isNull()).alias("new_users"),
        F.sum(F.col("rating") - F.coalesce("_before", F.lit(0.0))).alias("_change"))
    so_far = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("users", F.sum("new_users").over(so_far)).select(
        "movie_id", "month", "new_users", "users", (F.sum("_change").over(so_far) / F.col("users")).alias("score"))


def rating_histogram(raw: DataFrame) -> DataFrame:
    """Rows per numeric score; every valid row counts."""
    score = plain_number("rating", "double")
    return (raw.select(score.alias("rating")).where(F.col("rating").isNotNull())
            .groupBy("rating").agg(F.count(F.lit(1)).alias("ratings")))


def user_activity(raw: DataFrame) -> DataFrame:
    """Per user: distinct ratings, distinct movies, first and last time."""
    rows = typed_ratings(raw).distinct()
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("movie_id").alias("movies"),
        F.min("rated_at").alias("first_rated"), F.max("rated_at").alias("last_rated"))


def user_top_genre(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each user's most rated genre (ties to the smaller genre name): its
    distinct ratings and the user's mean score in it, a simple taste profile.

    Ratings are counted per (user, genre) first, partially on the map side;
    the top-1 window then lets Spark keep one row per user in each task
    before the rows of a user meet.
    """
    table = ratings_table(genres, ratings)
    per_genre = table.groupBy("userid", "genre").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    best = top_k_per_group(per_genre, ["userid"], [F.col("ratings").desc(), F.col("genre").asc()], 1)
    return best.select("userid", "genre", "ratings", "avg_rating")


def rating_by_hour_of_day(raw: DataFrame) -> DataFrame:
    """Per UTC hour of day of the rating time: distinct ratings, their mean
    score and the distinct users rating in that hour, to see when audiences
    rate and whether the hour shifts the score.

    The hour comes from integer arithmetic on epoch seconds, so it does not
    depend on the session time zone, and times before 1970 land in the right
    hour too.
    """
    rows = typed_ratings(raw).distinct()
    hour = (F.pmod(F.col("rated_at"), F.lit(86400)) / 3600).cast("int")
    return rows.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"),
        F.count_distinct("user_id").alias("users"))


# ---------------------------------------------------------------- jobs over a data folder


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_movies(read_table(spark, data_dir, "movies_raw"))


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_ratings(read_table(spark, data_dir, "movie_ratings", spread=True))


def run_movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = store_movies(movies_table(_clean(spark, data_dir)), run_dir(spark, "movies"))
    return count_rows(stored)


def run_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = store_by_genre(genre_rows(_clean(spark, data_dir)), run_dir(spark, "movies-by-genre"),
                            GENRE_SCHEMA)
    return count_genre_years(stored, "Horror", 1980, 1990)


def run_genre_table_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return years_per_file(store_genre_key_ranges(genre_rows(_clean(spark, data_dir)),
                                                 run_dir(spark, "movies-genre-ranges")))


def run_movies_containing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "movies-genre-lists")
    write_clustered(genre_list_rows(_clean(spark, data_dir)), path, cluster_by=["year", "movieid"])
    stored = spark.read.schema("movieid int, title string, year int, genres array<string>").parquet(path)
    return count_containing_genre(stored, "Horror", 1980, 1990)


def run_genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable ratings, store the genre-keyed ratings table
    and summarise one genre's recent ratings from it."""
    raw = read_table(spark, data_dir, "movie_ratings", spread=True)
    ratings = parse_ratings(raw)
    bad_ratings(raw).write.mode("overwrite").parquet(run_dir(spark, "ratings-quarantine"))
    table = ratings_table(genre_rows(_clean(spark, data_dir)), ratings)
    stored = store_by_genre(table, run_dir(spark, "ratings-by-genre"), RATINGS_SCHEMA)
    return rating_stats(stored)


def run_reload_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalogue into an empty table, then again; every version
    goes to a new folder, never over the one being read."""
    clean = _clean(spark, data_dir)
    first = store_movies(movies_table(clean), run_dir(spark, "movies-v1"))
    second = store_movies(movies_table(clean, existing=first), run_dir(spark, "movies-v2"))
    return second.select(F.col("movieid").cast("bigint"), "title", "year", "genres")


def run_latest_rating_per_user_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_rating_per_user_movie(read_table(spark, data_dir, "movie_ratings", spread=True))


def run_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_history(read_table(spark, data_dir, "movie_ratings", spread=True))


def run_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_per_year(movies_table(_clean(spark, data_dir)))


def run_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_counts(genre_rows(_clean(spark, data_dir)))


def run_genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_summary_from(genre_rows(_clean(spark, data_dir)), _ratings(spark, data_dir))


def run_rating_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_drift_by_year(genre_rows(_clean(spark, data_dir)), _ratings(spark, data_dir))


def run_genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_share_by_decade(genre_rows(_clean(spark, data_dir)))


def run_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_pairs(_clean(spark, data_dir))


def run_top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies(movies_table(_clean(spark, data_dir)), _ratings(spark, data_dir))


def run_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(read_table(spark, data_dir, "movie_ratings", spread=True))


def run_user_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_top_genre(genre_rows(_clean(spark, data_dir)), _ratings(spark, data_dir))


def run_rating_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_by_hour_of_day(read_table(spark, data_dir, "movie_ratings", spread=True))


def run_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity(read_table(spark, data_dir, "movie_ratings", spread=True))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

CLEAN_MOVIES_CTE = r"""
WITH clean AS (
    SELECT TRY_CAST(movie_id AS INTEGER) AS movieid,
           trim(regexp_replace(title, '\(\d+\)', '', 'g')) AS title,
           TRY_CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INTEGER) AS year,
           list_sort(list_distinct(string_split(trim(genres), '|'))) AS genres
    FROM movies_raw WHERE genres IS NOT NULL AND genres <> '(no genres listed)'
), movies AS (SELECT * FROM clean WHERE year IS NOT NULL),
genre_rows AS (SELECT DISTINCT g AS genre, year, movieid FROM movies, unnest(genres) AS u(g)),
ratings AS (
    SELECT TRY_CAST(user_id AS INTEGER) AS userid, TRY_CAST(movie_id AS INTEGER) AS movieid,
           TRY_CAST(rating AS FLOAT) AS rating, rated_at AS timestamp FROM movie_ratings
), good AS (
    SELECT * FROM ratings
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IS NOT NULL AND timestamp IS NOT NULL
), rated AS (
    SELECT DISTINCT genre, year, rating, movieid, userid, timestamp FROM good JOIN genre_rows USING (movieid)
), typed AS (
    SELECT DISTINCT TRY_CAST(user_id AS BIGINT) AS user_id, TRY_CAST(movie_id AS BIGINT) AS movie_id,
           TRY_CAST(rating AS DOUBLE) AS rating, TRY_CAST(rated_at AS BIGINT) AS rated_at FROM movie_ratings
), valid AS (
    SELECT * FROM typed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
)
"""

MOVIE_COUNT_SQL = CLEAN_MOVIES_CTE + \
    "SELECT count(*)::BIGINT AS count FROM (SELECT DISTINCT title, year, movieid FROM movies)"

MOVIES_BY_GENRE_SQL = CLEAN_MOVIES_CTE + """
SELECT count(*)::BIGINT AS count FROM genre_rows WHERE genre = 'Horror' AND year BETWEEN 1980 AND 1990
"""

MOVIES_CONTAINING_GENRE_SQL = CLEAN_MOVIES_CTE + """
SELECT count(*)::BIGINT AS count FROM (SELECT DISTINCT genres, year, movieid FROM movies
WHERE list_contains(genres, 'Horror') AND year BETWEEN 1980 AND 1990)
"""

GENRE_RATING_STATS_SQL = CLEAN_MOVIES_CTE + """
SELECT min(rating) AS min_rating, avg(rating::DOUBLE) AS avg_rating, max(rating) AS max_rating
FROM rated WHERE genre = 'Sci-Fi' AND year >= 2000
"""

RELOAD_MOVIES_SQL = CLEAN_MOVIES_CTE + """
SELECT movieid::BIGINT AS movieid, title, year, max(genres) AS genres FROM movies GROUP BY movieid, title, year
"""

LATEST_RATING_PER_USER_MOVIE_SQL = CLEAN_MOVIES_CTE + """
SELECT user_id, movie_id, rating, rated_at, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn,
           count(*) OVER (PARTITION BY user_id, movie_id)::BIGINT AS versions
    FROM valid) WHERE rn = 1
"""

# every month of a movie looks at all ratings up to its end
SCORE_HISTORY_SQL = CLEAN_MOVIES_CTE + """
, dated AS (SELECT *, strftime(make_timestamp(rated_at * 1000000), '%Y-%m') AS month FROM valid),
months AS (SELECT DISTINCT movie_id, month FROM dated),
latest AS (
    SELECT m.movie_id, m.month, d.user_id, arg_max(d.rating, (d.rated_at, d.rating)) AS rating, min(d.month) AS first_month
    FROM months m JOIN dated d ON d.movie_id = m.movie_id AND d.month <= m.month GROUP BY ALL)
SELECT movie_id, month, count(*) FILTER (WHERE first_month = month) AS new_users, count(*) AS users, avg(rating) AS score
FROM latest GROUP BY movie_id, month
"""

MOVIES_PER_YEAR_SQL = CLEAN_MOVIES_CTE + \
    "SELECT year, count(DISTINCT movieid)::BIGINT AS movies FROM movies GROUP BY year"

GENRE_COUNTS_SQL = CLEAN_MOVIES_CTE + \
    "SELECT genre, count(DISTINCT movieid)::BIGINT AS movies FROM genre_rows GROUP BY genre"

GENRE_RATING_SUMMARY_SQL = CLEAN_MOVIES_CTE + """
SELECT genre, count(*)::BIGINT AS ratings, min(rating) AS min_rating, avg(rating::DOUBLE) AS avg_rating,
       max(rating) AS max_rating FROM rated GROUP BY genre
"""

GENRE_SHARE_BY_DECADE_SQL = CLEAN_MOVIES_CTE + """
, d AS (SELECT DISTINCT (year // 10 * 10)::INTEGER AS decade, genre, movieid FROM genre_rows),
t AS (SELECT decade, count(DISTINCT movieid) AS n FROM d GROUP BY decade)
SELECT decade, genre, count(*)::BIGINT AS movies, count(*)::DOUBLE / any_value(t.n) AS share
FROM d JOIN t USING (decade) GROUP BY decade, genre
"""

GENRE_PAIRS_SQL = CLEAN_MOVIES_CTE + """
, listed AS (SELECT DISTINCT movieid, a.g AS genre_a, b.g AS genre_b
             FROM movies, unnest(genres) AS a(g), unnest(genres) AS b(g) WHERE a.g < b.g)
SELECT genre_a, genre_b, count(*)::BIGINT AS movies FROM listed GROUP BY 1, 2 HAVING count(*) >= 10
"""

TOP_RATED_MOVIES_SQL = CLEAN_MOVIES_CTE + """
, d AS (SELECT DISTINCT userid, movieid, rating, timestamp FROM good)
, pm AS (SELECT movieid, count(*) AS ratings, avg(rating::DOUBLE) AS avg_rating FROM d GROUP BY movieid
         HAVING count(*) >= 50)
, titles AS (SELECT movieid, min(title) AS title FROM movies GROUP BY movieid)
SELECT movieid::BIGINT AS movieid, title, ratings::BIGINT AS ratings, avg_rating
FROM pm JOIN titles USING (movieid) ORDER BY avg_rating DESC, ratings DESC, movieid LIMIT 20
"""

RATING_HISTOGRAM_SQL = """
SELECT TRY_CAST(rating AS DOUBLE) AS rating, count(*)::BIGINT AS ratings FROM movie_ratings
WHERE TRY_CAST(rating AS DOUBLE) IS NOT NULL GROUP BY 1
"""

USER_TOP_GENRE_SQL = CLEAN_MOVIES_CTE + """
, per_genre AS (SELECT userid, genre, count(*) AS ratings, avg(rating::DOUBLE) AS avg_rating
                FROM rated GROUP BY userid, genre)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY ratings DESC, genre) AS r FROM per_genre)
SELECT userid, genre, ratings::BIGINT AS ratings, avg_rating FROM ranked WHERE r = 1
"""

RATING_BY_HOUR_OF_DAY_SQL = CLEAN_MOVIES_CTE + """
SELECT ((((rated_at % 86400) + 86400) % 86400) // 3600)::INTEGER AS hour, count(*)::BIGINT AS ratings,
       avg(rating) AS avg_rating, count(DISTINCT user_id)::BIGINT AS users
FROM valid GROUP BY 1
"""

USER_ACTIVITY_SQL = CLEAN_MOVIES_CTE + """
SELECT user_id, count(*)::BIGINT AS ratings, count(DISTINCT movie_id)::BIGINT AS movies,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated FROM valid GROUP BY user_id
"""

RATING_DRIFT_BY_YEAR_SQL = CLEAN_MOVIES_CTE + """
, yearly AS (
    SELECT genre, year(make_timestamp(TRY_CAST(timestamp AS BIGINT) * 1000000)) AS rating_year,
           count(*)::BIGINT AS ratings, avg(rating::DOUBLE) AS avg_rating
    FROM rated WHERE TRY_CAST(timestamp AS BIGINT) IS NOT NULL GROUP BY 1, 2
)
SELECT y.genre, y.rating_year::INTEGER AS rating_year, y.ratings, y.avg_rating, y.avg_rating - p.avg_rating AS avg_change
FROM yearly y LEFT JOIN yearly p ON p.genre = y.genre AND p.rating_year = y.rating_year - 1
"""
