"""Result comparison between Spark rows and DuckDB rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["access_log_lines", "web_users", "ip_regions", "forum_posts", "articles", "stop_words",
          "follower_edges", "page_view_messages", "movies_raw", "movie_ratings", "car_records", "hex_ids", "referred_requests"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("s", tuple(_norm(x) for x in v.values()))
    if v is not None and type(v).__name__ == "Decimal":
        return ("f", round(float(v), 6))
    return ("v", v)


def normalised(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows, float_tol: float = 1e-9) -> None:
    left, right = normalised(spark_rows), normalised(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"rows differ:\n spark  {a}\n duckdb {b}"
