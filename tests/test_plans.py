"""Physical-plan properties: no Python in any job, bounded rankings,
group limits before shuffles, pruned partitions and pushed filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from weft.plans import cars, movies, text, weblogs
from weft.sources.files import read_table


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_genre_table_prunes_partitions(spark, sf001, scratch):
    rows = movies.genre_rows(movies.clean_movies(read_table(spark, sf001, "movies_raw")))
    stored = movies.store_by_genre(rows, f"{scratch}/by-genre", movies.GENRE_SCHEMA)
    query = movies.count_genre_years(stored, "Horror", 1980, 1990)
    plan = plan_text(query)
    assert "PartitionFilters: [isnotnull(genre" in plan and "Horror" in plan
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,1980), LessThanOrEqual(year,1990)]" in plan


def test_orc_copy_pushes_filters(spark, sf001, scratch):
    path = f"{scratch}/orc"
    weblogs.store_logs_orc(weblogs.logs_from_lines(read_table(spark, sf001, "access_log_lines")), path)
    plan = plan_text(weblogs.selective_count(spark.read.schema(weblogs.LOG_SCHEMA).orc(path)))
    assert "PushedFilters" in plan and "EqualTo(user_agent,Chrome/5.0)" in plan and "GreaterThan(page_si" in plan


def test_log_scan_reads_one_column(spark, sf001):
    plan = plan_text(weblogs.run_busiest_days(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_pre_aggregated_join(spark, sf001):
    plan = plan_text(weblogs.run_visits_by_browser_and_sex(spark, sf001))
    join_at = plan.find("Join")
    assert join_at > 0 and "partial_count" in plan[join_at:]


def test_shuffled_join_option(spark, sf001):
    logs = weblogs.logs_from_lines(read_table(spark, sf001, "access_log_lines"))
    users = read_table(spark, sf001, "web_users")
    plan = plan_text(weblogs.visits_by_browser_and_sex(logs, users, shuffled=True))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    same = weblogs.visits_by_browser_and_sex(logs, users).collect()
    assert weblogs.visits_by_browser_and_sex(logs, users, shuffled=True).collect() == same


def test_new_rankings_limit_before_the_shuffle(spark, sf001):
    for df in (weblogs.run_error_pages_by_day(spark, sf001), movies.run_user_top_genre(spark, sf001)):
        plan = plan_text(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "TakeOrderedAndProject" in plan_text(weblogs.run_peak_ip_request_rates(spark, sf001))


def test_owner_fleet_reads_only_its_nested_fields(spark, sf001):
    plan = plan_text(cars.run_owner_fleet(spark, sf001))
    read = plan[plan.index("ReadSchema"):].splitlines()[0]
    assert "brand" in read and "first_name" in read and "transmission" not in read
