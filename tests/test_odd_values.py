"""Values that look like numbers, times or XML rows but are not. All made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from weft.functions.scalar import epoch_to_timestamp, plain_number
from weft.plans import movies, weblogs
from weft.sources.files import read_xml_rows


def test_only_plain_numbers_are_ratings(spark):
    texts = ["4.5", " 3 ", ".5", "1e1", "NaN", "Infinity", "4d", "4f", "1e999", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(plain_number("t")).collect()] == [4.5, 3.0, 0.5, 10.0] + [None] * 7

    raw = spark.createDataFrame([("1", "2", t, "9") for t in texts],
                                "user_id string, movie_id string, rating string, rated_at string")
    assert movies.bad_ratings(raw).count() == 7
    assert movies.rating_histogram(raw).count() == 4


def test_times_out_of_range_are_null(spark):
    texts = ["1522588856.7", "1522588856000000000", "15225888560000000000", "9" * 40, "soon", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(epoch_to_timestamp("t").alias("t"))
    assert [r[0] for r in df.select(F.unix_timestamp("t")).collect()] == [1522588856] + [None] * 5


def test_a_line_is_one_xml_element(spark):
    good = ['<row Id="1" />', "<row Id='1' Body=\"a > b / it's\"/>", '<row Id="1"></row>', ' <row Id="1">text</row> ']
    bad = ['<row Id="1" /> junk>', '<row Id="1" /> junk/>', '<row Id="1"/><row Id="2"/>', '<row Id="1"/><b/>',
           '<row Id="1"></row><row Id="2"></row>', '<row Id="1"></row> junk>']
    lines = spark.createDataFrame([(x,) for x in good + bad], "line string")
    rows = read_xml_rows(lines, ["Id"], keep_line=True).collect()
    assert {r.line: r.well_formed for r in rows} == {x: x in good for x in good + bad}


def test_good_lines_reach_the_logs_table(spark, sf0001):
    bad = weblogs.run_quarantine_log_lines(spark, sf0001).count()
    lines = spark.read.parquet(f"{sf0001}/access_log_lines.parquet").count()
    assert spark.table("logs").count() == lines - bad
