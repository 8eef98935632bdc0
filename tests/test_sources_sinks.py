"""Round trips through real files: text, tab- and comma-separated tables,
XML dump lines, ORC, delimited output, partitioned, clustered, bucketed and
compacted layouts, catalogue tables and SQL over a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from weft.sinks.tables import (
    append_rows,
    compact_files,
    overwrite_partitions,
    register_table,
    sql_over,
    write_bucketed,
    write_clustered,
    write_delimited,
    write_orc,
)
from weft.sources.files import (
    read_articles,
    read_csv,
    read_lines,
    read_named_table,
    read_tsv,
    read_xml_rows,
)


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _files(folder):
    return [n for _, _, names in os.walk(folder) for n in names if n.endswith((".parquet", ".orc"))]


def test_text_articles_and_tables(spark, scratch):
    # made-up inputs: an empty line, Cyrillic text, a tab inside the text, a
    # line without a tab, quotes that carry no meaning in the tab-separated file
    text = _write(f"{scratch}/a.txt", "1\tпервая строка\n\n2\tsecond\twith tab\nno tab here\n")
    assert [r.line for r in read_lines(spark, text).collect()] == [
        "1\tпервая строка", "", "2\tsecond\twith tab", "no tab here"]
    assert sorted(tuple(r) for r in read_articles(spark, text).collect()) == [
        ("1", "первая строка"), ("2", "second\twith tab")]
    tsv = _write(f"{scratch}/u.tsv", '10.0.0.1\t"Chrome"\tmale\t31\n10.0.0.2\t\tfemale\t\n')
    rows = read_tsv(spark, tsv, "ip string, browser string, sex string, age int").collect()
    assert [tuple(r) for r in rows] == [("10.0.0.1", '"Chrome"', "male", 31), ("10.0.0.2", None, "female", None)]
    csv = _write(f"{scratch}/m.csv", 'movieId,title,genres\n1,"Heat, the ""remake"" (1995)",Action|Crime\n')
    assert [tuple(r) for r in read_csv(spark, csv).collect()] == [
        ("1", 'Heat, the "remake" (1995)', "Action|Crime")]


def test_xml_dump_lines(spark, scratch):
    # made-up dump: header lines, an indented row with entities, a truncated row
    dump = _write(f"{scratch}/posts.xml", '<?xml version="1.0"?>\n<posts>\n'
                  '  <row Id="1" Tags="&lt;a&gt;&lt;b&gt;" CreationDate="2010-01-02T00:00:00.000" />\n'
                  '<row Id="2" Tags="&lt;c&gt;\n</posts>\n')
    rows = read_xml_rows(read_lines(spark, dump), ["Id", "Tags", "CreationDate"]).orderBy("well_formed").collect()
    assert [tuple(r) for r in rows] == [(False, None, None, None),
                                        (True, "1", "<a><b>", "2010-01-02T00:00:00.000")]


def test_orc_and_delimited_round_trips(spark, scratch):
    df = spark.createDataFrame([(1, "a b", 2.5), (2, None, None), (3, "é", 0.0)], "id int, s string, x double")
    write_orc(df, f"{scratch}/orc", codec="ZLIB", buffer_size=4000, stripe_size=67, strategy="COMPRESSION",
              sort_by=["id"])
    back = read_named_table(spark, f"{scratch}/orc", fmt="orc")
    assert sorted(back.collect()) == sorted(df.collect())
    write_delimited(df, f"{scratch}/tsv")
    text = read_tsv(spark, f"{scratch}/tsv", "id int, s string, x double")
    assert sorted(tuple(r) for r in text.collect()) == sorted(tuple(r) for r in df.collect())


def test_partitioned_layouts(spark, scratch):
    df = spark.createDataFrame([(d, i, f"v{i}") for d in ("d1", "d2", "d3") for i in range(20)],
                               "day string, id int, v string")
    path = f"{scratch}/parts"
    overwrite_partitions(df, path, "day")
    overwrite_partitions(df.where("day = 'd2'").withColumn("v", F.lit("new")), path, "day")
    back = spark.read.parquet(path)
    assert back.where("day = 'd2'").select("v").distinct().collect()[0].v == "new"
    assert back.where("day <> 'd2'").count() == 40
    append_rows(df.where("day = 'd3'"), path, by="day")
    assert spark.read.parquet(path).where("day = 'd3'").count() == 40
    write_clustered(df, f"{scratch}/clustered", partition_by=["day"], cluster_by=["id"])
    assert sorted(spark.read.parquet(f"{scratch}/clustered").select("day", "id", "v").collect()) == \
        sorted(df.collect())
    compact_files(spark.read.parquet(path), f"{scratch}/compact", "day", max_files=2)
    compacted = spark.read.parquet(f"{scratch}/compact")
    assert compacted.count() == spark.read.parquet(path).count()
    for day in ("d1", "d2", "d3"):
        assert len(_files(f"{scratch}/compact/day={day}")) <= 2


def test_catalogue_tables_and_sql(spark, scratch):
    df = spark.createDataFrame([("d1", 1), ("d2", 2)], "day string, n int")
    df.write.partitionBy("day").parquet(f"{scratch}/t")
    table = register_table(spark, "weft_test_t", f"{scratch}/t", "n int, day string", partition_by=["day"])
    assert sorted(tuple(r) for r in table.collect()) == [(1, "d1"), (2, "d2")]
    assert sql_over(spark, table, "SELECT sum(n) AS s FROM {t}").first().s == 3
    write_bucketed(df, "weft_test_b", f"{scratch}/b", ["day"], 4)
    write_bucketed(df, "weft_test_b", f"{scratch}/b", ["day"], 4, mode="append")
    assert spark.table("weft_test_b").count() == 4
    for name in ("weft_test_t", "weft_test_b"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
