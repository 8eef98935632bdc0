"""Batch readers over files and catalogue tables.

Schemas are always declared, never inferred: inference costs a pass over the
data and guesses differently as the data changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weft.functions.scalar import strip_all


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a batch input at least one partition per core.

    A table stored as a few large row groups scans as a few tasks, and any
    per-row parsing before the first shuffle would then run on a few cores.
    Inputs that already have enough partitions, as large inputs do, are
    returned unchanged, so they pay for no extra shuffle.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def read_table(spark: SparkSession, base: str, name: str, spread: bool = False) -> DataFrame:
    """The Parquet table ``name`` stored as ``<base>/<name>.parquet``;
    ``spread`` applies :func:`spread_small_input` for CPU-heavy parsing."""
    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    return spread_small_input(df) if spread else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Headerless tab-separated text with a declared schema. Quotes carry no
    meaning; an empty field reads as NULL."""
    return spark.read.csv(path, schema=schema, sep="\t", quote="", header=False,
                          mode="PERMISSIVE")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Comma-separated text with a header; every column is a string unless a
    schema is given. Doubled quotes inside quoted fields parse."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def read_named_table(spark: SparkSession, name_or_path: str, fmt: str | None = None,
                     schema: StructType | str | None = None) -> DataFrame:
    """A table chosen at run time: a catalogue name, or a path in ``fmt``
    (parquet, orc, csv, json, text)."""
    if fmt is None:
        return spark.table(name_or_path)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(name_or_path)


def split_articles(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``doc_id<TAB>text`` lines to ``(doc_id, text)``; the text keeps any
    further tabs, and lines with no tab are skipped."""
    parts = F.split(F.col(line_col), "\t", 2)
    return (lines.where(F.instr(F.col(line_col), "\t") > 0)
            .select(F.get(parts, 0).alias("doc_id"), F.get(parts, 1).alias("text")))


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Article text files, one ``doc_id<TAB>text`` line per document."""
    return split_articles(read_lines(spark, path))


def read_regex(lines: DataFrame, pattern: str, columns: list[tuple[str, str]],
               line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Map the capture groups of ``pattern`` to typed columns.

    The pattern must match the whole line; a line that does not match becomes
    a row of NULLs. Numeric columns are cast leniently, so an empty group is
    NULL. ``columns`` lists ``(name, type)`` per group, in order.

    Each line is run through the pattern once. ``pattern|(.*)`` always
    matches, and rewriting the line as its tab-joined groups plus that last
    catch-all group tells both the groups and whether the real pattern
    matched: it did exactly when the catch-all is empty and the result has
    one field per group plus one. Groups must not contain tabs. The rewrite
    sits in a ``Generate`` step, so later filters on the parsed columns stay
    above it instead of being pushed down as second copies of the regex.
    """
    n = len(columns)
    anchored = f"(?s)^(?:{pattern})\\z"
    total = f"(?s)^(?:{pattern}|(.*))\\z"
    line = F.col(line_col)
    rewrite = F.regexp_replace(line, total, "\t".join(f"${i}" for i in range(1, n + 2)))
    keep = [line.alias(line_col)] if keep_line else [line]
    staged = lines.select(*keep, F.explode(F.array(F.split(rewrite, "\t"))).alias("_parts"))
    parts = F.col("_parts")
    empty_matches = F.lit("").rlike(anchored)
    matched = ((F.size(parts) == n + 1) & (F.get(parts, n) == "")
               & ((line != "") | empty_matches))
    out: list[Column] = [line] if keep_line else []
    for i, (name, typ) in enumerate(columns):
        value = F.get(parts, i)
        if typ != "string":
            value = value.try_cast(typ)
        out.append(F.when(matched, value).alias(name))
    return staged.select(*out)


#: the start tag of a row; a quoted value may hold any character
ROW_TAG = r"""^<row[^<>"']*+(?:(?:"[^"]*+"|'[^']*+')[^<>"']*+)*+"""


def _is_one_row(text: Column) -> Column:
    """True when nothing follows the first ``<row>`` element, which the XML parser
    itself does not check."""
    closed = text.rlike(rf"{ROW_TAG}(?<!/)>") & text.rlike(r"</row\s*>$") & (F.size(F.split(text, "</row", 3)) == 2)
    return text.rlike(rf"{ROW_TAG}(?<=/)>$") | closed


def read_xml_rows(lines: DataFrame, attributes: list[str], line_col: str = "line",
                  keep_line: bool = False) -> DataFrame:
    """Decode ``<row .../>`` lines of an XML dump into attribute columns.

    Only lines that start with ``<row`` once surrounding whitespace is removed
    are kept. Each is parsed with ``from_xml``; entities are decoded. Column
    ``well_formed`` is false for a line that is not one complete element, and
    then every attribute is NULL. Attributes are read as text.
    """
    fields = ", ".join(f"_{a} string" for a in attributes)
    schema = f"{fields}, _corrupt_record string"
    text = strip_all(F.col(line_col))
    rows = lines.select(F.col(line_col), text.alias("_text")).where(F.col("_text").startswith("<row"))
    parsed = F.from_xml(F.col("_text"), schema, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
                                                 "columnNameOfCorruptRecord": "_corrupt_record"})
    # the parse sits in a Generate step so that filters on its fields are
    # applied after it, not pushed below it as a second parse
    rows = rows.select(F.col(line_col), F.col("_text"), F.explode(F.array(parsed)).alias("_x"))
    well_formed = F.col("_x._corrupt_record").isNull() & _is_one_row(F.col("_text"))
    out = [F.col(line_col)] if keep_line else []
    out.append(well_formed.alias("well_formed"))
    out += [F.when(well_formed, F.col(f"_x._{a}")).alias(a) for a in attributes]
    return rows.select(*out)
