"""Full-text search over the articles: a word index written once, and ranked
answers read from it.

The score is Okapi BM25 with ``k1 = 1.2`` and ``b = 0.75``: words that few
documents hold weigh more, and repeats count less and less, the more so in
long documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.scalar import tokenize
from weft.operators.relational import top_k_per_group
from weft.plans.text import documents
from weft.session import run_dir
from weft.sources.files import read_table

QUERIES = ("narodnaya volna", "big data", "Мирно поле")
K1, B = 1.2, 0.75


def write_word_index(lines: DataFrame, path: str) -> None:
    """Index articles under ``path``: ``words`` has one row per word and document
    (``token, doc_id, count, length``), sorted by word so that a search opens
    only the parts with its words, and ``totals`` one row for all documents.

    Different lines of one ``doc_id`` form one document, and a line repeated
    exactly counts once. A word that very many documents hold spans several files.
    """
    docs = documents(lines.select("line").distinct())
    lengths = docs.groupBy("doc_id").agg(F.sum(F.size("tokens")).alias("length"))
    lengths.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")
    counts = (docs.select("doc_id", F.explode("tokens").alias("token"))
              .groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("count")))
    (counts.join(lengths, "doc_id").select("token", "doc_id", "count", "length")
     .repartitionByRange("token", "doc_id").sortWithinPartitions("token", "doc_id").write.parquet(f"{path}/words"))


def search(spark: SparkSession, path: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query from the index under ``path``:
    ``query, rank, doc_id, score``. A document matches when it holds any word of
    the query; case, order and repeats of the words do not matter, and ties go
    to the smaller ``doc_id``."""
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    terms = asked.select("query", F.explode(F.array_distinct(tokenize("query"))).alias("token"))
    words = sorted({row.token for row in terms.collect()})
    postings = spark.read.parquet(f"{path}/words").where(F.col("token").isin(words))
    totals = spark.read.parquet(f"{path}/totals")
    n_docs, mean_length = totals.select("documents").scalar(), totals.select("mean_length").scalar()
    holding = postings.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log1p((n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    fullness = F.col("count") + K1 * (1 - B + B * F.col("length") / mean_length)
    scored = (postings.join(terms.join(holding, "token"), "token")
              .groupBy("query", "doc_id").agg(F.round(F.sum(rarity * (K1 + 1) * F.col("count") / fullness), 6).alias("score")))
    return top_k_per_group(scored, ["query"], [F.col("score").desc(), F.col("doc_id").asc()], k, "rank").select(
        "query", "rank", "doc_id", "score")


def run_search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "word-index")
    write_word_index(read_table(spark, data_dir, "articles", spread=True), path)
    return search(spark, path, QUERIES)


SEARCH_ARTICLES_SQL = r"""
WITH lines AS (
    SELECT DISTINCT substr(line, 1, instr(line, chr(9)) - 1) AS doc_id,
           regexp_extract_all(lower(substr(line, instr(line, chr(9)) + 1)), '[\p{L}\p{N}_]+') AS t, line
    FROM articles WHERE instr(line, chr(9)) > 0),
docs AS (SELECT doc_id, sum(len(t)) AS length FROM lines GROUP BY doc_id),
counts AS (SELECT doc_id, x AS token, count(*) AS f FROM lines, unnest(t) AS u(x) GROUP BY ALL),
held AS (SELECT *, count(*) OVER (PARTITION BY token) AS n FROM counts),
terms(query, token) AS (VALUES ('narodnaya volna', 'narodnaya'), ('narodnaya volna', 'volna'), ('big data', 'big'),
                               ('big data', 'data'), ('Мирно поле', 'мирно'), ('Мирно поле', 'поле')),
scored AS (
    SELECT query, doc_id, round(sum(ln(1 + ((SELECT count(*) FROM docs) - n + 0.5) / (n + 0.5)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM docs)))), 6) AS score
    FROM held JOIN terms USING (token) JOIN docs USING (doc_id) GROUP BY ALL)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scored QUALIFY rank <= 10
"""
