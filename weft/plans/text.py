"""Word and word-pair statistics over an article corpus.

Articles are ``doc_id<TAB>text`` lines. Text is lower-cased and cut into
runs of Unicode letters, digits and '_'. Pairs are neighbouring tokens of one
document. The collocation score is normalised pointwise mutual information
(NPMI) with ``p_a = n_a / W`` and ``p_ab = n_ab / (W + N)`` by default, W
being the tokens left after stop-word removal and N the number of documents;
``pair_total="observed"`` uses the number of observed pairs instead.

Unigram counts, pair counts and the corpus totals come out of one
aggregation: each document emits its tokens, its pairs and one marker row,
keyed ``(a, b)`` with '' where a part is absent. One shuffle then serves
every statistic, and Spark reuses that shuffle for each use of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.scalar import adjacent_pairs, npmi, pair_label, tokenize
from weft.operators.relational import remove_listed, top_k, top_k_per_group, with_share
from weft.sources.files import read_table, split_articles


def documents(lines: DataFrame) -> DataFrame:
    """``(doc_id, text, tokens)`` for every line with a tab."""
    docs = split_articles(lines)
    return docs.withColumn("tokens", tokenize("text"))


#: a stop list of up to this many words is held as one array by every task
SHORT_LIST = 1000


def without_stop_words(docs: DataFrame, stop_words: DataFrame, word_col: str = "word",
                       short_list: int = SHORT_LIST) -> DataFrame:
    """Replace ``tokens`` by the tokens not in the stop list, order and
    repeats kept.

    A list of up to ``short_list`` words becomes one array that each text is
    filtered by where it lies. A longer one is joined to the distinct tokens of
    each text, and a text then drops the few listed words that it holds itself.
    """
    listed = stop_words.select(F.col(word_col).alias("_word")).where(F.col("_word").isNotNull()).distinct()
    words = [row[0] for row in listed.limit(short_list + 1).collect()]
    if len(words) <= short_list:
        return docs.withColumn("tokens", remove_listed(F.col("tokens"), F.lit(words) if words else F.array()))
    held = (docs.select(F.sha2("text", 256).alias("_digest"), F.explode(F.array_distinct("tokens")).alias("_word"))
            .join(listed, "_word", "left_semi").groupBy("_digest").agg(F.collect_set("_word").alias("_stops")))
    kept = F.when(F.col("_stops").isNull(), F.col("tokens")).otherwise(remove_listed(F.col("tokens"), F.col("_stops")))
    return (docs.withColumn("_digest", F.sha2("text", 256)).join(held, "_digest", "left")
            .withColumn("tokens", kept).select(*docs.columns))


MARKER, WORD, PAIR = 0, 1, 2


def _grams(docs: DataFrame) -> DataFrame:
    """Word, pair and per-document marker counts in one aggregation: ``(a, b,
    n, kind)``, an absent part being ''.

    ``kind`` is aggregated, not grouped, so that filters on it stay above the
    shuffle and every use of the counts reads the same one.
    """
    def item(a: Column, b: Column, kind: int) -> Column:
        return F.struct(a.alias("a"), b.alias("b"), F.lit(kind).alias("kind"))

    none = F.lit("")
    items = F.concat(F.array(item(none, none, MARKER)), F.transform("tokens", lambda t: item(t, none, WORD)),
                     F.transform(adjacent_pairs("tokens"), lambda p: item(p["a"], p["b"], PAIR)))
    exploded = docs.select(F.explode(items).alias("g"))
    return exploded.groupBy(F.col("g.a").alias("a"), F.col("g.b").alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.max("g.kind").alias("kind"))


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every token."""
    return docs.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def bigram_counts(docs: DataFrame, min_count: int = 1) -> DataFrame:
    """Occurrences of every pair of neighbouring tokens, as two columns."""
    pairs = docs.select(F.explode(adjacent_pairs("tokens")).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("word_a"), F.col("p.b").alias("word_b")).agg(
        F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= min_count) if min_count > 1 else counts


def bigrams_starting_with(docs: DataFrame, word: str = "narodnaya", k: int = 10) -> DataFrame:
    """Counts of pairs whose first token is ``word``; the first ``k`` labels
    in code-point order. Documents whose lower-cased text lacks ``word`` are
    skipped before tokenising."""
    hits = docs.where(F.instr(F.lower("text"), word.lower()) > 0)
    pairs = hits.select(F.explode(adjacent_pairs("tokens")).alias("p")).where(F.col("p.a") == word)
    counts = pairs.groupBy(pair_label("p.a", "p.b").alias("bigram")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("bigram").asc()], k)


def top_content_words(docs: DataFrame, stop_words: DataFrame, k: int = 50,
                      word_col: str = "word") -> DataFrame:
    """The ``k`` most frequent tokens that are not stop words, with their
    share of all such tokens. Tokens are counted first and the stop words
    removed from the counted vocabulary, which is far smaller than the token
    stream, so no per-row list filtering is needed."""
    stops = stop_words.select(F.col(word_col).alias("word"))
    counts = word_counts(docs).join(stops, "word", "left_anti")
    total = counts.agg(F.sum("count").alias("total"))
    top = top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return with_share(top, "count", total, "total")


def collocations(docs: DataFrame, min_count: int = 500, k: int = 39,
                 pair_total: str = "words_plus_docs") -> DataFrame:
    """Pairs with at least ``min_count`` occurrences ranked by rounded NPMI,
    ties by ``word_a`` then ``word_b``.

    ``pair_total`` is ``"words_plus_docs"`` (W + N) or ``"observed"`` (the
    number of adjacent pairs). Totals are taken before the support filter.
    """
    grams = _grams(docs)
    totals = grams.agg(
        F.sum(F.when(F.col("kind") == WORD, F.col("n"))).alias("words"),
        F.sum(F.when(F.col("kind") == MARKER, F.col("n"))).alias("docs"),
        F.sum(F.when(F.col("kind") == PAIR, F.col("n"))).alias("pairs"))
    if pair_total == "observed":
        denominator: Column = F.col("pairs")
    elif pair_total == "words_plus_docs":
        denominator = F.col("words") + F.col("docs")
    else:
        raise ValueError("pair_total is 'words_plus_docs' or 'observed'")
    unigrams = grams.where(F.col("kind") == WORD).select("a", "n")
    frequent = grams.where((F.col("kind") == PAIR) & (F.col("n") >= min_count)).select(
        F.col("a").alias("word_a"), F.col("b").alias("word_b"), F.col("n").alias("n_ab"))
    scored = (frequent
              .join(unigrams.select(F.col("a").alias("word_a"), F.col("n").alias("n_a")), "word_a")
              .join(unigrams.select(F.col("a").alias("word_b"), F.col("n").alias("n_b")), "word_b"))
    # both totals come from one scalar subquery, computed once
    both = totals.select(F.struct(F.col("words").alias("words"), denominator.alias("pairs"))).scalar()
    scored = scored.select("word_a", "word_b", pair_label("word_a", "word_b").alias("bigram"),
                           npmi("n_ab", "n_a", "n_b", both.getField("words"), both.getField("pairs")).alias("npmi"))
    return top_k(scored, [F.col("npmi").desc(), F.col("word_a").asc(), F.col("word_b").asc()], k)


def document_frequency(docs: DataFrame) -> DataFrame:
    """Per token: the number of distinct documents (by ``doc_id``) holding
    it, its occurrences in all lines and its inverse document frequency
    ``ln(N / documents)``, N being the number of distinct documents, for
    weighting terms by how specific they are.

    Occurrences are counted per (token, document) first, so a common token
    reaches the per-token step as one partial row per task; N is a scalar
    subquery, computed once, with no cross join.
    """
    n_docs = docs.select(F.count_distinct("doc_id")).scalar()
    per_doc = (docs.select("doc_id", F.explode("tokens").alias("word"))
               .groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("n")))
    per_word = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("documents"),
                                           F.sum("n").alias("occurrences"))
    return per_word.withColumn("idf", F.ln(n_docs.cast("double") / F.col("documents")))


def article_keywords(lines: DataFrame, stop_words: DataFrame, k: int = 10, word_col: str = "word") -> DataFrame:
    """The ``k`` words that characterise each article: ``doc_id, rank, word,
    count, score`` with ``score = count * ln(N / documents)``, rounded to six
    decimals; ties go to the smaller word.

    Different lines of one ``doc_id`` form one document, and a line repeated
    exactly counts once. Tokens are counted per document before stop words are
    removed and before the words meet their document counts, so neither a long
    document nor a common word is gathered anywhere.
    """
    docs = documents(lines.select("line").distinct())
    n_docs = docs.select(F.count_distinct("doc_id")).scalar()
    counts = (docs.select("doc_id", F.explode("tokens").alias("word"))
              .groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("count"))
              .join(stop_words.select(F.col(word_col).alias("word")), "word", "left_anti"))
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_documents"))
    score = F.round(F.col("count") * F.ln(n_docs.cast("double") / F.col("_documents")), 6)
    scored = counts.join(held, "word").select("doc_id", "word", "count", score.alias("score"))
    ranked = top_k_per_group(scored, ["doc_id"], [F.col("score").desc(), F.col("word").asc()], k, "rank")
    return ranked.select("doc_id", "rank", "word", "count", "score")


def article_token_stats(lines: DataFrame) -> DataFrame:
    """Per doc_id over its distinct lines: lines, characters, tokens and
    distinct tokens. Distinct tokens are counted through a (doc, token)
    aggregation, so a doc spread over many lines is never gathered whole."""
    docs = documents(lines.select("line").distinct())
    per_doc = docs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.char_length("text")).cast("bigint").alias("chars"),
        F.sum(F.size("tokens")).cast("bigint").alias("tokens"))
    vocab = (docs.select("doc_id", F.explode("tokens").alias("token"))
             .groupBy("doc_id").agg(F.count_distinct("token").alias("distinct_tokens")))
    joined = per_doc.join(vocab, "doc_id", "left")
    return joined.select("doc_id", "lines", "chars", "tokens",
                         F.coalesce("distinct_tokens", F.lit(0)).cast("bigint").alias("distinct_tokens"))


# ---------------------------------------------------------------- jobs over a data folder


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(read_table(spark, data_dir, "articles", spread=True))


def _content_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_stop_words(_docs(spark, data_dir), read_table(spark, data_dir, "stop_words"))


def run_bigrams_starting_with(spark: SparkSession, data_dir: str) -> DataFrame:
    return bigrams_starting_with(_docs(spark, data_dir))


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(_content_docs(spark, data_dir))


def run_collocations_observed_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return collocations(_content_docs(spark, data_dir), pair_total="observed")


def run_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_frequency(_docs(spark, data_dir))


def run_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(_docs(spark, data_dir))


def run_top_words_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_content_words(_docs(spark, data_dir), read_table(spark, data_dir, "stop_words"))


def run_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bigram_counts(_docs(spark, data_dir))


def run_article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_keywords(read_table(spark, data_dir, "articles", spread=True),
                            read_table(spark, data_dir, "stop_words"))


def run_article_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_token_stats(read_table(spark, data_dir, "articles", spread=True))


# ---------------------------------------------------------------- the same results in SQL (DuckDB), for tests

DOCS_CTE = r"""
WITH docs AS (
    SELECT substr(line, 1, instr(line, chr(9)) - 1) AS doc_id,
           substr(line, instr(line, chr(9)) + 1) AS text,
           regexp_extract_all(lower(substr(line, instr(line, chr(9)) + 1)), '[\p{L}\p{N}_]+') AS t
    FROM articles WHERE instr(line, chr(9)) > 0
), stops AS (SELECT list(word) AS s FROM stop_words
), content AS (
    SELECT doc_id, list_filter(t, lambda x: NOT list_contains(s, x)) AS t FROM docs, stops
)
"""

WORD_COUNTS_SQL = DOCS_CTE + "SELECT x AS word, count(*)::BIGINT AS count FROM docs, unnest(t) AS u(x) GROUP BY x"

DOCUMENT_FREQUENCY_SQL = DOCS_CTE + """
, occ AS (SELECT x AS word, doc_id FROM docs, unnest(t) AS u(x))
SELECT word, count(DISTINCT doc_id)::BIGINT AS documents, count(*)::BIGINT AS occurrences,
       ln((SELECT count(DISTINCT doc_id) FROM docs)::DOUBLE / count(DISTINCT doc_id)) AS idf
FROM occ GROUP BY word
"""

BIGRAM_COUNTS_SQL = DOCS_CTE + """
SELECT t[i] AS word_a, t[i + 1] AS word_b, count(*)::BIGINT AS count
FROM docs, generate_series(1, len(t) - 1) AS g(i) GROUP BY 1, 2
"""

BIGRAMS_STARTING_WITH_SQL = DOCS_CTE + """
SELECT t[i] || '_' || t[i + 1] AS bigram, count(*)::BIGINT AS count
FROM docs, generate_series(1, len(t) - 1) AS g(i) WHERE t[i] = 'narodnaya'
GROUP BY 1 ORDER BY bigram LIMIT 10
"""

TOP_WORDS_WITHOUT_STOP_WORDS_SQL = DOCS_CTE + """
, counts AS (SELECT x AS word, count(*) AS n FROM content, unnest(t) AS u(x) GROUP BY x)
SELECT word, n::BIGINT AS count, n::DOUBLE / (SELECT sum(n) FROM counts) AS share
FROM counts ORDER BY n DESC, word LIMIT 50
"""

_COLLOCATION_BODY = """
, uni AS (SELECT x AS w, count(*) AS n FROM content, unnest(t) AS u(x) GROUP BY x)
, pairs AS (SELECT t[i] AS a, t[i + 1] AS b FROM content, generate_series(1, len(t) - 1) AS g(i))
, pc AS (SELECT a, b, count(*) AS n FROM pairs GROUP BY a, b)
, tot AS (SELECT (SELECT sum(len(t)) FROM content)::DOUBLE AS w_total,
                 (SELECT count(*) FROM content)::DOUBLE AS n_docs,
                 (SELECT count(*) FROM pairs)::DOUBLE AS n_pairs)
, scored AS (
    SELECT pc.a AS word_a, pc.b AS word_b, pc.a || '_' || pc.b AS bigram,
           round(ln((pc.n / {denominator}) / ((ua.n / w_total) * (ub.n / w_total)))
                 / -ln(pc.n / {denominator}), 3) AS npmi
    FROM pc JOIN uni ua ON ua.w = pc.a JOIN uni ub ON ub.w = pc.b, tot
    WHERE pc.n >= 500)
SELECT * FROM scored ORDER BY npmi DESC, word_a, word_b LIMIT 39
"""

COLLOCATIONS_SQL = DOCS_CTE + _COLLOCATION_BODY.replace("{denominator}", "(w_total + n_docs)")

COLLOCATIONS_OBSERVED_TOTAL_SQL = DOCS_CTE + _COLLOCATION_BODY.replace("{denominator}", "n_pairs")

ARTICLE_TOKEN_STATS_SQL = r"""
WITH lines AS (SELECT DISTINCT line FROM articles WHERE instr(line, chr(9)) > 0),
docs AS (
    SELECT substr(line, 1, instr(line, chr(9)) - 1) AS doc_id,
           substr(line, instr(line, chr(9)) + 1) AS text,
           regexp_extract_all(lower(substr(line, instr(line, chr(9)) + 1)), '[\p{L}\p{N}_]+') AS t
    FROM lines
), vocab AS (SELECT doc_id, count(DISTINCT x) AS d FROM docs, unnest(t) AS u(x) GROUP BY doc_id)
SELECT docs.doc_id, count(*)::BIGINT AS lines, sum(length(text))::BIGINT AS chars,
       sum(len(t))::BIGINT AS tokens, coalesce(max(vocab.d), 0)::BIGINT AS distinct_tokens
FROM docs LEFT JOIN vocab USING (doc_id) GROUP BY docs.doc_id
"""

ARTICLE_KEYWORDS_SQL = r"""
WITH docs AS (
    SELECT DISTINCT substr(line, 1, instr(line, chr(9)) - 1) AS doc_id,
           regexp_extract_all(lower(substr(line, instr(line, chr(9)) + 1)), '[\p{L}\p{N}_]+') AS t, line
    FROM articles WHERE instr(line, chr(9)) > 0
), counts AS (
    SELECT doc_id, x AS word, count(*) AS count FROM docs, unnest(t) AS u(x)
    WHERE x NOT IN (SELECT word FROM stop_words) GROUP BY ALL
), scored AS (
    SELECT *, round(count * ln((SELECT count(DISTINCT doc_id) FROM docs)::DOUBLE
                               / count(*) OVER (PARTITION BY word)), 6) AS score
    FROM counts)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank, word, count, score
FROM scored QUALIFY rank <= 10
"""
