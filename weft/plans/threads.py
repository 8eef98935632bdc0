"""Forum threads: one nested record per question with its tags and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.scalar import tag_list
from weft.session import ensure_checkpoint_dir, run_dir
from weft.sources.files import read_table, read_xml_rows

THREAD_SCHEMA = ("question_id string, created string, title string, tags array<string>, "
                 "answers array<struct<answer_id: string, created: string, score: int>>")


def question_threads(lines: DataFrame) -> DataFrame:
    """One record per question: its different tags in order of first use, and
    its answers with the best score first (answers without a score last), then
    the oldest, then by id. Answers to unknown questions are left out.

    Of several posts with one id the oldest stays, and of equally old ones the
    smallest line. All answers of a question end in its record, so that record
    alone sets how much a task must hold; answers carry only their id, time and
    score there. Posts are parsed once and stored, as both kinds are read apart.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    rows = (read_xml_rows(lines, ["Id", "PostTypeId", "CreationDate", "ParentId", "Score", "Title", "Tags"],
                          keep_line=True)
            .where(F.col("well_formed") & F.col("CreationDate").isNotNull() & F.col("Id").isNotNull()))
    posts = (rows.groupBy("Id").agg(F.min(F.struct(
                 F.col("CreationDate").alias("created"), "line", F.col("PostTypeId").alias("type"),
                 F.col("ParentId").alias("parent"), F.col("Score").try_cast("int").alias("score"),
                 F.col("Title").alias("title"), F.array_distinct(tag_list("Tags")).alias("tags"))).alias("p"))
             .select(F.col("Id").alias("id"), "p.created", "p.type", "p.parent", "p.score", "p.title", "p.tags")
             .checkpoint())
    questions = posts.where("type = '1'").select(F.col("id").alias("question_id"), "created", "title", "tags")
    best_first = F.struct(F.col("score").isNull().alias("unscored"), (-F.col("score").cast("bigint")).alias("order"),
                          "created", F.col("id").alias("answer_id"), "score")
    answers = (posts.where("type = '2'")
               .join(questions.select(F.col("question_id").alias("parent")), "parent", "left_semi")
               .groupBy(F.col("parent").alias("question_id")).agg(F.sort_array(F.collect_list(best_first)).alias("_sorted")))
    listed = F.transform(F.coalesce("_sorted", F.array()),
                         lambda a: F.struct(a["answer_id"].alias("answer_id"), a["created"].alias("created"),
                                            a["score"].alias("score")))
    return questions.join(answers, "question_id", "left").select(
        "question_id", "created", "title", "tags", listed.alias("answers"))


def export_threads(threads: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per line under ``path`` and return what was written.
    Absent values are written as null, so every record has every field."""
    threads.write.json(path, ignoreNullFields=False)
    return threads.sparkSession.read.schema(THREAD_SCHEMA).json(path)


def run_question_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_threads(question_threads(read_table(spark, data_dir, "forum_posts", spread=True)),
                          run_dir(spark, "threads"))
