"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept.  ``run`` stores every stage's result
below the session's checkpoint folder, so a stage is never computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm.balanced_packing import pack_balanced
from headcount.llm.decontamination import benchmark_leaks
from headcount.llm.language_id import UNKNOWN, identify_languages, learn_profiles
from headcount.llm.near_duplicates import near_duplicates
from headcount.llm.secret_ledger import find_secrets, redact
from headcount.llm.tokens import default_tokenizer
from headcount.session import scratch_path

#: Documents whose n-grams lie further out of place than this in every language are no language: random letters and
#: base64 stay under 0.27.  Some languages fit worse, mostly those without spaces, so a language's limit is no higher than
#: this share of the fit that all but the worst hundredth of its labelled documents reach.
LEAST_LANGUAGE_FIT, SHARE_OF_USUAL_FIT = 0.35, 0.7
#: Names a row of the documents while a stage decides on it.
ROW = "_row"


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a different number in ROW for every row.

    That is its doc_id, unless some are null or repeated.  The documents are then stored with new numbers,
    in order of their doc_ids; those without one come last.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    path = scratch_path(docs.sparkSession, "rows")
    # The second key spreads rows that share a doc_id over the tasks.
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.rand(1))
    ordered.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _texts(rows: DataFrame) -> DataFrame:
    """What the operators read of ``rows``: their texts, with ROW as doc_id."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _found(rows: DataFrame, name: str) -> DataFrame:
    """The distinct doc_ids of ``rows`` as ROW, stored, so that Spark knows their size when it joins them."""
    path = scratch_path(rows.sparkSession, name)
    rows.select(F.col("doc_id").alias(ROW)).distinct().write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language: without letters, or unlike every labelled one.

    Three quarters of the labelled documents teach the languages; the others show how well a language's documents
    fit.  Where none of those shows it, nothing is dropped for its fit, and without labels nothing is dropped at all.
    """
    rows = _rows(docs)
    held_out = F.crc32(F.col(ROW).cast("string")) % 4 == 2
    path = scratch_path(spark, "languages")
    identify_languages(_texts(rows), learn_profiles(rows.where(~held_out))).write.parquet(path)
    found = spark.read.parquet(path).withColumnRenamed("doc_id", ROW)
    if found.where(F.col("lang_pred") != UNKNOWN).isEmpty():
        return docs
    usual = (found.join(rows.where(held_out).select(ROW, "lang"), ROW).where("lang = lang_pred")
             .groupBy("lang_pred").agg(F.percentile_approx("score", 0.01).alias("usual")))
    # One row for each language.
    limit = F.coalesce(F.least(F.lit(LEAST_LANGUAGE_FIT), F.col("usual") * SHARE_OF_USUAL_FIT), F.lit(0.0))
    rejected = found.join(F.broadcast(usual), "lang_pred", "left").where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < limit))
    return rows.join(_found(rejected.withColumnRenamed(ROW, "doc_id"), "no-language"), ROW, "left_anti").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near-duplicates, by five-word shingles."""
    rows = _rows(docs)
    copies = near_duplicates(_texts(rows), percent=80, shingle_words=5).where("not kept")
    return rows.join(_found(copies, "copies"), ROW, "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the table `benchmark`."""
    rows = _rows(docs)
    leaks = benchmark_leaks(_texts(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(_found(leaks, "leaks"), ROW, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blanks secrets in the documents that hold some; n_chars follows the new text."""
    rows = _rows(docs)
    holders = _found(find_secrets(_texts(rows)).where(F.size("spans") > 0), "secrets").withColumn("has_secret", F.lit(True))
    marked = rows.join(holders, ROW, "left")
    text = F.when(F.col("has_secret"), redact(F.col("text"))).otherwise(F.col("text"))
    n_chars = F.when(F.col("has_secret"), F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return marked.withColumn("text", text).withColumn("n_chars", n_chars).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of training sequences, with their token ids."""
    return pack_balanced(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
