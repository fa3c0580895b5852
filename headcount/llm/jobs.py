"""One function for each job on the stored tables `documents`, `labels`, `benchmark`, `pages`,
`conversations` and `embeddings`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.llm import language_id, secret_ledger
from headcount.llm.balanced_packing import pack_balanced
from headcount.llm.chat_repair import repair_conversations
from headcount.llm.context_tree import score_texts
from headcount.llm.decontamination import benchmark_leaks
from headcount.llm.importance_sampling import resample
from headcount.llm.line_frequency import filter_lines
from headcount.llm.near_duplicates import near_duplicates
from headcount.llm.page_text import extract_articles
from headcount.llm.token_matrices import token_matrices as pack_matrices
from headcount.llm.tokens import default_tokenizer
from headcount.llm.toxicity import score_toxicity
from headcount.llm.vector_codes import encode_vectors, label_errors
from headcount.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from its id alone; fold 2 is held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_id_matrices(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as rows of a token id matrix, packed by best fit."""
    return pack_matrices(_table(spark, tables_dir, "documents"), tokenizer or default_tokenizer())


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that stand in documents."""
    return benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), short_inside=True)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether the quality rules keep it."""
    return filter_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words")


def balanced_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of like cost."""
    return pack_balanced(_table(spark, tables_dir, "documents"), tokenizer or default_tokenizer()).drop("ids")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    profiles = language_id.learn_profiles(docs.where(_fold(4) != 2))
    return language_id.identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repaired_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with legal roles, and as chat text."""
    return repair_conversations(_table(spark, tables_dir, "conversations"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_articles(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_secrets(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """The secrets in every document: counts and spans; base_sha256 covers the first three kinds.

    With ``ledger_path``, texts that an earlier run recorded there are not scanned again.
    """
    docs = _table(spark, tables_dir, "documents")
    found = secret_ledger.find_secrets_once(docs, ledger_path) if ledger_path else secret_ledger.find_secrets(docs)
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(secret_ledger.KINDS[:3])],
        F.sha2(secret_ledger.span_list(base), 256).alias("base_sha256"), secret_ledger.span_list(F.col("spans")).alias("spans"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a model of six sevenths of them."""
    return score_texts(_table(spark, tables_dir, "documents"), _fold(7) == 2)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short code of every embedding, its error, and the error of all embeddings with the same label."""
    path = scratch_path(spark, "codes")
    encode_vectors(_table(spark, tables_dir, "embeddings")).write.parquet(path)
    return label_errors(spark.read.parquet(path)).select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with the rank of the quarter that is drawn to resemble the benchmark's texts."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four fifths of them."""
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0)
    scores = score_toxicity(_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
