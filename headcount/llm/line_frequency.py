"""Quality rules for documents: lines that a host repeats on many pages, and counts that show junk.

A line is known by the hash of its normalised text.  Lines that stand in more than a share of a
host's distinct texts are navigation, notices or spam; they are removed, and a document that loses
most of its words is rejected.  Exact copies of a text count once, so a copied document does not
turn its own lines into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.session import checkpoint_root

WHITE_SPACE = r"[ \t\n\x0B\f\r]+"
#: Lists of frequent lines with at most this many hashes in all (8 bytes each) are broadcast.
BROADCAST_LINES = 1_000_000


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(w: Column, size: int = 3) -> Column:
    """How many words of the array ``w`` lie in a window of ``size`` words that occurs again."""
    last = F.size(w) - size
    hashes = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])))
    same = lambda s, x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
    places = lambda h: let(
        F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
        lambda s: F.array_sort(F.transform(F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)), lambda x: x["i"])))
    # A window adds the words that the one before it did not reach.
    count = lambda p: F.aggregate(
        p, F.struct(F.lit(0).alias("n"), F.lit(-size).alias("at")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(size), i - a["at"])).alias("n"), i.alias("at")), lambda a: a["n"])
    return F.coalesce(let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), count(places(h)))), F.lit(0))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def filter_lines(documents: DataFrame, host: str = "source", max_share: float = 0.01, min_documents: int = 10,
                 max_removed: float = 0.5, min_words: int = 50) -> DataFrame:
    """Removes lines that are frequent on their host, and judges every document.

    ``documents`` has doc_id, text and the column named by ``host``.  A line with any
    word is removed if more than ``min_documents`` and more than ``max_share`` of the host's distinct texts
    have it.  Returns doc_id, the text that is left, and

    * n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text;
    * base_failed: fewer than ``min_words`` words, or over half of them in repeated three-word windows;
    * n_removed_words, and kept: neither base_failed nor robbed of over ``max_removed`` of its words.

    Null texts count as empty.  Rows without a host form one host; repeated rows are judged alike.
    """
    checkpoint_root(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    with_word = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    seen = docs.select("host", F.xxhash64("text").alias("content"), F.array_distinct(F.transform(with_word, _line_hash)).alias("lines"))
    totals = seen.groupBy("host").agg(F.count_distinct("content").alias("texts"))
    frequent = (seen.select("host", "content", F.explode("lines").alias("line"))
                .groupBy("host", "line").agg(F.count_distinct("content").alias("n")).where(F.col("n") > min_documents)
                .join(totals, "host").where(F.col("n") > F.col("texts") * max_share)
                # A host has at most (mean lines of its texts / max_share) such lines.
                .groupBy("host").agg(F.collect_list("line").alias("frequent")).checkpoint())
    size = frequent.agg(F.sum(F.size("frequent"))).first()[0] or 0
    docs = docs.join(F.broadcast(frequent) if size <= BROADCAST_LINES else frequent, "host", "left")

    is_frequent = lambda x: F.array_contains("frequent", _line_hash(x))
    some = F.col("frequent").isNotNull()
    counted = docs.withColumn("w", words(F.col("text"))).select(
        "doc_id",
        F.when(some, F.array_join(F.filter(F.split("text", "\n"), lambda x: ~is_frequent(x)), "\n")).otherwise(F.col("text")).alias("text"),
        F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("w")).cast("bigint").alias("n_repeat_words"),
        F.when(some, F.aggregate(F.filter(F.split("text", "\n"), is_frequent), F.lit(0), lambda n, x: n + F.size(words(x))))
        .otherwise(0).cast("bigint").alias("n_removed_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_removed_words") <= F.col("n_words") * max_removed))
