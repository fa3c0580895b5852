"""Secrets in texts, found once for each distinct text and rule and remembered in a ledger.

A text is addressed by its SHA-256, as a blob.  The ledger says which rules have read which blob
and what they found.  A scan reads only pairs of blob and rule that the ledger lacks, and findings
are joined back to every document, version or path that holds the blob.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headcount.session import checkpoint_root

#: A setting that names a secret, up to its value, and the characters of a value.
SETTING = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = "[A-Za-z0-9+/_.=-]"

#: A private key from its first line to its last.  Where the last line is missing, the key ends with its
#: base64 lines; the shorter run after them belongs to it.  Lines may be quoted, or joined by a written-out \n.
#: Possessive loops take any length without recursion.
KEY_NAME = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_BREAK = r"""(?:\\[nrt]|[\s"'>#*|,;]|\+(?=\s))"""
_BASE64 = "[A-Za-z0-9+/]"
KEY_BLOCK = (
    f"-----BEGIN {KEY_NAME}(?:(?:(?!-----(?:BEGIN|END) {KEY_NAME})(?s:.))*+-----END {KEY_NAME}"
    rf"|(?:{_BREAK}++[A-Z][A-Za-z-]++: [^\r\n\\]*+)*+(?:(?:{_BREAK}++{_BASE64}{{40,}}+=*+)++(?:{_BREAK}++{_BASE64}++=*+)?+"
    rf"|{_BREAK}++{_BASE64}++=*+(?=\s*+\z))?+)")

#: By kind: version of the rule, pattern, the group whose length counts, and its least length.
#: Raise the version with any change, so that blobs are read again.
RULES = {
    "assign": (1, f"(?i){SETTING}({VALUE}+)", 2, 8),
    "access": (1, r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (1, r"[0-9a-f]{32,}", 0, 32),
    "forge": (1, r"\bgh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    "key_block": (2, KEY_BLOCK, 0, 27),
    # Where one setting's name follows another's, the first name is no value.
    "nested": (1, f"(?i)(?:{SETTING}){{2,}}({VALUE}{{8,}})", 2, 8),
}
KINDS = list(RULES)
LEDGER = "blob string, rules array<string>, spans array<struct<start:bigint,kind:int,end:bigint>>"


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _rule(kind: str) -> str:
    return f"{kind}@{RULES[kind][0]}"


def _matches(kind: str) -> Column:
    """All matches of a rule in ``text``: how many characters stand before each since the last one,
    its own length, and whether it is long enough."""
    _, pattern, group, least = RULES[kind]
    found = lambda g: F.regexp_extract_all("text", F.lit(pattern), F.lit(g))
    zipped = F.arrays_zip(found(0).alias("match"), found(group).alias("value"), F.split("text", pattern, -1).alias("gap"))
    rows = F.transform(zipped, lambda x, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"),
        F.length(x["match"]).alias("length"), (F.length(x["value"]) >= least).alias("ok")))
    wanted = F.array_contains("todo", _rule(kind)) & F.col("text").rlike(pattern)
    return F.when(wanted, F.filter(rows, lambda x: x["length"].isNotNull())).otherwise(F.array())


def scan_new_blobs(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New rows of LEDGER for blobs of ``documents`` (text) that some rule has not read yet.

    ``start`` and ``end`` count characters, end exclusive; ``kind`` is the place in KINDS.  Append
    the rows to the ledger.  Blobs without findings are recorded too.
    """
    rules = F.array(*[F.lit(_rule(k)) for k in KINDS])
    blobs = documents.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", blob_id(F.col("text"))).dropDuplicates(["blob"])
    if ledger is None:
        todo = blobs.withColumn("todo", rules)
    else:
        read = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("read"))
        todo = (blobs.join(read, "blob", "left").withColumn("todo", F.array_except(rules, F.coalesce("read", F.array())))
                .where(F.size("todo") > 0))
    matches = todo.select("blob", "todo", F.explode_outer(F.concat(*[_matches(k) for k in KINDS])).alias("m")).select("blob", "todo", "m.*")
    before = Window.partitionBy("blob", "kind").orderBy("i")
    ends = matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
    span = F.when(F.col("ok"), F.struct((F.col("end") - F.col("length")).alias("start"), "kind", "end"))
    return ends.groupBy("blob").agg(F.first("todo").alias("rules"), F.array_sort(F.collect_list(span)).alias("spans"))


def find_secrets(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """(doc_id, spans) for every row of ``documents`` (doc_id, text), read through the ledger.

    Spans are sorted by start, then kind.  Null texts are empty and have none; repeated rows and rows
    without doc_id are returned as they stand.
    """
    checkpoint_root(documents.sparkSession)
    new = scan_new_blobs(documents, ledger).checkpoint()
    return _findings(documents, new if ledger is None else ledger.select(*new.columns).unionByName(new))


def _findings(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """What ``ledger`` knows about the texts of all ``documents``."""
    current = F.array(*[F.lit(_rule(k)) for k in KINDS])
    # A row may hold findings of rules that have changed since, next to those of rules that have not.
    kept = F.filter("spans", lambda s: F.array_contains("rules", F.get(current, s["kind"])))
    found = (ledger.withColumn("spans", kept).where(F.size("spans") > 0).groupBy("blob")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))
    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), blob_id(F.col("text")).alias("blob"))
            .join(found, "blob", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans")))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined with commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column) -> Column:
    """``text`` with the secrets that the rules describe replaced by [SECRET]; names of settings stay."""
    # Keys go first: their first line can also be the value of a setting.
    text = F.regexp_replace(text, KEY_BLOCK, "[SECRET]")
    text = F.regexp_replace(text, f"(?i)({SETTING}){VALUE}{{8,}}", "$1[SECRET]")
    for _, pattern, group, _ in RULES.values():
        if group == 0:
            text = F.regexp_replace(text, pattern, "[SECRET]")
    return text


def find_secrets_once(documents: DataFrame, ledger_path: str) -> DataFrame:
    """The same as find_secrets, with a ledger that is stored at ``ledger_path`` and grows with every run.

    Only texts that no earlier run has read by the current rules are scanned.  Each run appends what it
    finds before it returns, so a failed run costs no more than its own scans; two runs at once may both record
    a text, which changes nothing.
    """
    spark = documents.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    known = spark.read.schema(LEDGER).parquet(ledger_path)
    scan_new_blobs(documents, known).write.mode("append").parquet(ledger_path)
    return _findings(documents, spark.read.schema(LEDGER).parquet(ledger_path))
