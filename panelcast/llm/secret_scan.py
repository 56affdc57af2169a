"""Secret scanning with a ledger of scanned contents.

Every version of a text is addressed by its SHA-256. The ledger, a Parquet table, remembers which content was
scanned under which version of the rules and what was found, so a run scans only new pairs of the two. Findings
are then joined back to every row that holds the content. All of it is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table
from panelcast.session import new_workspace

# Kind, pattern, and the shortest value that counts, as (group, characters). Raise RULES_VERSION with any change.
RULES = [
    (
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        (2, 12),
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", None),
    ("hex", r"[0-9a-f]{16,}", None),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", None),
]
BASE_KINDS = ("assign", "access", "hex")
RULES_VERSION = 1
LEDGER_SCHEMA = (
    "content string, rules_version int, spans array<struct<start: int, kind_order: int, kind: string, stop: int>>"
)


def _found(text: Column, order: int) -> Column:
    """Spans of one rule's matches, from left to right without overlap, in code points.

    The text between two matches and the matches themselves add up to the position of each match.
    """
    kind, pattern, least = RULES[order]
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(least[0])) if least else hits
    pieces = F.arrays_zip(hits.alias("hit"), gaps.alias("gap"), values.alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), stop.alias("stop"))
        keep = piece["hit"].isNotNull()
        if least:
            keep = keep & (F.length(piece["value"]) >= least[1])
        return F.struct(
            stop.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans")
        )

    none = F.array().cast("array<struct<start: int, kind_order: int, kind: string, stop: int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step)["spans"]).otherwise(none)


def create_ledger(spark: SparkSession, path: str) -> None:
    """Start an empty ledger at ``path``."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(path)


def scan_with_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with ``content`` (the text's address) and ``spans`` (its secrets, sorted by start, then rule).

    Contents that the ledger lacks under the current rules are scanned once each and added to it. Null text
    counts as empty. Existing columns called ``content`` or ``spans`` are replaced.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.drop("content", "spans").withColumn("content", F.sha2(text.cast("binary"), 256))
    current = F.col("rules_version") == RULES_VERSION
    seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(current).select("content")
    unseen = docs.select("content", text.alias("text")).dropDuplicates(["content"]).join(seen, "content", "left_anti")
    found = F.concat(*[_found(F.col("text"), order) for order in range(len(RULES))])
    unseen.select("content", F.lit(RULES_VERSION).alias("rules_version"), F.array_sort(found).alias("spans")).write.mode(
        "append"
    ).parquet(ledger)
    findings = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(current).drop("rules_version")
    return docs.join(findings.where(F.size("spans") > 0), "content", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast("array<struct<start: int, kind_order: int, kind: string, stop: int>>"))
    )


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans are replaced together."""

    def cut(span: Column, i: Column) -> Column:
        done = F.coalesce(F.array_max(F.transform(F.slice(spans, F.lit(1), i), lambda s: s["stop"])), F.lit(0))
        return F.when(
            span["start"] >= done, F.concat(F.substring(text, done + 1, span["start"] - done), F.lit(mark))
        ).otherwise("")

    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["stop"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(spans, cut), ""), rest)).otherwise(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in their texts replaced, and ``n_chars`` brought up to date; no row is dropped."""
    ledger = new_workspace(docs.sparkSession, "secret-ledger")
    create_ledger(docs.sparkSession, ledger)
    clean = scan_with_ledger(docs, ledger).withColumn("text", redacted(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def run_document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts and spans per document, scanned once per distinct text."""
    ledger = new_workspace(spark, "secret-ledger")
    create_ledger(spark, ledger)
    found = scan_with_ledger(read_table(spark, folder, "documents").select("doc_id", "text"), ledger)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
