"""Runnable jobs over a folder with the tables ``documents``, ``benchmark``,
``labels`` and ``pages``: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import new_run_dir
from . import decontamination, html_content, line_dedup, middle_cuts, mixing, passages, periodic_runs, privacy, quality, rules, simhash, token_codes, token_counts

BPE_FILE = "byte_bpe_50k.json"
#: Id that ends each document in the token files.
END_ID = 2
#: Tokens that a training row holds.
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fault probabilities of every document, and whether it is kept."""
    return quality.score(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, with a digest of
    the items found."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.col("items")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated", "near_items",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mixing.words_taken(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def fuzzy_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to token files, and account for each from there."""
    return encoded(table(spark, folder, "documents"), tokenizer_dir)


def encoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in new token files.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    path = new_run_dir(docs.sparkSession, "tokens")
    token_codes.write_tokens(docs, path, _tokenizer(tokenizer_dir), END_ID)
    return token_codes.read_tokens(docs.sparkSession, path)


def _tokenizer(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BPE_FILE)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the
    entities' spans, and all spans with the terms that reveal an entity."""
    found = privacy.sensitive_spans(table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, (*privacy.KINDS, privacy.TERM)))
    by_place = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["begin"].alias("begin"), s["kind"].alias("kind"), s["end"].alias("end"))))
    written = lambda spans: F.array_join(F.transform(by_place(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["begin"], s["end"])), ",")
    found_kinds = F.transform("base", lambda s: s["kind"])
    count = lambda kind: F.size(F.filter(found_kinds, lambda k: k == kind)).cast("long")
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(privacy.KINDS)]
    base = F.sha2(written(F.col("base")), 256).alias("base_sha256")
    return found.select(F.col("id").alias("doc_id"), *counts, base, written(F.concat("base", "terms")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = html_content.extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measurements of every document, and whether the newest policy
    keeps it."""
    rows = rules.ledger(table(spark, folder, "documents"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *measures, (~rules.passes(1)).alias("base_failed"), rules.passes(max(rules.POLICIES)).alias("kept"), "failed")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the lines that repeat an earlier one and the documents
    that have them first."""
    found = line_dedup.without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines", "first_docs")


def periodic_runs_of(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the one with the most rounds,
    and digests of all runs and of the text with one round of each."""
    found = periodic_runs.with_runs(docs.select("doc_id", "text"))
    runs = F.col("periodic.runs")
    # Most rounds first; ties by place, then period.
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("rounds"), -r["start"], -r["period"], r.alias("run")))
    written = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.array_max(ranked)["run"]
    start, length, period = (top[c] for c in ("start", "length", "period"))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"), F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training row."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, _tokenizer(tokenizer_dir))
    n_bytes = F.coalesce(F.octet_length("text").cast("long"), F.lit(0))
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def middle_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests
    of the training text and of the text rebuilt from it."""
    rows = middle_cuts.with_middle_last(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "cut.*")
    text = middle_cuts.restored(F.col("output"), F.col("form"))
    return rows.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"),
    )
