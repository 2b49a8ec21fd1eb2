"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document; the ledger keeps its measurements
and one bit per failed rule.  A policy is a set of rules under a version
number, so changing what is enforced, or asking what a rule costs, reads the
ledger and not the texts.  Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8

#: Rule -> condition on the measurements that fails it; a rule's bit is its place.
RULES = {
    "few words": "n_words < 20",
    "repeated passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "word length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "repeated lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
}
#: Policy version -> enforced rules.
POLICIES = {1: ("few words", "repeated passages"), 2: tuple(RULES)}


def policy_mask(version: int) -> int:
    """Bits of the rules that a policy enforces."""
    return sum(1 << i for i, name in enumerate(RULES) if name in POLICIES[version])


def _repeated_words(grams: str) -> Column:
    """Words in windows whose hash occurs twice or more: sort the hashes with
    their places, keep those with an equal neighbour, join their stretches."""
    placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    again = F.filter(
        F.transform(F.arrays_zip(placed.alias("p"), F.slice(placed, 2, F.size(grams)).alias("q")), lambda x: F.struct(x["p"].alias("p"), x["q"].alias("q"))),
        lambda x: x["p"]["g"] == x["q"]["g"],
    )
    places = F.sort_array(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["p"]["i"], x["q"]["i"])))))
    zero = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last"))
    add = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW_WORDS), i - acc["last"])).alias("n"), i.alias("last"))
    return F.aggregate(places, zero, add, lambda acc: acc["n"])


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of measurements per document.

    Null and blank texts have no words and measure 0 throughout.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"))
    trimmed = F.btrim("_text", F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BETWEEN_WORDS))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    rows = rows.select(
        "_id",
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"),
        lines.alias("lines"),
        F.length(F.regexp_replace("_text", BETWEEN_WORDS, "")).alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    at = lambda i, d: F.get("hashes", i + d)
    window = lambda i: F.xxhash64(*[at(i, d) for d in range(WINDOW_WORDS)])
    grams = F.when(F.size("hashes") >= WINDOW_WORDS, F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW_WORDS), window))
    rows = rows.withColumn("grams", F.coalesce(grams, F.array().cast("array<bigint>")))
    repeats = F.when(F.size(F.array_distinct("grams")) == F.size("grams"), F.lit(0)).otherwise(_repeated_words("grams"))
    counts = {
        "n_words": F.size("hashes"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeats,
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
    }
    return rows.select(F.col("_id").alias(id_col), *[c.cast("long").alias(name) for name, c in counts.items()])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and ``failed``, the bits of the rules that each document
    fails.  Rows that repeat an id have a row each; other columns are ignored."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(docs, id_col, text_col).withColumn("failed", failed)


def passes(version: int) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablation(rows: DataFrame, version: int) -> DataFrame:
    """(rule, n_failed, n_only): documents that each enforced rule fails, and
    those that would pass without it."""
    mask = policy_mask(version)
    enforced = [F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit")) for i, name in enumerate(RULES) if mask >> i & 1]
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).count()
    each = patterns.select("failed", "count", F.inline(F.array(*enforced)))
    total = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(total(hit).alias("n_failed"), total(F.col("failed") == F.col("bit")).alias("n_only"))
