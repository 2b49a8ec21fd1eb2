"""Personal data, and the terms that give it away.

Patterns find protected entities: e-mail addresses, IP addresses, card and
phone numbers.  Corpus co-occurrence then tells how much a term near an entity
reveals it: pointwise mutual information relative to the entity's own
information content, near 1 when the term only ever stands with that entity.
The estimate is smoothed, so that a few occurrences count for less.  Terms
above the disclosure threshold are removed, entities are generalised to their
kind.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored

#: An e-mail address is some of these characters, an @ and a domain.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
#: Numbers are read from their first digit on and never given back, which
#: keeps the time for long ones linear.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = r"[^\x20\x09-\x0D]+"

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Words on each side of an entity that count as near it.
NEAR_WORDS = 5
#: Share of an entity's information that a term may disclose.
DISCLOSURE = 0.9
#: Occurrences away from the entity that every term is taken to have besides
#: those seen.
UNSEEN = 1
SPANS = "array<struct<kind:int,begin:int,end:int>>"


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their @."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        begin = free + len(before.rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield begin, free
        at = text.find("@", free)


def entity_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, begin, end) of every protected entity, by begin, then kind."""
    found = [(0, *span) for span in _emails(text)]
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], s[0]))


def _blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with spaces for its entities, which are protected anyway."""
    out, at = [], 0
    for _, a, b in spans:
        if b > at:
            a = max(a, at)
            out += [text[at:a], " " * (b - a)]
            at = b
    return "".join(out) + text[at:]


def _find(docs: DataFrame) -> DataFrame:
    """(id, spans, near): entities of every document, and for each the words
    around it with a hash of the context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("spans", pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "begin", "end")]))), ("near", pa.list_(pa.struct([("entity", pa.string()), ("words", pa.list_(pa.string()))])))])
        for batch in batches:
            spans, near = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = entity_spans(text)
                spans.append([dict(zip(("kind", "begin", "end"), s)) for s in found])
                around = []
                words = [(*m.span(), m[0]) for m in re.finditer(WORD, _blanked(text, found))] if found else []
                begins, ends = [w[0] for w in words], [w[1] for w in words]
                for _, a, b in found:
                    before, after = bisect_right(ends, a), bisect_left(begins, b)
                    beside = words[max(0, before - NEAR_WORDS) : before] + words[after : after + NEAR_WORDS]
                    around.append({"entity": text[a:b].lower(), "words": [w[2] for w in beside]})
                near.append(around)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, schema.field(1).type), pa.array(near, schema.field(2).type)], schema=schema)

    return docs.mapInArrow(run, f"id long, spans {SPANS}, near array<struct<entity:string,words:array<string>>>")


def revealing_terms(near: DataFrame, words: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """(term): terms that disclose an entity.

    ``near`` has a row (entity, words) per entity occurrence and ``words`` a
    row (term) per word of the corpus.  Copies of a context count once.  With
    counts in words, the entity's share of a term is
    ``(n_both + UNSEEN * n_entity / n) / (n_term + UNSEEN)``, PMI the log of that
    over ``n_entity / n``, and the entity's information content
    ``-log(n_entity / n)``.
    """
    contexts = near.groupBy("entity", F.xxhash64("words").alias("context")).agg(F.count("*").alias("copies"), F.first("words").alias("words"))
    contexts = stored(contexts, "entity-contexts")
    if contexts.isEmpty():
        return words.select("term").limit(0)
    entities = contexts.groupBy("entity").agg(F.count("*").alias("n_entity"))
    both = contexts.select("entity", "copies", F.explode(F.array_distinct("words")).alias("term")).groupBy("entity", "term").agg(
        F.count("*").alias("n_both"), F.sum(F.col("copies") - 1).alias("repeated")
    )
    # Counted before the join, so that a common word is one row of it.
    counted = words.groupBy("term").agg(F.count("*").alias("n_all"))
    total = float(words.count())
    rate = F.col("n_entity") / total
    n_term = F.greatest(F.col("n_all") - F.col("repeated"), F.col("n_both"))
    share = 1 + F.log((F.col("n_both") + UNSEEN * rate) / (n_term + UNSEEN)) / -F.log(rate)
    return both.join(entities, "entity").join(counted, "term").where(share >= disclosure).select("term").distinct()


def sensitive_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """(id, base, terms): spans of entities and of revealing terms per document.

    Both are arrays of (kind, begin, end) in code points, end exclusive; kinds
    are places in ``KINDS``, and the next number for a term.  Null text is
    empty.  Rows that repeat an id share their terms' spans; a row without an
    id gets entities only.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(_find(rows), "entities")
    near = found.select(F.inline("near"))
    words = rows.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("term")).where("term != ''")
    terms = stored(revealing_terms(near, words, disclosure), "revealing-terms")

    # Only documents that hold a revealing term are searched for its places.
    pieces = F.posexplode(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))).alias("place", "piece")
    if terms.isEmpty():
        return found.select("id", F.col("spans").alias("base"), F.array().cast(SPANS).alias("terms"))
    holding = rows.select("id", F.explode(F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+"))).alias("term")).join(terms, "term", "left_semi")
    searched = rows.join(holding.select("id").distinct(), "id", "left_semi").distinct().withColumn("ends", F.lit(0))
    placed = searched.select("id", "text", pieces).withColumn("term", F.ltrim("piece", F.lit(" \t\n\x0b\x0c\r")))
    end = F.sum(F.length("piece")).over(_by_place())
    placed = placed.select("id", "term", end.cast("int").alias("end")).join(terms, "term", "left_semi")
    span = F.struct(F.lit(len(KINDS)).alias("kind"), (F.col("end") - F.length("term")).alias("begin"), "end")
    per_doc = placed.groupBy("id").agg(F.sort_array(F.collect_set(span)).cast(SPANS).alias("terms"))
    return found.join(per_doc, "id", "left").select("id", F.col("spans").alias("base"), F.coalesce("terms", F.array().cast(SPANS)).alias("terms"))


def _by_place():
    from pyspark.sql import Window

    return Window.partitionBy("id", F.xxhash64("text")).orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with entities replaced by their kind, such as ``<email>``, and
    revealing terms removed; where spans overlap, the first one stands."""
    spans = sensitive_spans(docs, id_col, text_col).select(F.col("id").alias("_id"), F.concat("base", "terms").alias("_spans"))
    spans = spans.dropDuplicates(["_id"])

    def clean(text: str | None, found: list | None) -> str | None:
        if text is None or not found:
            return text
        out, at = [], 0
        for kind, a, b in sorted(map(tuple, found), key=lambda s: (s[1], s[0])):
            if a >= at:
                out += [text[at:a], f"<{KINDS[kind]}>" if kind < len(KINDS) else ""]
                at = b
        return "".join(out) + text[at:]

    cleaned = F.udf(clean, "string")(text_col, "_spans")
    joined = docs.join(spans, F.col(id_col).eqNullSafe(F.col("_id")), "left")
    return joined.select(*[cleaned.alias(c) if c == text_col else F.col(c) for c in docs.columns])
