"""Mix documents so that each source gets its share of the training words.

Targets follow from source weights.  A low-discrepancy schedule deals the
training order into slots: slot i's golden-ratio point falls into one source's
stretch of the cumulative targets, so every prefix of the schedule is close to
the target mix.  A source's r-th slot takes the r-th block of its shuffled
documents, laid end to end and repeated where the target exceeds the source;
all blocks of a source have the same number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import stored
from .prefix_sums import BUCKET_ROWS, running_total

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Words of the mix per word of the corpus, and the most epochs of a source.
MIX_SHARE, MAX_EPOCHS = 1.5, 2
BLOCK_WORDS = 512
#: One minus the golden ratio's fractional part, as a fraction of 2^32 (odd).
GOLDEN_STEP = 1640531527
SLOT_RANGE = 1 << 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target, before, whole): words each source gives.

    Sources in code-point order, null last, take the weights in turn and split
    ``share`` of all words.  A target ends at ``epochs`` times the source, and
    the excess goes to the others by weight.  Sources fill up in the order of
    capacity per weight, so running sums in that order give the final level.
    ``before`` is the sum of the targets of the sources before this one.  The
    table has one row per source, which is all that a single task orders.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    totals = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    totals = totals.withColumn("room", (F.col("source_size") * epochs).cast("double"))
    fill = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(1))
    full = F.coalesce(F.sum("room").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    totals = totals.withColumn("level", (F.sum("source_size").over(every) * share - full) / open_weight)
    # The level of the first source that does not fill up holds for the rest.
    totals = totals.withColumn("place", F.row_number().over(fill))
    final = F.min(F.when(F.col("room") > F.col("level") * F.col("weight"), F.struct("place", "level"))).over(every)["level"]
    totals = totals.withColumn("target", F.least(F.col("room"), F.coalesce(final * F.col("weight"), F.col("room"))))
    upto = by_name.rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        "source", "source_size", "target", F.coalesce(F.sum("target").over(upto), F.lit(0.0)).alias("before"), F.sum("target").over(every).alias("whole")
    )


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """(slot, source, rank): which source fills each slot, ranked per source.

    A source too small for any slot gets one after the last.
    """
    spark = targets.sparkSession
    point = F.pmod(F.pmod("id", F.lit(1 << 32)) * GOLDEN_STEP, F.lit(1 << 32)) / float(1 << 32)
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.floor(point * F.lit(1024))).alias("cell"), point.alias("point"))
    low, high = F.col("before") / F.col("whole"), (F.col("before") + F.col("target")) / F.col("whole")
    stretch = targets.where("target > 0").select("source", low.alias("low"), high.alias("high"))
    cells = F.explode(F.sequence(F.floor(F.col("low") * 1024), F.least(F.lit(1023), F.floor(F.col("high") * 1024)))).alias("cell")
    dealt = points.join(stretch.select("*", cells), "cell").where("point >= low and point < high").select("slot", "source")
    ranked = running_total(dealt, ["source"], F.floor(F.col("slot") / SLOT_RANGE), [F.col("slot")], F.lit(1), "rank")
    given = dealt.select(F.col("source").alias("given")).distinct()
    missing = stretch.join(given, F.col("source").eqNullSafe(F.col("given")), "left_anti")
    extra = missing.select((F.lit(slots) + F.row_number().over(Window.orderBy("low")) - 1).alias("slot"), "source", F.lit(0).cast("long").alias("rank"))
    return ranked.select("slot", "source", "rank").unionByName(extra)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(documents with size and target, pieces of the mix).

    The first has one row per document: row, id, size, source, source_size,
    target.  The second has the mix in training order: slot, at, row, id,
    epoch, from_word, n_words - the words of the document that the slot takes,
    from its place ``at`` on.  Every source
    gives its target, rounded down, and no document more than ``MAX_EPOCHS``
    times its size.  The shuffle depends on id, size and seed only, so reruns
    agree.  Null text has no words, a null source is a source of its own, and
    rows that repeat an id are documents of their own.
    """
    # Rows are numbered as they are stored, so that those with one id stay apart.
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), F.monotonically_increasing_id().alias("row"))
    sized = stored(sized, "mix-sizes")
    targets = stored(source_targets(sized), "mix-targets")
    n, words = targets.agg(F.count("*"), F.coalesce(F.first("whole"), F.lit(0.0))).first()
    slots = stored(schedule(targets, int(-(-words // block_words))), "mix-slots")
    dealt = slots.groupBy("source").agg(F.count("*").alias("n")).withColumnRenamed("source", "_source")
    per_source = targets.join(dealt, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        F.col("source").alias("_source"), "source_size", "target", F.ceil(F.floor("target") / F.greatest("n", F.lit(1))).alias("width")
    )
    known = sized.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    shuffled = F.xxhash64("id", "size", F.lit(seed))
    buckets = max(1, sized.count() // BUCKET_ROWS)
    placed = running_total(known, ["source"], F.pmod(shuffled, F.lit(buckets)), [shuffled, F.col("id"), F.col("row")], F.col("size"), "at")
    epoch = F.explode(F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1))).alias("epoch")
    laid = placed.where("size > 0").select("*", epoch).withColumn("begin", F.col("at") + F.col("epoch") * F.col("source_size"))
    laid = laid.withColumn("end", F.least(F.col("begin") + F.col("size"), F.floor("target"))).where("begin < end")
    rank = F.explode(F.sequence(F.floor(F.col("begin") / F.col("width")), F.floor((F.col("end") - 1) / F.col("width")))).alias("block")
    cut = laid.select("*", rank)
    first = F.greatest(F.col("begin"), F.col("block") * F.col("width"))
    last = F.least(F.col("end"), (F.col("block") + 1) * F.col("width"))
    pieces = cut.select(
        "row", "id", "source", "epoch", "block", (first - F.col("block") * F.col("width")).alias("at"), (first - F.col("begin")).alias("from_word"), (last - first).alias("n_words")
    )
    slots = slots.withColumnRenamed("source", "_source")
    pieces = pieces.join(slots, (F.col("block") == F.col("rank")) & F.col("source").eqNullSafe(F.col("_source")))
    return known.select("row", "id", "size", "source", "source_size", "target"), pieces.select("slot", "at", "row", "id", "epoch", "from_word", "n_words")


def words_taken(docs: DataFrame, **columns: str) -> DataFrame:
    """(id, size, source_size, target, taken, first_slot): how many words of
    each document the mix takes, repeats counted, and the slot of the schedule
    in which training first meets it (NULL if never)."""
    known, pieces = mix(docs, **columns)
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    rows = known.join(taken, "row", "left")
    return rows.select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def training_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(slot, ids, text): the mix as training reads it, one row per slot.

    A slot's text joins the words of its block's documents with single spaces;
    ``ids`` names them in order.  Blocks of one source have the same number of
    words, but for its last.  Ids have to be unique here.
    """
    _, pieces = mix(docs, id_col, text_col, source_col)
    texts = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(text_col, F.lit(f"({WORD})")).alias("words"))
    cut = F.array_join(F.slice("words", (F.col("from_word") + 1).cast("int"), F.col("n_words").cast("int")), " ")
    parts = pieces.join(texts, pieces["id"].eqNullSafe(texts["id"])).select("slot", F.struct("at", pieces["id"].alias("id"), cut.alias("text")).alias("part"))
    blocks = parts.groupBy("slot").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return blocks.select("slot", F.col("parts.id").alias("ids"), F.array_join("parts.text", " ").alias("text"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document stands once per epoch that takes words of it.  Where a source's
    target ends inside a document, the text ends there too.  Rows that share an id
    stand as often as each other.
    """
    _, pieces = mix(docs, id_col, text_col, source_col)
    copies = pieces.groupBy("id", "epoch").agg(F.sum("n_words").alias("_words")).withColumnRenamed("id", "_id")
    text = F.col(text_col)
    head = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0)), F.lit(1), F.col("_words").cast("int")), "")
    joined = docs.join(copies, F.col(id_col).eqNullSafe(F.col("_id")))
    cut = F.when(word_count(text) > F.col("_words"), head).otherwise(text)
    return joined.select(*[cut.alias(c) if c == text_col else F.col(c) for c in docs.columns])
