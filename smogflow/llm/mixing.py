"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots, each filled with one block of words from one source.
Slot ``i`` takes the fractional part of ``i`` times the golden ratio, a point
sequence that covers [0, 1) evenly, and the source whose share of [0, 1) holds
that point.  So any stretch of the mix has nearly the target weights.

The documents of a source lie shuffled on a line of words, cut into equal blocks,
and the source's n-th slot takes its n-th block.  A source whose target is above
its size starts its line anew.  Everything is DataFrame work; running totals go
through chunks, so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogflow.llm.storage import settle, table

WEIGHTS = (5, 2, 1)  # dealt to the sources in order, again and again
MOST_REPEATS = 3
BLOCK_WORDS = 1024
_GOLDEN = 0.6180339887498949
_CHUNKS = 1024
_CELLS = 1024


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source of ``sizes`` (``source, size``).

    Sources are ordered by code point, null last.  Together they take as many words
    as there are, by weight, but none over ``most_repeats`` times its own size; what
    is cut off there goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = sources.withColumn("source_no", number - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod("source_no", F.lit(len(weights))) + 1)
    sources = sources.withColumn("weight", weight).withColumn("most", most_repeats * F.col("source_size"))
    # In the order in which rising water would reach each source's limit, `level` is the
    # height if all sources before were full; the true height is the largest one that
    # stays within its own source's limit.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    height = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(height, F.lit(0.0)) * F.col("weight"))
    return sources.withColumn("target", target).select("source", "source_no", "source_size", "target")


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``slot, source_no, turn``: which source fills each slot, and for the how-manieth time.

    A source with a target but too small a share to meet a point gets one slot of its own.
    """
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    used = sources.where("target > 0").withColumn("high", F.sum("target").over(before) / F.sum("target").over(everything))
    used = used.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("source_no")), F.lit(0.0)))
    # Cells of [0, 1) turn the search for a point's source into a join on equal keys.
    cells = F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))
    cells = used.select("source_no", "low", "high", F.explode(cells).alias("cell"))
    points = sources.sparkSession.range(slots).select(
        F.col("id").alias("slot"), F.pmod((F.col("id") + 0.5) * _GOLDEN, F.lit(1.0)).alias("point"))
    met = points.withColumn("cell", F.floor(F.col("point") * _CELLS)).join(cells, "cell")
    met = met.where("low <= point AND point < high").select("slot", "source_no")
    missed = used.join(met.select("source_no").distinct(), "source_no", "left_anti")
    own = F.floor((F.col("low") + F.col("high")) / 2 * slots).alias("slot")
    slots_of = met.unionByName(missed.select(own, "source_no"))
    chunk = F.floor(F.col("slot") * _CHUNKS / slots)
    return running_total(slots_of.withColumn("one", F.lit(1)), chunk, "slot", "one", "turn").drop("one")


def running_total(rows: DataFrame, chunk: Column, order: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same source, in order of ``chunk, order``."""
    rows = rows.withColumn("_chunk", chunk)
    earlier = Window.partitionBy("source_no").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("source_no", "_chunk").agg(F.sum(value).alias("_sum"))
    chunks = chunks.select("source_no", "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("source_no", "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(inside), F.lit(0))
    return rows.withColumn("_within", within).join(chunks, ["source_no", "_chunk"]).withColumn(
        name, F.col("_base") + F.col("_within")).drop("_chunk", "_base", "_within")


def mix(sizes: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in order of ``slot``: which words of which document stand there.

    ``sizes`` has ``doc_id, source, size`` with unique doc_ids, ``sources`` comes from
    ``source_targets``.  Returns ``slot, source, doc_id, repeat, start, length``, with
    ``start`` counting the document's words before the piece and ``repeat`` the times that
    the source was used up before.  Documents without words are in no slot.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    turns = settle(schedule(sources, -(-total // block_words)), "mix-schedule")
    blocks = turns.groupBy("source_no").agg(F.count("*").alias("blocks"))
    lines = sources.join(blocks, "source_no").withColumn("words", F.round("target").cast("long"))
    lines = lines.withColumn("block", F.greatest(F.lit(1), F.ceil(F.col("words") / F.col("blocks"))))
    docs = sizes.where("size > 0").select("doc_id", F.col("source").alias("_source"), "size")
    docs = docs.join(lines, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    docs = docs.withColumn("_shuffled", F.xxhash64("doc_id", F.lit("mix")))
    docs = running_total(docs, F.pmod("_shuffled", F.lit(_CHUNKS)), "_shuffled", "size", "_before")
    repeats = F.sequence(F.lit(0), F.floor((F.col("words") - 1 - F.col("_before")) / F.col("source_size")))
    docs = docs.where("_before < words").withColumn("repeat", F.explode(repeats))
    docs = docs.withColumn("_from", F.col("repeat") * F.col("source_size") + F.col("_before"))
    docs = docs.withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("words")))
    turn = F.explode(F.sequence(F.expr("_from div block"), F.expr("(_to - 1) div block"))).alias("turn")
    pieces = docs.select("source_no", "source", "doc_id", "repeat", "block", "_from", "_to", turn)
    low = F.greatest("_from", F.col("turn") * F.col("block"))
    high = F.least("_to", (F.col("turn") + 1) * F.col("block"))
    return pieces.join(turns, ["source_no", "turn"]).select(
        "slot", "source", "doc_id", "repeat", (low - F.col("_from")).alias("start"), (high - low).alias("length"))


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count("text").alias("size"))


def words_taken(docs: DataFrame) -> DataFrame:
    """How many words the mix takes from each document of ``docs`` (``doc_id, source, text``).

    Returns ``doc_id, source, size, source_size, target, taken``; a document that the mix
    leaves out, or one without words, has 0.  No documents give no rows.
    """
    sizes = settle(document_sizes(docs), "mix-sizes")
    sources = settle(source_targets(sizes), "mix-sources")
    taken = mix(sizes, sources).groupBy("doc_id").agg(F.sum("length").alias("taken"))
    own = sources.withColumnRenamed("source", "_source")
    rows = sizes.join(taken, "doc_id", "left").join(own, F.col("source").eqNullSafe(F.col("_source")))
    return rows.select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The corpus mixed to the source weights: words taken from each document."""
    return words_taken(table(spark, base, "documents"))
