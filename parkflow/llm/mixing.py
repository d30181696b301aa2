"""Mixing the sources of a corpus to target weights along a low-discrepancy schedule.

The words of each source, its documents in a random but fixed order, form one line that is cut into
blocks of equal length. The schedule has one slot per block to take. Slot s stands at the van der
Corput point of s (its bits in reverse), and belongs to the source whose stretch of the cumulative
weights holds that point. So every source turns up evenly from beginning to end, and over the whole
schedule exactly as often as its target asks. The r-th slot of a source takes its r-th block, starting
over at the end of the line. The last slot of a source takes only the words still missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parkflow.llm.common import WORD_PATTERN, keep, read_table
from parkflow.operators.ranking import global_positions

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 4096
_POINTS_PER_ROW = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds `target` to `sizes` (source, source_size): the words that the mix should take from each source.

    Sources in code point order, null last, get `weights` in turn, over and over. They share the sum of
    all sizes in proportion to these weights, but none gets more than `max_repeats` times its size; what
    it leaves goes to the others, again by weight. Also adds `number`, the place of the source from 0.
    Returns one row per source; a source without words gets the target 0.
    """
    in_order, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", "number")
    w = F.element_at(F.lit([float(x) for x in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(max_repeats)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shared = (sizes.withColumn("number", F.row_number().over(in_order) - 1)
              .withColumn("w", w).withColumn("room", most / F.col("w"))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("full_before", F.sum(most).over(by_room) - most)
              .withColumn("w_left", F.sum("w").over(Window.orderBy(F.col("room").desc(), F.col("number").desc())))
              # Words per unit of weight if all sources with less room are full. This rises while they are, and falls after.
              .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("w_left"))
              .withColumn("level", F.max("level").over(everything)))
    target = F.least(most.cast("double"), F.col("level") * F.col("w"))
    return shared.select("source", "source_size", "number", target.alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: slot, source number, block and how many words of the block the slot takes."""
    size, left = F.col("source_size"), F.col("words") % F.col("source_size")
    blocks = F.ceil(size / block_words)
    plan = (targets.withColumn("words", F.round("target").cast("long")).filter("words > 0")
            .withColumn("blocks", blocks)
            .withColumn("slots", F.floor(F.col("words") / size) * F.col("blocks") + F.ceil(left / block_words))
            .withColumn("first", F.sum("slots").over(Window.orderBy("number")) - F.col("slots")))
    plan = keep(plan.select("number", "source_size", "words", "blocks", "slots", "first"), "mix_plan")
    total = plan.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, (total - 1).bit_length()) if total else 1
    rows = plan.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(_POINTS_PER_ROW).cast("long"))).alias("from"))
    points = rows.repartition("number", "from").select("number", "source_size", "words", "blocks", "first", F.explode(F.sequence(
        F.col("from"), F.least(F.col("slots"), F.col("from") + _POINTS_PER_ROW) - 1)).alias("point"))
    reversed_bits = F.conv(F.reverse(F.lpad(F.bin(F.col("first") + F.col("point")), bits, "0")), 2, 10).cast("long")
    ranked = global_positions(points.withColumn("slot", reversed_bits).drop("point"), [F.col("number"), F.col("slot")])
    rank = F.col("position") - 1 - F.col("first")
    taken_before = F.floor(rank / F.col("blocks")) * size + F.col("block") * block_words
    return (ranked.withColumn("block", rank % F.col("blocks"))
            .select("slot", "number", "block",
                    F.least(F.lit(block_words).cast("long"), size - F.col("block") * block_words, F.col("words") - taken_before).alias("take")))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The mix of `docs` (doc_id, source, size in words, any other columns), and the documents with their targets.

    The first result has one row per slot and stretch of a document that it takes: slot (the place in the
    mix), position (of the document), start and words. The second has all columns of `docs` with position
    (unique), source_size and target. The order within a source depends on `seed` and doc_id alone, so
    reruns agree; repeated rows are taken one by one. Rows without words take no slot. An empty table
    gives two empty results.
    """
    sizes = keep(docs.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    targets = keep(source_targets(sizes, weights, max_repeats), "source_targets")
    lines = docs.join(targets, docs.source.eqNullSafe(targets.source)).drop(targets.source)
    lines = global_positions(lines, [F.col("number"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")])
    # Words before each document: within stretches of neighbours, then over the stretches.
    lines = lines.withColumn("stretch", F.floor(F.col("position") / 10_000))
    stretches = lines.groupBy("number", "stretch").agg(F.sum("size").alias("all"))
    stretches = keep(stretches.select("number", "stretch", (F.sum("all").over(Window.partitionBy("number").orderBy("stretch")) - F.col("all")).alias("before")), "mix_stretches")
    first_block, last_block = F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)
    placed = (lines.select("position", "size", "number", "stretch").join(stretches, ["number", "stretch"])
              .withColumn("at", F.col("before") - F.col("size") + F.sum("size").over(Window.partitionBy("number", "stretch").orderBy("position")))
              .filter("size > 0").select("position", "size", "number", "at", F.explode(F.sequence(first_block, last_block)).alias("block")))
    taken = placed.join(schedule(targets, block_words), ["number", "block"])
    begin = F.greatest(F.col("at"), F.col("block") * block_words)
    end = F.least(F.col("at") + F.col("size"), F.col("block") * block_words + F.col("take"))
    taken = taken.select("slot", "position", (begin - F.col("at")).alias("start"), (end - begin).alias("words")).filter("words > 0")
    return taken, lines.drop("number", "stretch")


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """`docs` as `mix` takes them, with source_size, target and `taken`, the words the mix takes, repeats counted."""
    taken, lines = mix(docs, **options)
    totals = taken.groupBy("position").agg(F.sum("words").alias("taken"))
    return lines.join(totals, "position", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long"))).drop("position")


def word_count(text: str = "text") -> F.Column:
    """Number of words between ASCII white space; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus in whole documents: `docs` with each row as often as the mix takes it, all columns kept.

    A document that the mix takes in part (one per source, where its last round ends) is rounded to
    whole copies. Rows without words have no share in the mix and stay as they are.
    """
    rows = keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"), word_count().alias("size")), "mix_documents")
    copies = (taken_words(rows.select("row", "doc.doc_id", "doc.source", "size"), **options)
              .select("row", F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
              .filter("copies > 0"))
    return (rows.select("row", "doc").join(copies, "row")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def run_mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the whole documents table takes, with its source's target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return taken_words(docs).select("doc_id", "size", "source_size", "target", "taken")
