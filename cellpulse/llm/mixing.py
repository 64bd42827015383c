"""Mixing text sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a seeded shuffled order, repeated
for a few passes. A document's virtual finish time is the number of words its
source has delivered up to and including it, divided by the source's target.
All queues are served in the order of these times until the total budget is
spent, so every source reaches its target at the same virtual time, 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
PASSES = 3           # how often a document may be taken
ROWS_PER_SLICE = 20_000


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = PASSES) -> DataFrame:
    """Per source: source_size and target, which together make up the size of all sources.

    ``sizes`` has source and size. Sources in code point order, null last, take
    ``weights`` in turn. A target stops at ``passes`` times its source's size;
    the excess goes to the other sources by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = passes * F.col("source_size").cast("double")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights)))
        .withColumn("fills_at", full / F.col("weight"))
        # The level of words per weight if exactly the sources before this one are full.
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
                    / F.sum("weight").over(rest))
        # The first source that isn't full has the true one; sources that fill at the same level have an order, too.
        .withColumn("place", F.row_number().over(filling))
        .withColumn("level", F.min(F.when(F.col("fills_at") >= F.col("level"), F.struct("place", "level")))
                    .over(everything)["level"])
        .select("source", "source_size",
                F.least(full, F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def _shuffled(doc_id: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"))


def _copies(size: Column, shuffled: Column, cut: Column) -> Column:
    """How often a document is taken, given its place in the queue and where its source's queue is cut."""
    return F.coalesce(F.when(size > 0, cut["lap"] + (shuffled <= cut["shuffled"]).cast("long")), F.lit(0)).cast("long")


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, passes: int = PASSES, seed: int = 42,
             doc_id: str = "doc_id", source: str = "source", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The size and shuffled place of every document, and for each source its target and where its queue is cut."""
    sizes = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
            _shuffled(doc_id, seed).alias("shuffled")), "mix-sizes")
    slices = sizes.count() // ROWS_PER_SLICE + 1
    part = F.floor((F.col("shuffled") / 2.0**64 + 0.5) * slices)
    targets = materialize(source_targets(sizes, weights, passes), "mix-targets")

    # Words delivered before each slice of a source's shuffled order, so that no task has to order a whole source.
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.groupBy("source", part.alias("part")).agg(F.sum("size").alias("in_part"))
        .select(F.col("source").alias("of"), F.col("part").alias("at"),
                F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("source", "part").orderBy("shuffled")
    delivered = (
        sizes.filter("size > 0").groupBy("source", part.alias("part"), "shuffled").agg(F.sum("size").alias("size"))
        .withColumn("within", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
        .join(targets.select(F.col("source").alias("target_of"), "source_size", "target").filter("target > 0"),
              F.col("source").eqNullSafe(F.col("target_of")))
        .select("source", "shuffled", "size", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("lap"),
                "source_size", "target", (F.col("start") + F.col("within")).alias("delivered"))
        .withColumn("finish", (F.col("lap") * F.col("source_size") + F.col("delivered")) / F.col("target"))
    )
    queue = materialize(delivered.select("source", "shuffled", "size", "lap", "finish",
                                         F.floor(F.col("finish") * slices).alias("slice")), "mix-queue")

    # Range order by slices of virtual time; only the slice in which the budget ends is ordered row by row.
    budget = sizes.agg(F.sum("size")).first()[0] or 0
    end = (
        queue.groupBy("slice").agg(F.sum("size").alias("in_slice"))
        .withColumn("served", F.sum("in_slice").over(Window.orderBy("slice")))
        .filter(F.col("served") >= budget)
        .orderBy("slice").select("slice", (budget - F.col("served") + F.col("in_slice")).alias("left")).first()
    )
    if end is None:
        taken = queue
    else:
        ordered = Window.orderBy("finish", F.col("source").asc_nulls_last(), "shuffled")
        ending = (queue.filter(F.col("slice") == end["slice"]).withColumn("so_far", F.sum("size").over(ordered))
                  .filter(F.col("so_far") <= end["left"]).drop("so_far"))
        taken = queue.filter(F.col("slice") < end["slice"]).unionByName(ending)
    # What a source delivered is a beginning of its queue, so its last entry tells which documents were taken.
    cuts = taken.groupBy("source").agg(F.max(F.struct("lap", "shuffled")).alias("cut"))
    plan = materialize(targets.join(cuts.withColumnRenamed("source", "cut_of"),
                                    F.col("source").eqNullSafe(F.col("cut_of")), "left")
                       .select(F.col("source").alias("of"), "source_size", "target", "cut"), "mix-plan")
    return sizes, plan


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    ``size`` counts words, ``taken`` is ``copies * size``; ``copies`` runs from
    0 to the number of passes. The mix is as large as all documents together.
    Every row of ``docs`` gives one row. Null is a source of its own; null and
    empty texts have size 0 and are never taken. Rows with one id and source
    keep their own sizes and are taken together. Reruns agree. ``options`` are
    those of :func:`plan_mix`.
    """
    sizes, plan = plan_mix(docs, **options)
    return (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", _copies(F.col("size"), F.col("shuffled"), F.col("cut")).alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixed_documents(docs: DataFrame, seed: int = 42, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                    **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    _, plan = plan_mix(docs, seed=seed, doc_id=doc_id, source=source, text=text, **options)
    plan = plan.select(F.struct("of", "cut").alias("_plan"))
    copies = _copies(word_count(F.col(text)), _shuffled(doc_id, seed), F.col("_plan.cut"))
    return (docs.join(plan, F.col(source).eqNullSafe(F.col("_plan.of")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
            .select(docs.columns))
