"""Mixing sources to target weights by fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.llm.totals import even_slice, running_total
from swellkit.session import cut_lineage

#: What separates words: the space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """One row per source with ``source_size`` and ``target``.

    ``sizes`` holds one row per source. Sources take the weights in turn, in code point
    order with null last. The targets add up to ``share`` of all sizes; none is above
    ``most`` times its source's size, and what a source cannot take goes to the others by
    weight. Sorted by the level at which each source is full, the full ones come first:
    the level of the rest is the budget left over the weight left. One row per source is
    ordered in a single task.
    """
    ordered = Window.orderBy(F.col(source).asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(ordered) - 1) % len(weights)
    cap = F.col("source_size") * most
    levels = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))).withColumns(
        {"_full": cap / F.col("_weight"), "_budget": F.sum("source_size").over(everything) * share}
    )
    fuller = Window.orderBy("_full", F.col(source).asc_nulls_last())
    before = fuller.rowsBetween(Window.unboundedPreceding, -1)
    rest = fuller.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("_budget") - F.coalesce(F.sum(cap).over(before), F.lit(0))
    levels = levels.withColumn("_level", left / F.sum("_weight").over(rest))
    level = F.max(F.when(F.col("_full") >= F.col("_level"), F.col("_level"))).over(everything)
    target = F.least(cap.cast("double"), F.coalesce(level * F.col("_weight"), cap.cast("double")))
    return levels.select(source, "source_size", target.alias("target"))


def mix_sources(
    rows: DataFrame,
    key: str,
    source: str,
    size: str,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times the mix takes each row.

    Every source is a queue of its rows in shuffled order, repeated up to ``most`` times.
    A row finishes at its queue's running size divided by the source's target, so at any
    time all queues have served the same part of their targets. All queues are then sorted
    by finish time and cut where the running size reaches the sum of targets.

    A hash of the key shuffles, so reruns agree. A null source is a source; rows of null
    or zero size finish with the row before them; equal rows of one key share a finish
    time and are taken together. An empty table stays empty. Columns of the input named
    like an added one are replaced.
    """
    rows = cut_lineage(rows.drop("source_size", "target", "copies"))
    columns, n = rows.columns, rows.count()
    sized = rows.withColumn("_size", F.coalesce(F.col(size), F.lit(0)).cast("long"))
    sources = sized.groupBy(source).agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sources, source, weights, share, most).withColumnRenamed(source, "_source")
    queued = sized.withColumn("_order", F.xxhash64(F.col(key), F.lit("queue")))
    queued = queued.withColumn("_slice", even_slice(F.col("_order"), n))
    queued = running_total(queued, [source], "_slice", ["_order", key], "_size", "_served")
    rounds = F.sequence(F.lit(0), F.lit(most - 1))
    finish = F.transform(rounds, lambda k: (F.col("_served") + k * F.col("source_size")) / F.col("target"))
    queued = cut_lineage(
        queued.join(targets, F.col(source).eqNullSafe(F.col("_source")))
        .select(*columns, "_size", "source_size", "target", F.when(F.col("target") > 0, finish).alias("_finish"))
    )
    line = queued.select(F.explode("_finish").alias("_finish"), "_size")
    line = line.withColumn("_slice", F.floor(F.col("_finish") * max(1, n // 20_000)))
    line = running_total(line, [], "_slice", ["_finish"], "_size", "_running")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    # The last finish time within the budget; the sum of targets is exact to a small part of a word.
    last = line.where(F.col("_running") <= F.lit(budget + 1e-3)).agg(F.max("_finish")).first()[0]
    copies = F.size(F.filter(F.coalesce("_finish", F.array()), lambda f: f <= F.lit(-1.0 if last is None else last)))
    return queued.select(*columns, "source_size", "target", copies.alias("copies"))
