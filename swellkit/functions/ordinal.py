"""Row numbering within groups that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from swellkit.session import cut_lineage


def ordinal_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str) -> DataFrame:
    """Number rows 1, 2, ... within each group in the given order.

    ``row_number`` over ``partitionBy(group)`` sorts each group in a single task, so a
    group holding a third of the rows stalls the job. Here the rows are range
    partitioned on (group, order), which splits a big group over several tasks,
    and each task records the position of its rows. A small table of per-task group
    sizes (at most tasks + groups rows) turns those positions into group-wide
    numbers. The order keys must make rows unique within a group for the result to
    be deterministic.
    """
    sort_keys = [F.col(c).asc() for c in group_cols] + list(order)
    # The number of ranges is left to adaptive execution, which may merge adjacent
    # ranges of a small input; merged ranges stay in order, so numbering holds.
    ranged = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    pid = F.spark_partition_id()
    # Task ids and positions are fixed once: the rows are checkpointed, so the size
    # table and the join below read the same numbering even if a task is re-run.
    located = cut_lineage(ranged.withColumns({"_pid": pid, "_pos": F.monotonically_increasing_id()}))
    sizes = located.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", *group_cols, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = located.join(offsets, ["_pid", *group_cols], "inner")
    value = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(name, value.cast("long")).drop("_pid", "_pos", "_first", "_offset")
