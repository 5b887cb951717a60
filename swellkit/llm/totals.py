"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows that one task sorts at a time.
ROWS_PER_SLICE = 100_000


def even_slice(order: Column, rows: int, per_slice: int = ROWS_PER_SLICE) -> Column:
    """The slice (from 0) of a 64-bit hash. Slices follow the order of the hash and hold
    about ``per_slice`` of ``rows`` rows each."""
    slices = max(1, -(-rows // per_slice))
    return F.floor((order.cast("double") / F.lit(2.0**64) + F.lit(0.5)) * F.lit(slices)).cast("long")


def first_by_hash(rows: DataFrame, order: Column, size: int) -> DataFrame:
    """The ``size`` rows that come first by a 64-bit hash, ties as they come; fewer if rows that
    share a hash crowd the rest out. About four times as many rows are sorted, however many
    there are: the others have hashes too large to be among the first."""
    n = rows.count()
    if n > 4 * size:
        rows = rows.where(order < F.lit(int(2**66 * size / n) - 2**63))
    return rows.orderBy(order).limit(size)


def running_total(df: DataFrame, groups: list[str], slice_col: str, order: list[str], value: str, name: str, ties: bool = True) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group up to and
    including this one, in the order of ``slice_col`` and then ``order``.

    A window over a whole group would sort the group in one task. Here each slice of a
    group is summed on its own and starts at the total of the slices before it, so a
    group of any size spreads over many tasks; only one row for each group and slice is
    gathered per group. Rows that tie on ``order`` get the same total, or with
    ``ties=False`` each its own. Rows whose group is null form a group.
    """
    keys = [*groups, slice_col]
    before = Window.partitionBy(*groups).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    starts = sums.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
    )
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    window = Window.partitionBy(*keys).orderBy(*order)
    if not ties:
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = F.sum(value).over(window)
    return df.join(starts, same).withColumn(name, F.col("_start") + within).drop("_start", *[f"_key{i}" for i in range(len(keys))])
