"""Generic building blocks: first row per key, consecutive numbering, latest row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], last: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``last``, greatest) ordering.

    Written as an aggregate (``min_by``/``max_by``), not a ranking window, so the
    exchange carries one partial winner per key and map task: a key holding a
    third of all rows is reduced before the shuffle instead of being sorted in
    one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    pick = F.max_by if last else F.min_by
    return (
        df.groupBy(*keys)
        .agg(pick(F.struct(*others), ordering).alias("_winner"))
        .select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in others])
    )


def fence(df: DataFrame) -> DataFrame:
    """Materialize every column once before later filters.

    Catalyst pushes a filter through a projection by substituting the projected
    expressions into the condition, which duplicates expensive per-row work
    (JSON field maps, item arrays).  Passing the row through a one-row generator
    keeps later filters above it, so each expression is evaluated once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def consecutive_numbers(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    start: Column | int = 1,
    out: str = "row_num",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order`` (per ``partition_by``), in parallel.

    ``bucket`` must be non-decreasing in ``order`` (for example the landing
    sequence divided by a block size).  Rows are numbered inside each bucket by
    a window partitioned on the bucket, and each bucket is shifted by the number
    of rows in earlier buckets, taken from a per-bucket count table whose size
    is the number of buckets, not the number of rows.  A hot partition (one
    file holding a third of all rows) is thereby numbered by many tasks.
    """
    parts = list(partition_by)
    start_col = start if isinstance(start, Column) else F.lit(start)
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = counts.select(*parts, "_bucket", (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(*parts, "_bucket").orderBy(*order))
    return (
        tagged.join(offsets, [*parts, "_bucket"])
        .withColumn(out, (start_col + F.col("_offset") + within - 1).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def earlier_total(
    df: DataFrame, by: Sequence[str], at: str, span: int, value: str, out: str,
    total: Callable[..., Column] = F.max, both: Callable[..., Column] = F.greatest,
) -> DataFrame:
    """Add ``out``: the ``total`` of ``value`` over the rows of the same ``by`` with a smaller ``at``.

    ``at`` is a whole number.  Rows are totalled in stretches of ``span`` by separate tasks, and ``both``
    joins a row's total within its stretch with that of the stretches before it; either may be NULL.
    """
    tagged = df.withColumn("_stretch", F.floor(F.col(at) / span))
    before = Window.partitionBy(*by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = tagged.groupBy(*by, "_stretch").agg(total(value).alias("_total"))
    stretches = stretches.select(*by, "_stretch", total("_total").over(before).alias("_before"))
    within = total(value).over(Window.partitionBy(*by, "_stretch").orderBy(at).rangeBetween(Window.unboundedPreceding, -1))
    joined = tagged.withColumn("_within", within).join(stretches, [*by, "_stretch"])
    return joined.withColumn(out, both(F.col("_within"), F.col("_before"))).drop("_stretch", "_within", "_before")
