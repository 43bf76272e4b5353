"""Which order times the fetches from the shop covered, and which they missed.

A fetch asks for the orders of a time window page by page.  It is complete when every
page up to one that isn't full was read.  Times are whole seconds of Seoul wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.dates import parse_canonical, wallclock_of_seconds, wallclock_seconds
from orderflow.operators.common import earlier_total, fence
from orderflow.sources.shop import FLAT_ENVELOPE, order_list

WINDOW = ["endpoint", "run_id", "start", "end"]
DAY = 86400


def _whole(params: Column, key: str) -> Column:
    """A parameter that is a whole number from 0, as number or text; else NULL."""
    text = F.try_variant_get(params, f"$.{key}", "string")
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def fetch_windows(responses: DataFrame, status: str) -> DataFrame:
    """One row per fetched window with ``start`` (its first second), ``end`` (the second after it) and ``complete``.

    Requests for another order status or without a usable window, page and page size are left out.
    """
    asked = fence(responses.where(F.col("endpoint").isin("orders", "flat_orders")).select(
        "endpoint", "run_id", F.try_parse_json("request_params").alias("params"),
        F.when(F.col("http_status") == 200, F.try_parse_json("body")).alias("answer"),
    ))
    params = F.col("params")
    start, end = (wallclock_seconds(parse_canonical(F.try_variant_get(params, f"$.{key}", "string"))) for key in ("from", "to"))
    answer = F.col("answer")
    listed = F.when(F.col("endpoint") == "orders", order_list(answer, parsed=True)).otherwise(order_list(answer, parsed=True, **FLAT_ENVELOPE))
    pages = fence(asked.where(F.try_variant_get(params, "$.status", "string") == status).select(
        "endpoint", "run_id", start.alias("start"), (end + 1).alias("end"), _whole(params, "page").alias("page"),
        _whole(params, "size").alias("size"), answer.isNotNull().alias("read"), F.coalesce(F.size(listed), F.lit(0)).alias("entries"),
    )).where("start < end AND page IS NOT NULL AND size IS NOT NULL")
    pages = pages.groupBy(*WINDOW, "page").agg(
        F.max("read").alias("read"), F.max(F.col("read") & (F.greatest("entries", F.lit(0)) < F.col("size"))).alias("last")
    )
    so_far = Window.partitionBy(*WINDOW).orderBy("page").rowsBetween(Window.unboundedPreceding, 0)
    # Pages 0 to p are all read when p + 1 pages up to p are.
    ends = F.col("last") & (F.count_if("read").over(so_far) == F.col("page") + 1)
    return pages.withColumn("ends", ends).groupBy(*WINDOW).agg(F.max("ends").alias("complete"))


def _uncovered(windows: DataFrame) -> DataFrame:
    """Per endpoint, the longest stretches (``start``, ``end``) that no complete window covers."""
    whole = windows.groupBy("endpoint").agg(F.min("start").alias("first"), F.max("end").alias("after"))
    # An empty window at either end makes gaps there look like those between two windows.
    edges = whole.select("endpoint", F.explode(F.array("first", "after")).alias("start")).withColumn("end", F.col("start"))
    covered = windows.where("complete").select("endpoint", "start", "end").unionByName(edges)
    covered = covered.groupBy("endpoint", "start").agg(F.max("end").alias("end"))
    reached = earlier_total(covered, ["endpoint"], "start", DAY, "end", "reached")
    return reached.where("start > reached").select("endpoint", F.col("reached").alias("start"), F.col("start").alias("end"))


def fetch_gaps(windows: DataFrame) -> DataFrame:
    """The gaps that complete windows leave, each with the number of incomplete windows that share a second with it.

    That number is the windows begun before the gap's end less those ended before its start, both
    taken from running counts, so that no gap is paired with its windows.
    """
    gaps = _uncovered(windows)

    def points(df: DataFrame, at_from: str, at_to: str, step: int, gap: Column) -> DataFrame:
        sides = F.array(F.struct(F.lit(1).alias("sign"), F.col(at_from).alias("at")), F.struct(F.lit(-1).alias("sign"), F.col(at_to).alias("at")))
        return df.select("endpoint", gap.alias("gap"), F.lit(step).alias("step"), F.inline(sides))

    nothing = F.lit(None).cast("struct<start:bigint,end:bigint>")
    failed = windows.where("NOT complete").withColumn("last", F.col("end") - 1)
    both = points(failed, "start", "last", 1, nothing).unionByName(points(gaps, "end", "start", 0, F.struct("start", "end")))
    counted = earlier_total(
        both, ["endpoint", "sign"], "at", DAY, "step", "windows", F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )
    counted = counted.where(F.col("gap").isNotNull()).groupBy("endpoint", "gap").agg(F.sum(F.col("sign") * F.col("windows")).alias("failed_windows"))
    return counted.select(
        "endpoint", wallclock_of_seconds(F.col("gap.start")).alias("gap_from"), wallclock_of_seconds(F.col("gap.end") - 1).alias("gap_to"),
        (F.col("gap.end") - F.col("gap.start")).alias("seconds"), "failed_windows",
    )
