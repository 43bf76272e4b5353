"""Pickup requests after they reached the ledger: where each one stands, and which boxes still need a carrier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import clean_date
from orderflow.functions.text import utrim
from orderflow.operators.intake import latest_rows


def trimmed_cell(number: int) -> Column:
    """The ledger cell in column ``number`` (from 1) without surrounding white space; ``''`` if missing."""
    return F.coalesce(utrim(F.get("cells", number - 1)), F.lit(""))


def pickup_lifecycle(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per requested phone, received date and desired date: its boxes in the ledger, their tracking numbers and arrivals."""
    identity = ["phone", "received_date", "desired_date"]
    asked = requests.select(
        *[F.coalesce(utrim(F.col(name)), F.lit("")).alias(name) for name in identity], "received_at", "box_count"
    ).groupBy(*identity).agg(F.min("received_at").alias("first_posted_at"), F.sum(F.greatest("box_count", F.lit(0))).alias("requested_boxes"))
    boxes = latest_rows(ledger).select(
        trimmed_cell(3).alias("phone"), trimmed_cell(8).alias("received_date"), trimmed_cell(9).alias("desired_date"),
        (trimmed_cell(12) != "").alias("arrived"), F.nullif(trimmed_cell(13), F.lit("")).alias("tracking_no"),
    ).groupBy(*identity).agg(
        F.count(F.lit(1)).alias("ledger_boxes"), F.sort_array(F.collect_set("tracking_no")).alias("tracking_numbers"),
        F.count_if("arrived").alias("arrived_boxes"),
    )
    counted = asked.join(boxes, identity, "left").select(
        *identity, "first_posted_at", "requested_boxes", F.coalesce("ledger_boxes", F.lit(0)).cast("bigint").alias("ledger_boxes"),
        F.coalesce("tracking_numbers", F.array().cast("array<string>")).alias("tracking_numbers"),
        F.coalesce("arrived_boxes", F.lit(0)).cast("bigint").alias("arrived_boxes"),
    )
    stage = (
        F.when(F.col("ledger_boxes") == 0, "not_in_ledger").when(F.col("arrived_boxes") == F.col("ledger_boxes"), "arrived")
        .when((F.size("tracking_numbers") > 0) | (F.col("arrived_boxes") > 0), "under_way").otherwise("waiting")
    )
    return counted.withColumn("stage", stage)


def open_pickups(ledger: DataFrame) -> DataFrame:
    """Box rows without arrival mark and tracking number, put together per customer stop and desired date."""
    cells = {"name": 2, "phone": 3, "postal_code": 4, "address": 5, "desired": 9, "arrived": 12, "tracking_no": 13}
    rows = latest_rows(ledger).select("sheet_id", "row_num", *[trimmed_cell(at).alias(name) for name, at in cells.items()])
    waiting = rows.where("name <> '' and phone <> '' and arrived = '' and tracking_no = ''")
    stop = ["phone", "postal_code", "address", "desired_date"]
    place = F.struct("sheet_id", "row_num")
    return waiting.withColumn("desired_date", F.coalesce(clean_date("desired"), F.lit(""))).groupBy(*stop).agg(
        F.min_by("name", place).alias("name"), F.count(F.lit(1)).alias("boxes"), F.sort_array(F.collect_list(place)).alias("ledger_rows")
    )
