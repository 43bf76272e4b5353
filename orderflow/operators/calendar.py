"""Business calendar: weekday fetch and send slots in Seoul time, closed on holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import seoul_wallclock

# The daily batch: orders are fetched in 13:00-13:29 and sent in 13:30-13:59 Seoul time.
SLOT_HOUR = 13
SEND_FROM_MINUTE = 30


def business_slots(df: DataFrame, holidays: DataFrame, ts_col: str = "fetched_at", key: str = "response_id") -> DataFrame:
    """Per row: its Seoul wall clock and slot ('fetch', 'send' or NULL)."""
    local = df.select(key, seoul_wallclock(ts_col).alias("seoul_time")).withColumn("_day", F.to_date("seoul_time"))
    days = holidays.select(F.col("holiday").alias("_day")).distinct().withColumn("_holiday", F.lit(True))
    joined = local.join(days, "_day", "left")
    weekday = F.dayofweek("seoul_time").between(2, 6)
    open_ = weekday & F.col("_holiday").isNull() & (F.hour("seoul_time") == SLOT_HOUR)
    minute = F.minute("seoul_time")
    slot = F.when(open_ & (minute < SEND_FROM_MINUTE), F.lit("fetch")).when(open_, F.lit("send"))
    return joined.select(key, "seoul_time", slot.alias("slot"))
