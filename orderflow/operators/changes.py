"""Ledger monitor: newly filled tracking (M) and arrival (L) cells -> staff and customer notices.

A change is a watched cell value never seen before in its sheet; the first
snapshot of each sheet is a silent baseline.  "Ever seen" semantics: a value
that returns after an edit (A, B, A) fires once, clearing a cell fires nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import clean_date
from orderflow.functions.text import is_blank, nonblank, utrim
from orderflow.operators.common import first_per_key

CHANGE_KEY = ["sheet_id", "kind", "row_num", "value"]
# Carrier named in tracking-number notices to customers.
DELIVERY_COMPANY = "우체국"
# Notice texts per change kind; {name}, {phone}, {address}, {value} and {row} are filled per row.
STAFF_TEXT_M = "[송장 등록] {name} / {phone} / {address} - 송장번호 {value}"
STAFF_TEXT_L = "[도착 확인] {name} / {phone} / {address} - 도착 표시 {value}"
STAFF_TEXT_SHORT = "[확인 필요] {row}행의 A~I 열이 비어 있어 송장번호 {value}의 신청 정보를 찾지 못했습니다"


def kind_rank(kind: F.Column) -> F.Column:
    """M changes come before L changes."""
    return F.when(kind == "M", 0).otherwise(1)


def watched_cells(named: DataFrame) -> DataFrame:
    """Non-blank watched cells per row and snapshot: kind M (tracking) and L (arrival), trimmed."""
    cells = named.select(
        "sheet_id", "snapshot_id", "row_num",
        F.explode(
            F.array(
                F.struct(F.lit("M").alias("kind"), utrim("tracking_no").alias("value")),
                F.struct(F.lit("L").alias("kind"), utrim("arrival_mark").alias("value")),
            )
        ).alias("w"),
    ).select("sheet_id", "snapshot_id", "row_num", "w.kind", "w.value")
    return cells.where(F.col("value") != "")


def changed_cells(watched: DataFrame, ledger: DataFrame) -> DataFrame:
    """First snapshot of each (sheet, kind, row, value), kept when it is after the sheet's baseline."""
    firsts = watched.groupBy(*CHANGE_KEY).agg(F.min("snapshot_id").alias("snapshot_id"))
    baseline = ledger.groupBy("sheet_id").agg(F.min("snapshot_id").alias("baseline"))
    return (
        firsts.join(baseline, "sheet_id")
        .where(F.col("snapshot_id") > F.col("baseline"))
        .select(*CHANGE_KEY, "snapshot_id")
    )


def reported_changes(changes: DataFrame, named: DataFrame) -> DataFrame:
    """``changes`` moved to the first snapshot that holds the value while any of the row's cells A..I is filled.

    A change whose row stays blank is pending and left out.
    """
    seen = watched_cells(named.where(F.col("width") > 0)).groupBy(*CHANGE_KEY).agg(F.min("snapshot_id").alias("snapshot_id"))
    return changes.select(*CHANGE_KEY).join(seen, CHANGE_KEY)


def enrich_changes(changes: DataFrame, named: DataFrame) -> DataFrame:
    """Attach the row's A..I columns as of the change's snapshot; changes on all-blank rows stay pending."""
    rows = named.select(
        "sheet_id", "snapshot_id", "row_num", "name", "phone", "postal_code", "address", "box_count",
        "received_date", "desired_date", "width",
    )
    return changes.join(rows, ["sheet_id", "snapshot_id", "row_num"]).where(F.col("width") > 0).select(
        *CHANGE_KEY, "snapshot_id", "name", "phone", "postal_code", "address", "box_count", "received_date",
        "desired_date", "width",
    )


def _fill(template: str) -> F.Column:
    """format_string over a template with named slots."""
    order = []
    fmt = template
    for slot in ("name", "phone", "address", "value", "row"):
        if "{" + slot + "}" in fmt:
            order.append(slot)
    # Replace slots in the order they appear in the text.
    order.sort(key=lambda s: template.index("{" + s + "}"))
    for slot in order:
        fmt = fmt.replace("{" + slot + "}", "%s")
    cols = [F.col("row_num").cast("string") if s == "row" else F.coalesce(F.col(s), F.lit("")) for s in order]
    return F.format_string(fmt, *cols)


def staff_notices(enriched: DataFrame) -> DataFrame:
    """One staff chat notice per change; an M change on a row without a full A..I range gets the check text."""
    short = (F.col("kind") == "M") & (F.col("width") < 9)
    message = (
        F.when(short, _fill(STAFF_TEXT_SHORT))
        .when(F.col("kind") == "M", _fill(STAFF_TEXT_M))
        .otherwise(_fill(STAFF_TEXT_L))
    )
    return enriched.select(*CHANGE_KEY, "snapshot_id", short.alias("short_row"), message.alias("message"))


def notice_eligible(enriched: DataFrame) -> DataFrame:
    """Changes that may notify a customer: full A..I row with name, phone and a desired date."""
    return (
        enriched.withColumn("clean_desired", clean_date("desired_date"))
        .where((F.col("width") == 9) & nonblank("name") & nonblank("phone") & (F.col("clean_desired") != ""))
        .select(*CHANGE_KEY, "snapshot_id", "name", "phone", "clean_desired", "desired_date")
    )


def notice_key(phone: F.Column, desired_date: F.Column) -> F.Column:
    """Stored key of a sent customer notice: phone and desired date as written."""
    return F.concat(phone, F.lit("|"), desired_date)


def unsent_notices(eligible: DataFrame, processed_keys: DataFrame | None = None) -> DataFrame:
    """One customer notice per (sheet, phone, cleaned date, kind): the earliest change, unless already sent."""
    firsts = first_per_key(
        eligible,
        ["sheet_id", "phone", "clean_desired", "kind"],
        ["snapshot_id", kind_rank(F.col("kind")), "row_num", "value"],
    )
    if processed_keys is not None:
        sent = processed_keys.where(F.col("kind") == "m_notice").select(F.col("key").alias("_sent")).distinct()
        firsts = firsts.join(
            sent,
            (F.col("kind") == "M") & (notice_key(F.col("phone"), F.col("desired_date")) == F.col("_sent")),
            "left_anti",
        )
    return firsts.select(*CHANGE_KEY, "snapshot_id", "name", "phone", "clean_desired", "desired_date")


def customer_notices(
    unsent: DataFrame,
    sender: str = "0200000000",
    template_m: str = "TPL_TRACKING",
    template_l: str = "TPL_ARRIVAL",
    profile_id: str = "PF_PICKUP",
    date_var: str = "tradein_date",
) -> DataFrame:
    """Messaging-gateway payloads: recipient, template and variables per unsent notice."""
    is_m = F.col("kind") == "M"
    variables = F.when(
        is_m,
        F.create_map(
            F.lit("name"), F.col("name"),
            F.lit(date_var), F.col("clean_desired"),
            F.lit("delivery_company"), F.lit(DELIVERY_COMPANY),
        ),
    ).otherwise(F.create_map(F.lit("name"), F.col("name")))
    return unsent.select(
        *CHANGE_KEY,
        F.col("phone").alias("to"),
        F.lit(sender).alias("from"),
        F.lit("ATA").alias("type"),
        F.lit(profile_id).alias("profile_id"),
        F.when(is_m, F.lit(template_m)).otherwise(F.lit(template_l)).alias("template_id"),
        variables.alias("variables"),
    )


def merge_change_feeds(changes: DataFrame) -> DataFrame:
    """One feed per snapshot: all M changes, then all L changes, each in row order."""
    from pyspark.sql import Window

    w = Window.partitionBy("sheet_id", "snapshot_id").orderBy(kind_rank(F.col("kind")), "row_num", "value")
    return changes.select(
        "sheet_id", "snapshot_id", F.row_number().over(w).cast("int").alias("seq"), "kind", "row_num", "value"
    )


def clean_desired_dates(named: DataFrame) -> DataFrame:
    return named.select("desired_date").distinct().select("desired_date", clean_date("desired_date").alias("clean_date"))


def monitor_notices(changes: DataFrame, named: DataFrame) -> DataFrame:
    """Staff notices for every change and send-once customer notices, in one frame keyed by audience.

    ``desired_date`` is the cleaned date, ``written_date`` the cell's text.
    """
    rows = named.select("sheet_id", "snapshot_id", "row_num", "name", "phone", "address", "desired_date")
    enriched = changes.join(rows, ["sheet_id", "snapshot_id", "row_num"], "left").withColumn(
        "clean_desired", clean_date("desired_date")
    )
    staff = enriched.select(
        "sheet_id", "snapshot_id", "kind", "row_num", "value",
        F.lit("staff").alias("audience"),
        ((F.col("kind") == "M") & is_blank("desired_date")).alias("short_row"),
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("phone", F.lit("")).alias("phone"),
        "clean_desired",
        F.col("desired_date").alias("written_date"),
    )
    eligible = enriched.where(nonblank("name") & nonblank("phone") & nonblank("desired_date"))
    firsts = first_per_key(
        eligible.select("sheet_id", "phone", "clean_desired", "kind", "snapshot_id", "row_num", "value", "name", "desired_date"),
        ["sheet_id", "phone", "clean_desired", "kind"],
        ["snapshot_id", "row_num", "value"],
    )
    customer = firsts.select(
        "sheet_id", "snapshot_id", "kind", "row_num", "value",
        F.lit("customer").alias("audience"),
        F.lit(False).alias("short_row"),
        "name", "phone", "clean_desired", F.col("desired_date").alias("written_date"),
    )
    return staff.unionByName(customer).withColumnRenamed("clean_desired", "desired_date")


def ledger_turnaround(named: DataFrame) -> DataFrame:
    """Per ledger row: snapshots from its first appearance to its arrival mark and tracking number."""
    rows = named.where(nonblank("name"))
    return rows.groupBy("sheet_id", "row_num").agg(
        F.min("snapshot_id").alias("first_seen"),
        F.min(F.when(nonblank("arrival_mark"), F.col("snapshot_id"))).alias("first_arrival"),
        F.min(F.when(nonblank("tracking_no"), F.col("snapshot_id"))).alias("first_tracking"),
    ).withColumn("weeks_to_tracking", F.col("first_tracking") - F.col("first_seen"))
