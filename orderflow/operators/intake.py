"""Intake: chat deliveries -> dedup -> pickup requests -> one ledger row per box.

Senders post pickup requests into a chat channel, one request per line in the
shape ``name|phone|(postal) address|desired date|boxes``.  These operators turn
landed chat events into requests and ledger rows, whole-table and in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.dates import month_day, seoul_date, seoul_date_of_seconds
from orderflow.functions.text import is_blank, strip_link_markup, utrim
from orderflow.operators.common import consecutive_numbers, first_per_key

# Header lines of the request form carry these words in their first field.
HEADER_WORDS = ("이름", "연락처")
# Markers removed from the box field before reading it as a number ("2개", "5개+").
BOX_MARKS = "개+"
# Landing-sequence block size used to number ledger rows in parallel.
NUMBERING_BLOCK = 1 << 18
# Largest array materialized while expanding one request into box rows.
BOX_CHUNK = 4096


def event_key(event_id: Column, text: Column, attachments: Column) -> Column:
    """The event id when non-blank, else ``h:`` + MD5 of the JSON of (text, attachments).

    NULL text counts as ``''`` and NULL attachments as an empty list, so two
    id-less deliveries share a key exactly when their content is equal.
    """
    content = F.struct(
        F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(attachments, F.array().cast("array<struct<text:string>>")).alias("attachments"),
    )
    digest = F.concat(F.lit("h:"), F.md5(F.to_json(content, {"ignoreNullFields": "false"})))
    return F.when(~is_blank(event_id), event_id).otherwise(digest)


def with_event_keys(events: DataFrame) -> DataFrame:
    return events.withColumn("event_key", event_key(F.col("event_id"), F.col("text"), F.col("attachments")))


def event_keys(events: DataFrame) -> DataFrame:
    return with_event_keys(events).select("arrival_seq", "event_key")


def dedup_events(events: DataFrame) -> DataFrame:
    """Earliest delivery (smallest ``arrival_seq``) of each event key, before any type filter."""
    keyed = with_event_keys(events).select(
        "event_key", "arrival_seq", "received_at", "event_type", "ts", "event_time", "text", "attachments",
        "event_id",
    )
    return first_per_key(keyed, ["event_key"], ["arrival_seq"])


def message_texts(deduped: DataFrame) -> DataFrame:
    """Request text of message events: the text, else the first attachment text that is not NULL.

    Link markup is stripped over the whole text; events whose text ends up empty
    are dropped.
    """
    attachment_text = F.get(F.filter("attachments", lambda a: a["text"].isNotNull()), 0)["text"]
    raw = F.when(F.col("text").isNotNull() & (F.col("text") != ""), F.col("text")).otherwise(attachment_text)
    return (
        deduped.where(F.col("event_type") == "message")
        .withColumn("clean_text", strip_link_markup(raw))
        .where(F.col("clean_text").isNotNull() & (F.col("clean_text") != ""))
    )


def request_lines(messages: DataFrame) -> DataFrame:
    """One row per line shaped like a request: five or more ``|`` fields, not a header line."""
    lines = messages.select(
        "*", F.posexplode(F.split("clean_text", "\n", -1)).alias("_pos", "line")
    ).withColumn("line_no", (F.col("_pos") + 1).cast("int"))
    parts = F.split("line", r"\|", -1)
    first = F.get(parts, 0)
    is_header = F.lit(False)
    for word in HEADER_WORDS:
        is_header = is_header | F.contains(first, F.lit(word))
    return lines.where((F.size(parts) >= 5) & ~is_header).drop("_pos")


def box_count(field: Column) -> Column:
    """Box field to a count: remove ``개`` and ``+``, trim; a signed ASCII integer is read, anything else is 1."""
    cleaned = utrim(F.translate(field, BOX_MARKS, ""))
    return F.when(cleaned.rlike(r"^-?[0-9]+$"), F.coalesce(cleaned.try_cast("bigint"), F.lit(1))).otherwise(
        F.lit(1)
    ).cast("bigint")


def received_instant_date(ts: Column, event_time: Column, received_at: Column) -> Column:
    """Seoul date of the message: numeric ``ts``, else ``event_time`` when ts is blank, else the handling time.

    A number that is no time of a four-digit year counts as unusable.
    """
    t = utrim(ts)
    numeric = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    sent = F.when(numeric, t.try_cast("double")).when(is_blank(ts), event_time.cast("double"))
    return F.coalesce(seoul_date_of_seconds(sent), seoul_date(received_at))


def with_received_day(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "received_day", received_instant_date(F.col("ts"), F.col("event_time"), F.col("received_at"))
    ).withColumn("received_date", month_day(F.col("received_day")))


def received_dates(messages: DataFrame) -> DataFrame:
    return with_received_day(messages).select("event_key", "received_date")


def parse_pickup_requests(lines: DataFrame) -> DataFrame:
    """Structured requests from request lines; fields after the fifth are ignored."""
    parts = F.split("line", r"\|", -1)
    f = [utrim(F.get(parts, i)) for i in range(5)]
    addr = f[2]
    has_postal = F.startswith(addr, F.lit("(")) & (F.instr(addr, ")") > 0)
    postal = F.substring_index(F.substr(addr, F.lit(2)), ")", 1)
    rest = utrim(F.substr(addr, F.instr(addr, ")") + 1))
    out = lines.select(
        "*",
        f[0].alias("name"),
        f[1].alias("phone"),
        F.when(has_postal, postal).otherwise(F.lit("")).alias("postal_code"),
        F.when(has_postal, rest).otherwise(addr).alias("address"),
        f[3].alias("desired_date"),
        box_count(f[4]).alias("box_count"),
    )
    return with_received_day(out)


def latest_rows(ledger: DataFrame) -> DataFrame:
    """Data rows (row 2 on) of every sheet's latest snapshot."""
    latest = ledger.groupBy("sheet_id").agg(F.max("snapshot_id").alias("snapshot_id"))
    return ledger.where(F.col("row_num") >= 2).join(latest, ["sheet_id", "snapshot_id"], "left_semi")


def lost_requests(requests: DataFrame, stored_keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Requests of events whose key is stored, but of which the ledger has no request at all.

    An event's rows are written together, so one request in the ledger shows that its write succeeded.  A
    request is in the ledger if a row has its phone, received date and desired date.
    """
    identity = ("phone", "received_date", "desired_date")
    known = stored_keys.where(F.col("kind") == "event").select(F.col("key").alias("event_key"))
    mine = requests.join(known, "event_key", "left_semi")
    there = latest_rows(ledger).select(*[
        F.coalesce(utrim(F.get("cells", position)), F.lit("")).alias(name) for name, position in zip(identity, (2, 7, 8), strict=True)
    ]).distinct()
    asked = mine.select("event_key", *[F.coalesce(utrim(F.col(name)), F.lit("")).alias(name) for name in identity])
    written = asked.join(there, list(identity), "left_semi").select("event_key").distinct()
    return mine.join(written, "event_key", "left_anti")


def box_numbers(n: Column) -> Column:
    """Generator of 1..n (nothing for n <= 0) in two levels, so no single array exceeds BOX_CHUNK
    elements for realistic counts however large n is."""
    return F.when(n >= 1, F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / BOX_CHUNK).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )


def expand_boxes(requests: DataFrame) -> DataFrame:
    """One row per request and box in ledger layout: A..I = '', name, phone, postal, address, count, '', received, desired.

    Many tasks share the boxes of a request with very many.
    """
    n = F.col("box_count")
    chunks = requests.select("*", F.explode(box_numbers(n)).alias("_chunk"))
    # A fixed number of partitions: small as the chunks are, Spark would otherwise put them all into one task again.
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(tasks, "_chunk", "name", "phone", "address")
    lo = F.col("_chunk") * BOX_CHUNK + 1
    hi = F.least(n, (F.col("_chunk") + 1) * BOX_CHUNK)
    boxes = chunks.select("*", F.explode(F.sequence(lo, hi)).alias("_box")).drop("_chunk")
    return boxes.withColumn("box_no", F.col("_box").cast("int")).drop("_box").withColumn(
        "cells",
        F.array(
            F.lit(""), F.col("name"), F.col("phone"), F.col("postal_code"), F.col("address"),
            F.col("box_count").cast("string"), F.lit(""), F.col("received_date"), F.col("desired_date"),
        ),
    )


def first_empty_row(ledger: DataFrame) -> DataFrame:
    """Per sheet snapshot: first row with a blank name cell (B), last used row and the append position."""
    blank_b = is_blank(F.get("cells", 1))
    return ledger.groupBy("sheet_id", "snapshot_id").agg(
        F.coalesce(F.min(F.when(blank_b, F.col("row_num"))), F.max("row_num") + 1).alias("first_empty"),
        F.coalesce(F.max(F.when(~blank_b, F.col("row_num"))), F.lit(0).cast("bigint")).alias("last_used"),
    ).withColumn("append_at", F.col("last_used") + 1)


def ledger_start(ledger: DataFrame, sheet_id: str, placement: str = "append") -> DataFrame:
    """One-row frame holding the first row to write for ``sheet_id`` and its latest snapshot id."""
    if placement not in ("append", "first_gap"):
        raise ValueError(f"unknown placement {placement!r}")
    sheet = ledger.where(F.col("sheet_id") == sheet_id)
    latest = sheet.groupBy().agg(F.max("snapshot_id").alias("snapshot_id"))
    rows = first_empty_row(sheet.join(latest, "snapshot_id", "left_semi"))
    col = "append_at" if placement == "append" else "first_empty"
    # A sheet with no rows yet starts at row 1.
    base = latest.join(rows.drop("sheet_id"), "snapshot_id", "left")
    return base.select(
        F.col("snapshot_id").alias("base_snapshot_id"),
        F.coalesce(F.col(col), F.lit(1)).cast("bigint").alias("start"),
    )


def assign_ledger_rows(
    boxes: DataFrame, ledger: DataFrame, sheet_id: str, placement: str = "append", start: DataFrame | None = None
) -> DataFrame:
    """Number box rows consecutively from the sheet's start row, in arrival, line and box order.

    ``start`` (a one-row frame with column ``start``) overrides the row taken
    from the ledger, as when a stream continues after rows it placed itself.
    """
    if start is None:
        start = ledger_start(ledger, sheet_id, placement)
    start = start.select("start")
    numbered = consecutive_numbers(
        boxes.crossJoin(F.broadcast(start)),
        ["arrival_seq", "line_no", "box_no"],
        F.floor(F.col("arrival_seq") / NUMBERING_BLOCK),
        F.col("start"),
    )
    return numbered.select(
        F.lit(sheet_id).alias("sheet_id"), "row_num", "event_key", "line_no", "box_no", "cells", "arrival_seq"
    )


def new_ledger_snapshot(ledger: DataFrame, placed: DataFrame, sheet_id: str, taken_at: Column) -> DataFrame:
    """The next snapshot of ``sheet_id``: the latest rows with placed rows written over columns A..I."""
    sheet = ledger.where(F.col("sheet_id") == sheet_id)
    latest_id = sheet.groupBy().agg(F.max("snapshot_id").alias("snapshot_id"))
    old = sheet.join(latest_id, "snapshot_id", "left_semi").dropDuplicates(["row_num"]).select("row_num", "cells")
    new = placed.select("row_num", F.col("cells").alias("new_cells"))
    merged = old.join(new, "row_num", "full_outer").select(
        "row_num",
        F.when(
            F.col("new_cells").isNull(), F.col("cells")
        ).otherwise(
            F.concat(F.col("new_cells"), F.coalesce(F.slice(F.col("cells"), F.lit(10), F.greatest(F.size("cells"), F.lit(0))), F.array().cast("array<string>")))
        ).alias("cells"),
    )
    return merged.crossJoin(F.broadcast(latest_id)).select(
        F.lit(sheet_id).alias("sheet_id"),
        (F.coalesce(F.col("snapshot_id"), F.lit(-1)) + 1).cast("bigint").alias("snapshot_id"),
        taken_at.alias("taken_at"),
        "row_num",
        "cells",
    )
