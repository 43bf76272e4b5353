"""SKU mapping sheets -> one target per shop SKU, and the lookups that use it.

Mapping sheets are rows of (source, row_num, source_sku, target_sku); later
rows re-map earlier keys.  Three reduction policies exist because the three
consumers read their sheets differently:

* ``strict``: row 1 is a header; keys and targets trimmed; rows with an empty
  key or target are ignored, so an earlier mapping survives a blank.
* ``identity``: row 1 is data; nothing trimmed; an empty target maps the key
  to itself, replacing earlier mappings.
* ``trimmed``: row 1 is data; both trimmed; an empty target is kept as ``''``
  and lookups treat it as a miss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import utrim
from orderflow.operators.common import first_per_key

POLICIES = ("strict", "identity", "trimmed")
# Warehouse goods id used when a SKU has no integer mapping.
DEFAULT_GOODS_ID = 799109


def build_sku_dimension(mappings: DataFrame, source: str, policy: str = "strict") -> DataFrame:
    """One row per source SKU: the target of its last kept row under ``policy``."""
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}")
    rows = mappings.where(F.col("source") == source).select(
        "row_num",
        F.coalesce("source_sku", F.lit("")).alias("key"),
        F.coalesce("target_sku", F.lit("")).alias("target"),
    )
    if policy == "strict":
        rows = rows.where(F.col("row_num") > 1).select("row_num", utrim("key").alias("key"), utrim("target").alias("target"))
        rows = rows.where((F.col("key") != "") & (F.col("target") != ""))
    elif policy == "identity":
        rows = rows.where(F.col("key") != "").select(
            "row_num", "key", F.when(F.col("target") == "", F.col("key")).otherwise(F.col("target")).alias("target")
        )
    else:
        rows = rows.select("row_num", utrim("key").alias("key"), utrim("target").alias("target")).where(
            F.col("key") != ""
        )
    winners = first_per_key(rows, ["key"], ["row_num"], last=True)
    return winners.select(F.col("key").alias("source_sku"), F.col("target").alias("target_sku"), "row_num")


def audit_sku_mapping(mappings: DataFrame) -> DataFrame:
    """Per source: mapping total, blank keys and targets, repeated keys and shared targets."""
    data = mappings.dropDuplicates(["source", "row_num"]).where(F.col("row_num") > 1).select(
        "source",
        "row_num",
        utrim(F.coalesce("source_sku", F.lit(""))).alias("key"),
        utrim(F.coalesce("target_sku", F.lit(""))).alias("target"),
    )
    row_counts = data.groupBy("source").agg(
        F.count_if(F.col("key") == "").alias("blank_keys"),
        F.count_if((F.col("key") != "") & (F.col("target") == "")).alias("blank_targets"),
    )
    dup_keys = (
        data.where(F.col("key") != "").groupBy("source", "key").count().where("count > 1")
        .groupBy("source").agg(F.count(F.lit(1)).alias("duplicate_keys"))
    )
    usable = data.where((F.col("key") != "") & (F.col("target") != ""))
    strict = first_per_key(usable, ["source", "key"], ["row_num"], last=True)
    totals = strict.groupBy("source").agg(F.count(F.lit(1)).alias("total"))
    shared = (
        strict.groupBy("source", "target").agg(F.count(F.lit(1)).alias("keys")).where("keys > 1")
        .groupBy("source").agg(F.count(F.lit(1)).alias("shared_targets"))
    )
    sources = mappings.select("source").distinct()
    out = sources
    for part in (totals, row_counts, dup_keys, shared):
        out = out.join(part, "source", "left")
    return out.select(
        "source",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("total", "blank_keys", "blank_targets", "duplicate_keys", "shared_targets")],
    )


def first_nonempty_mapping(mappings: DataFrame, sources: Sequence[str] = ("sheet", "csv")) -> DataFrame:
    """The strict dimension of the first source, in priority order, that yields any mapping."""
    dims = None
    for priority, source in enumerate(sources):
        d = build_sku_dimension(mappings, source, "strict").select(
            F.lit(priority).alias("priority"), F.lit(source).alias("chosen_source"), "source_sku", "target_sku"
        )
        dims = d if dims is None else dims.unionByName(d)
    chosen = dims.groupBy().agg(F.min("priority").alias("priority"))
    return dims.join(F.broadcast(chosen), "priority", "left_semi").select("chosen_source", "source_sku", "target_sku")


def sku_lookup(items: DataFrame, dim: DataFrame, policy: str = "strict", code_col: str = "original_code") -> DataFrame:
    """Add ``mapped_code`` and ``hit``: the target on an exact match, else the code unchanged.

    With ``trimmed`` the code is trimmed before matching and an empty target is a miss.
    """
    d = dim.select(F.col("source_sku").alias("_key"), F.col("target_sku").alias("_target"))
    if policy == "trimmed":
        d = d.where(F.col("_target") != "")
        key = utrim(F.col(code_col))
    else:
        key = F.col(code_col)
    joined = items.join(d, key == F.col("_key"), "left")
    hit = F.col("_key").isNotNull()
    return joined.withColumn("hit", hit).withColumn(
        "mapped_code", F.when(hit, F.col("_target")).otherwise(F.col(code_col))
    ).drop("_key", "_target")


def goods_ids(dim: DataFrame, default_goods_id: int = DEFAULT_GOODS_ID) -> DataFrame:
    """Per mapped SKU: the integer goods id when its target is an integer, else the default."""
    target = F.col("target_sku")
    is_int = target.rlike(r"^[+-]?[0-9]+$")
    gid = F.when(is_int, target.try_cast("bigint"))
    return dim.select(
        F.col("source_sku").alias("code"),
        F.coalesce(gid, F.lit(default_goods_id).cast("bigint")).alias("goods_id"),
        gid.isNull().alias("is_default_goods"),
    )


def goods_id_lookup(codes: DataFrame, dim: DataFrame, default_goods_id: int = DEFAULT_GOODS_ID, code_col: str = "code") -> DataFrame:
    """Attach ``goods_id`` and ``is_default_goods`` to rows by exact code match."""
    ids = goods_ids(dim, default_goods_id).withColumnRenamed("code", "_gcode")
    joined = codes.join(ids, F.col(code_col) == F.col("_gcode"), "left")
    return joined.withColumn(
        "goods_id", F.coalesce("goods_id", F.lit(default_goods_id).cast("bigint"))
    ).withColumn("is_default_goods", F.coalesce("is_default_goods", F.lit(True))).drop("_gcode")
