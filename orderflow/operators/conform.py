"""Reshape header-keyed export records to warehouse and sheet layouts.

Which source column feeds a target is decided per *file*, from its header:
the first candidate present wins for every row of that file, even where the
cell is blank.  No per-row fallback happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.sku import build_sku_dimension

# Warehouse template fields and their candidate export columns, in priority order.
HARMONIZE_TARGETS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("order_no", ("주문번호",)),
    ("name", ("수령자명", "주문자명")),
    ("phone", ("수령자연락처", "주문자연락처")),
    ("zip_code", ("우편번호",)),
    ("address", ("주소",)),
    ("order_amount", ("실결제금액", "주문금액")),
    ("order_date", ("주문일시", "결제일시")),
    ("item_price", ("즉시할인가", "공급가")),
    ("quantity", ("수량",)),
    ("memo", ("배송메모", "업무메시지")),
)
# Columns that may hold the shop SKU, in priority order.
SKU_CANDIDATES = ("SKU", "상품코드", "상품번호", "옵션코드")
# Header of the warehouse SKU column in the warehouse's upload template.
WAREHOUSE_SKU_COLUMN = "코너로지스상품코드"
DEFAULT_PAIRS = (("주문번호", "order_no"), ("상품명", "product_name"), ("수량", "quantity"), ("SKU", "sku"), ("상품코드", "sku"))
DEFAULT_RENAMES = (("주문번호", "주문번호(고객사)"), ("배송메모", "비고(배송시 메모)"))
DEFAULT_TEMPLATE = ("주문번호", "수령자명", "주소", "수량", "SKU")
# The product log sheet's header.
PRODUCT_LOG_HEADERS = ("상품명", "상품번호")


def has(c: str) -> Column:
    return F.map_contains_key("record", F.lit(c))


def cell_of(c: str) -> Column:
    """The record's cell under column ``c``; NULL when the file has no such column."""
    return F.when(has(c), F.try_element_at("record", F.lit(c)))


def first_present(candidates: Sequence[str]) -> Column:
    out = None
    for c in reversed(candidates):
        out = cell_of(c) if out is None else F.when(has(c), F.try_element_at("record", F.lit(c))).otherwise(out)
    return out


def harmonize_export(rows: DataFrame) -> DataFrame:
    """The ten warehouse template fields, each from the file's first present candidate column."""
    return rows.select("file_name", "row_num", *[first_present(c).alias(t) for t, c in HARMONIZE_TARGETS])


def sku_column(candidates: Sequence[str] = SKU_CANDIDATES) -> Column:
    """Name of the file's SKU column: the first candidate in its header, NULL if none."""
    out = F.lit(None).cast("string")
    for c in reversed(candidates):
        out = F.when(has(c), F.lit(c)).otherwise(out)
    return out


def remap_sku_column(rows: DataFrame, mappings: DataFrame, sku_out: str = WAREHOUSE_SKU_COLUMN, source: str = "sheet") -> DataFrame:
    """Remap each row's SKU cell through the identity-policy dimension and pick the warehouse SKU."""
    dim = build_sku_dimension(mappings, source, "identity").select(
        F.col("source_sku").alias("_key"), F.col("target_sku").alias("_target")
    )
    withcol = rows.withColumn("sku_column", sku_column()).where(F.col("sku_column").isNotNull())
    withcol = withcol.withColumn("original", F.try_element_at("record", F.col("sku_column")))
    joined = withcol.join(dim, F.col("original") == F.col("_key"), "left")
    remapped = F.when(F.col("_key").isNotNull(), F.col("_target")).otherwise(F.col("original"))
    return joined.select(
        "file_name", "row_num", "sku_column", "original", remapped.alias("remapped"),
        F.when(has(sku_out), F.try_element_at("record", F.lit(sku_out))).otherwise(remapped).alias("warehouse_sku"),
    )


def project_pairs(rows: DataFrame, pairs: Sequence[tuple[str, str]] = DEFAULT_PAIRS) -> DataFrame:
    """Listed sources under target names; a repeated target takes its last source; absent gives NULL."""
    last_source: dict[str, str] = {}
    order: list[str] = []
    for src, tgt in pairs:
        if tgt not in last_source:
            order.append(tgt)
        last_source[tgt] = src
    return rows.select("file_name", "row_num", *[cell_of(last_source[t]).alias(t) for t in order])


def rename_and_carry(rows: DataFrame, mapping: Sequence[tuple[str, str]] = DEFAULT_RENAMES) -> DataFrame:
    """Mapped targets first (sources present, mapping order), then every header column whose name is still free."""
    mapped = [F.when(has(src), F.struct(F.lit(tgt).alias("name"), cell_of(src).alias("value"))) for src, tgt in mapping]
    mapped_arr = F.filter(F.array(*mapped), lambda e: e.isNotNull()) if mapped else F.array()
    taken = F.transform(mapped_arr, lambda e: e["name"])
    carried = F.transform(
        F.filter("header", lambda h: ~F.array_contains(taken, h)),
        lambda h: F.struct(h.alias("name"), F.try_element_at("record", h).alias("value")),
    )
    return rows.select("file_name", "row_num", F.concat(mapped_arr, carried).alias("fields"))


def conform_to_template(rows: DataFrame, template: Sequence[str] = DEFAULT_TEMPLATE) -> DataFrame:
    """Values in template order; NULL for columns the file lacks; other columns dropped."""
    return rows.select("file_name", "row_num", F.array(*[cell_of(c) for c in template]).alias("values"))


def sheet_rows(
    rows: DataFrame, headers: Sequence[str] = PRODUCT_LOG_HEADERS, mapping: dict[str, str] | None = None
) -> DataFrame:
    """All-text rows for a destination header: mapped source, else same-named column, else ''."""
    mapping = mapping or {}
    cells = []
    for h in headers:
        same = F.coalesce(cell_of(h), F.lit(""))
        src = mapping.get(h)
        cells.append(F.coalesce(cell_of(src), same) if src else same)
    return rows.select("file_name", "row_num", F.array(*cells).alias("cells"))


def workbook_export(rows: DataFrame, mappings: DataFrame, source: str = "sheet") -> DataFrame:
    """Warehouse-template rows with the remapped SKU always carried (NULL when a file has no SKU column).

    One pass over the rows: template fields and the SKU cell are projected
    together, then a single lookup join against the identity-policy dimension.
    """
    dim = build_sku_dimension(mappings, source, "identity").select(
        F.col("source_sku").alias("_key"), F.col("target_sku").alias("_target")
    )
    projected = rows.select(
        "file_name", "row_num",
        *[first_present(c).alias(t) for t, c in HARMONIZE_TARGETS],
        F.try_element_at("record", sku_column()).alias("_sku"),
    )
    joined = projected.join(dim, F.col("_sku") == F.col("_key"), "left")
    sku = F.when(F.col("_key").isNotNull(), F.col("_target")).otherwise(F.col("_sku"))
    return joined.select("file_name", "row_num", *[t for t, _ in HARMONIZE_TARGETS], sku.alias("warehouse_sku"))
