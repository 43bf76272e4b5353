"""One shipment list over all shipping flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import conform as C
from orderflow.operators import flat as Fl
from orderflow.operators import shipments as Sh
from orderflow.operators import sku as S
from orderflow.session import new_run_dir
from orderflow.sinks.tables import write_and_reload, write_parquet
from orderflow.sources import shop
from orderflow.sources.exports import read_export_cells, workbook_rows
from orderflow.sources.tables import read_table


def combined_shipments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge nested orders, flat orders and workbook rows so that an order listed by several flows ships once.

    Writes ``lines`` (all flows' lines), ``places`` (where each order ships from) and ``rejects`` (lines
    without an order number) under ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "combined_shipments")
    responses, mappings = shop.read_responses(spark, data_dir), read_table(spark, data_dir, "sku_mappings")
    flat = Fl.flat_shipments(Fl.flat_orders(responses), S.build_sku_dimension(mappings, "workflow", "trimmed"), keep=["fetched_at"])
    lines = (
        Sh.api_lines(shop.orders_variant(responses), S.first_nonempty_mapping(mappings))
        .unionByName(Sh.flat_lines(flat))
        .unionByName(Sh.workbook_lines(C.workbook_export(workbook_rows(read_export_cells(spark, data_dir)), mappings)))
    )
    lines = write_and_reload(lines, f"{out_dir}/lines")
    write_parquet(lines.where(F.col("order_no").isNull()), f"{out_dir}/rejects")
    lines = lines.where(F.col("order_no").isNotNull())
    # Read back, so that Spark can split the join for an order that holds many lines.
    places = write_and_reload(Sh.shipping_places(lines), f"{out_dir}/places")
    return Sh.combined_lines(lines, places, ("PAY_DONE",))
