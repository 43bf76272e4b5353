"""orderflow: Spark jobs for an online shop's order and pickup-logistics back office.

The package turns landed raw inputs (chat events, ledger sheet snapshots, shop API
responses, order-export workbooks, SKU mapping sheets, delivery receipts and the
warehouse tracking feed) into pickup ledger rows, staff and customer notices,
canonical orders, warehouse outbound lines, shipment requests and run reports.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark SQL built-ins, so the same code runs in batch and in
Structured Streaming ``foreachBatch`` sinks.
"""

__version__ = "0.1.0"
