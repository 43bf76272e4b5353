"""Jobs over a folder of landed tables: each takes ``(spark, data_dir, **params)`` and returns a DataFrame.

Jobs that the business runs for their effects (ledger writes, outboxes,
receipts, staged orders, reports) write those tables under a fresh folder in the
cluster's shared checkpoint folder (or ``out_dir``) and return the result read
back from what they wrote.
"""
