"""Sinks: tables, outboxes with delivery receipts, CSV and workbook files."""
