"""Readers for landed inputs, always with declared schemas (never inferred)."""
