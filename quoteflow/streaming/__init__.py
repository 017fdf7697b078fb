"""Structured Streaming jobs.

Quotes can arrive days late and must still be included, so no job uses a watermark. Spark's state
store is therefore used only for small state: one row per symbol or per ten-minute window. State
that grows with the data is kept in the output table, and each micro-batch rewrites only the data
it affects.
"""
