"""Data sources and sinks: topics, the price table and Parquet folders."""
