"""Data-quality reports on the topic, the price table and the bar feed."""
