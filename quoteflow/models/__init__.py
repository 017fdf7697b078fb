"""Models trained on bars and quotes. Spark aggregates the data into summaries of bounded size."""
