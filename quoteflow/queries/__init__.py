"""Predefined queries over a snapshot folder, each a function of ``(spark, data_dir)``.

Snapshots are never modified. Jobs write to a new workspace in the shared folder and return the
output read back from it, which makes these functions suitable for dry runs and acceptance tests.

Most functions have a matching ``NAME_SQL`` constant with an equivalent DuckDB reference query. It
favours clarity over scalability, and the tests check that both produce the same result.
"""
