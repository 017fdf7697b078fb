import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql.udf import UserDefinedFunction

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def built_in_only(monkeypatch):
    """Fail the test if the operator runs Python on the executors via a UDF or ``parallelize``."""
    monkeypatch.delattr(UserDefinedFunction, "_create_judf")
    monkeypatch.delattr(SparkContext, "parallelize")


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
