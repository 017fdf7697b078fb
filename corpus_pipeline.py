"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to shared storage and read
back, so no stage is recomputed and an executor failure only reruns part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quoteflow.llm.contamination import drop_contaminated
from quoteflow.llm.jaccard import drop_near_duplicates
from quoteflow.llm.language import fit_languages, filter_by_language_confidence
from quoteflow.llm.packing import assemble_sequences, pack_in_hilbert_order
from quoteflow.llm.queries import PACKING_END_ID
from quoteflow.llm.secret_scan import redact_secrets
from quoteflow.llm.tables import read_table, stage_to_parquet
from quoteflow.llm.tokens import tokenizer_path
from quoteflow.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled languages and drop documents that match none of them."""
    return filter_by_language_confidence(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, preserving the surrounding text."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into segments packed into fixed-length sequences."""
    return pack_in_hilbert_order(docs, tokenizer_path(), PACKING_END_ID)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the padded sequences")
    args = parser.parse_args()
    segments = run(build_session("corpus-pipeline"), args.tables)
    assemble_sequences(segments, pad_id=PACKING_END_ID).write.parquet(args.output)


if __name__ == "__main__":
    main()
