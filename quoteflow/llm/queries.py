"""Queries that run the corpus operators on a directory of tables, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.contamination import find_contamination
from quoteflow.llm.jaccard import find_jaccard_components
from quoteflow.llm.language import fit_languages, predict_languages
from quoteflow.llm.packing import pack_in_hilbert_order
from quoteflow.llm.pii import pseudonymize_pii
from quoteflow.llm.propagation import BalanceConfig
from quoteflow.llm.secret_scan import LEXED_KINDS, PATTERN_KINDS, scan_secrets
from quoteflow.llm.sharding import shard_documents
from quoteflow.llm.tables import read_table
from quoteflow.llm.token_files import read_token_files, write_token_files
from quoteflow.llm.tokens import tokenizer_path
from quoteflow.session import work_folder

SHARDS = 40
FILE_END_ID = 2
PACKING_END_ID = 0

SECRET_VARIABLE = "QUOTEFLOW_SURROGATE_SECRET"

# Makes demo runs reproducible. It is public, so it provides no security.
_DEMO_SECRET = "trial"


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as Huffman-coded token ids, read them back and return their checksums."""
    output_dir = work_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, tokenizer_path(), FILE_END_ID)
    decoded = read_token_files(spark, output_dir)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts and a digest of the regex matches.

    A regex span covers the whole match, so the span of an assignment includes the name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sort_key(span: Column) -> Column:
        kind = span["kind"]
        start = span["match_start"]
        end = span["end"]
        rank = F.array_position(F.lit([*PATTERN_KINDS, *LEXED_KINDS]), kind)
        return F.struct(
            start, rank, end, F.concat_ws(":", kind, start, end).alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.transform(spans, to_sort_key))["label"], ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items found in each document. Uncontaminated documents are omitted."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size. Changing the shard count reassigns all."""
    return shard_documents(
        read_table(spark, data_dir, "documents"), BalanceConfig(SHARDS)
    ).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        *("shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def hilbert_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences, and return the position and checksum of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return pack_in_hilbert_order(docs, tokenizer_path(), PACKING_END_ID).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "curve_key"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near-duplicates and its number of links."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


JACCARD_JOIN_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM worded
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sets s
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    predictions = predict_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each document, keyed by the env variable named by ``SECRET_VARIABLE``."""
    secret = os.environ.get(SECRET_VARIABLE, _DEMO_SECRET).encode()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize_pii(docs, secret, count_as="n_replaced")
