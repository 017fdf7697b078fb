"""Pseudonymize PII with consistent surrogates, using only DataFrame functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.llm.entities import (
    GIVEN_NAME,
    GIVEN_NAMES,
    GivenNames,
    canonicalize_mention,
    classify_mention,
    build_mention_pattern,
)
from quoteflow.llm.surrogates import Surrogates, match_mention_format
from quoteflow.llm.tables import ROW_COLUMN, wrap_rows, unwrap_with_text
from quoteflow.operators.joins import Lookup

MAX_ATTEMPTS = 40


def pseudonymize_pii(
    docs: DataFrame,
    secret: bytes,
    given_names: GivenNames = GIVEN_NAMES,
    count_as: str | None = None,
) -> DataFrame:
    """Replace names, email and IP addresses, and identifying numbers in ``docs`` with surrogates.

    Identifying numbers are phone, card, bank account and national id numbers.
    All mentions of an entity across ``docs`` get the same surrogate, formatted to match each
    mention. Distinct entities get distinct surrogates. Given names are permuted within their group
    in ``given_names``; no other surrogate equals a detected real value. Rerunning with the same
    ``secret`` produces the same surrogates, except where a collision is resolved differently. The
    key is embedded in the query plan, so treat logged plans as secret too.

    All rows and columns are kept. ``n_chars``, if present, is updated when the text changes, and
    ``count_as`` names a column to add or overwrite with the replacement count. Texts are scanned in
    full. Rows without PII, including null and empty texts, are unchanged. Duplicate rows get
    identical results, and empty input produces empty output.
    """
    mention, kind = F.col("mention"), F.col("kind")
    matches = F.regexp_extract_all(
        "text", build_mention_pattern(F.col("text"), given_names), 0
    )
    mentions = materialize(
        docs.select(_text_hash().alias("text_key"), "text")
        .select("text_key", F.posexplode(matches).alias("number", "mention"))
        .distinct()
        .withColumn("kind", classify_mention(mention, given_names))
        .withColumn("value", canonicalize_mention(mention, kind))
    )
    entities = mentions.select("kind", "value").distinct()
    assignments = assign_surrogates(
        entities, Surrogates(secret, given_names), given_names
    )
    indexed_replacement = F.struct(
        "number",
        match_mention_format(mention, kind, F.col("surrogate")).alias("written"),
    )
    replacements_by_text = (
        Lookup(assignments)
        .join_to(mentions, ["kind", "value"], "text_key")
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_list(indexed_replacement))["written"].alias(
                "replacements"
            )
        )
    )
    rows = Lookup(replacements_by_text, weight=F.size("replacements")).join_to(
        wrap_rows(docs, text_key=_text_hash(), doc_id=F.col("doc_id")),
        ["text_key"],
        "doc_id",
        "left",
    )
    text = F.col(ROW_COLUMN)["text"]
    segments = F.split(text, build_mention_pattern(text, given_names))
    interleaved = F.zip_with(
        segments,
        "replacements",
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    count_columns = (
        {count_as: F.coalesce(F.array_size("replacements"), F.lit(0))}
        if count_as
        else {}
    )
    pseudonymized_text = F.when(
        F.col("replacements").isNotNull(), F.array_join(interleaved, "")
    )
    return unwrap_with_text(rows, pseudonymized_text, **count_columns)


def assign_surrogates(
    entities: DataFrame, surrogates: Surrogates, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity. ``entities`` holds distinct ``kind, value`` rows.

    Each attempt generates a candidate for every pending entity. A candidate is rejected if it equals
    a real value, is already assigned, or was also generated for a smaller value. Rejected entities
    are retried with their next candidate.
    """
    kind, value = F.col("kind"), F.col("value")
    pending, assignments = materialize(entities), []
    reserved = pending.filter(kind != GIVEN_NAME).select(
        "kind", value.alias("surrogate")
    )
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", surrogates.propose(kind, value, F.lit(attempt))
        )
        # Reserved surrogates get a null value, so they sort first and block any colliding candidate.
        with_reserved = candidates.unionByName(reserved, allowMissingColumns=True)
        is_first = (
            F.row_number().over(
                Window.partitionBy("kind", "surrogate").orderBy("value")
            )
            == 1
        )
        is_given_name = classify_mention(F.col("surrogate"), given_names) == GIVEN_NAME
        is_accepted = is_first & (is_given_name == (kind == GIVEN_NAME))
        results = materialize(
            with_reserved.withColumn("won", is_accepted).filter(value.isNotNull())
        )
        assignments.append(results.filter("won").drop("won"))
        pending = results.filter("NOT won").select("kind", "value")
        if not pending.count():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.unionByName(assignments[-1].drop("value"))
    raise RuntimeError(
        f"Some entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _text_hash() -> Column:
    return F.unhex(F.sha2("text", 256))
