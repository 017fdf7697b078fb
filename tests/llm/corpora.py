"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quoteflow.llm.tokens import tokenizer_path
from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "te", "ra", "si", "po", "he", "ju"),
    "bb": ("schn", "ür", "gel", "ob", "tz", "ach", "wei", "ß", "dor", "pf"),
    "cc": ("жи", "ло", "вер", "ск", "на", "ду", "пры", "ть", "ом", "це"),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row text_key row_key set_key found redacted new_text leaders words size shard node keys ids "
    "start n_tokens position tree spans kind value replacements part _range _salt a.b"
).split()


def words(count: int, seed: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(word_count: int, seed: int, lang: str = "aa") -> str:
    return " ".join(words(word_count, seed, lang))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, and duplicate texts, ids and rows."""
    return [
        (0, None, None),
        (1, "", "aa"),
        (2, " \t\n", "aa"),
        (3, "12 + 34", "aa"),
        (4, generate_text(30_000, 4), "aa"),
        (5, generate_text(40, 5), "aa"),
        (5, generate_text(40, 5), "aa"),
        (6, generate_text(40, 5), None),
        (7, generate_text(50, 7, "bb"), "bb"),
        (7, generate_text(50, 8, "cc"), "cc"),
        (None, generate_text(20, 9), "aa"),
        (-8, "Ka 🙂   x  <|endoftext|> 's\r\n\x00", "aa"),
    ]


def reference_token_ids(
    texts: Iterable[str | None], eos_id: int, tokenizer_name: str | None = None
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(
        tokenizer_path(tokenizer_name) if tokenizer_name else tokenizer_path()
    )
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
