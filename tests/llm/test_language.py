"""Test cross-parsing against naive substring search, and language ID on held-out data."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteflow.llm import queries
from quoteflow.llm.automata import BLOCK_BYTES, Blocks, SuffixAutomaton
from quoteflow.llm.language import (
    fit_languages,
    filter_by_language_confidence,
    predict_languages,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import SYLLABLES, make_documents_df, generate_text


def greedy_phrases(text, sample):
    phrase_count = 0
    for start in range(0, len(text), BLOCK_BYTES):
        remaining = text[start : start + BLOCK_BYTES]
        while remaining:
            length = 1
            while length < len(remaining) and remaining[: length + 1] in sample:
                length += 1
            phrase_count = phrase_count + 1
            remaining = remaining[length:]
    return phrase_count


@pytest.fixture(scope="module")
def languages(spark):
    doc_counts = {"aa": 300, "bb": 12, "cc": 40}
    rows = [
        (n, generate_text(80, n, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    return fit_languages(make_documents_df(spark, rows))


@settings(deadline=None, max_examples=100)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_parsing(sample, texts):
    texts = [*texts, texts[0] * 20]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    blocks = Blocks.of(data, np.array([*map(len, texts)]))
    counts = SuffixAutomaton.of(sample.encode()).phrases(blocks)
    assert counts.tolist() == [greedy_phrases(text, sample) for text in texts]


def test_classifies_short_unseen_texts_with_imbalanced_training_data(spark, languages):
    expected_langs = [*SYLLABLES] * 30
    texts = [
        (n, generate_text(6, 1000 + n, lang).title())
        for n, lang in enumerate(expected_langs)
    ]
    rows = (
        predict_languages(make_documents_df(spark, texts), languages)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == expected_langs
    assert all(0.5 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text(spark, languages):
    mixed_df = make_documents_df(
        spark, [(1, f"{generate_text(2000, 1, 'aa')} {generate_text(9000, 2, 'bb')}")]
    )
    assert predict_languages(mixed_df, languages).first().lang_pred == "bb"


def test_training_sample_is_bounded_and_ignores_duplicates(spark):
    rows = [(n, generate_text(200, n), "aa") for n in range(200)]
    baseline_model, model_with_duplicates = (
        fit_languages(
            make_documents_df(spark, training_rows), passages=8, passage_chars=50
        )[0]
        for training_rows in (rows, rows[::-1] + rows[:1] * 100)
    )
    assert baseline_model.sample_bytes <= 8 * 51
    assert np.array_equal(
        baseline_model.automaton.edges, model_with_duplicates.automaton.edges
    )


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(spark):
    same_text_df = make_documents_df(spark, [(1, "kalo mi", "y"), (2, "kalo mi", "x")])
    predictions_df = predict_languages(same_text_df, fit_languages(same_text_df))
    assert collect_rows(predictions_df.select("lang_pred", "score")) == [("x", 0.5)] * 2
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(same_text_df, max_languages=1)


def test_handles_edge_case_rows(odd_docs, languages):
    predictions_df = predict_languages(odd_docs, languages).filter(
        "doc_id IS NULL OR doc_id >= 0"
    )
    expected = [(n, "und") for n in range(4)] + [(n, "aa") for n in (4, 5, 5, 6, None)]
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"), [*expected, (7, "bb"), (7, "cc")]
    )
    assert [language.name for language in fit_languages(odd_docs)] == ["aa", "bb", "cc"]
    docs_df = odd_docs.filter("doc_id IS NULL OR doc_id >= 0")
    assert_same_rows(
        filter_by_language_confidence(docs_df, languages),
        docs_df.filter("doc_id IS NULL OR doc_id > 3"),
    )


def test_filters_out_unknown_script(spark, languages):
    assert filter_by_language_confidence(
        make_documents_df(spark, [(1, "これは作られた文です")]), languages
    ).isEmpty()


def test_predicts_undetermined_without_training_labels(spark, no_docs):
    unlabelled_df = make_documents_df(spark, [(1, "kalo")])
    assert fit_languages(no_docs) == fit_languages(unlabelled_df) == []
    assert collect_rows(predict_languages(unlabelled_df, [])) == [(1, "und", 0.0, 0.0)]
    assert predict_languages(no_docs, []).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_docs):
    rows = queries.language_id(spark, sample_dir).orderBy("doc_id").collect()
    is_held_out = [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in sample_docs
    ]
    assert [row.held_out for row in rows] == is_held_out
    is_correct = [
        row.lang_pred == doc["lang"] for row, doc in zip(rows, sample_docs, strict=True)
    ]
    assert np.mean(is_correct, where=is_held_out) >= 0.98
