"""Tests for cross-parsing against substring search and language ID against held-out labels."""

import random

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.arrays import Ragged
from airtally.llm.automaton import SEGMENT_BYTES, Segments, SuffixAutomaton
from airtally.llm.language import fit_languages, identify_language, filter_by_language
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import collect_sorted_rows, read_table_rows

LETTERS = {"aa": "abcde", "el": "αβγδε", "zz": "vwxyz"}


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while (
            end < len(text)
            and end % SEGMENT_BYTES
            and text[start : end + 1] in reference
        ):
            end += 1
        count, start = count + 1, end
    return count


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    labelled_rows = [
        (1, generate_text(rng, 80, LETTERS[lang]), lang)
        for lang in LETTERS
        for _ in range(5)
    ]
    invalid_rows = [(None, "abc", None), (2, None, "null"), (3, "123", "digits")]
    return fit_languages(
        make_documents_df(spark, labelled_rows + invalid_rows, lang="string")
    )


@pytest.mark.parametrize("known_bytes", [0, 1, 30, 3000])
def test_automaton_phrase_counts_match_greedy_substring_search(known_bytes):
    rng = random.Random(known_bytes)
    reference = bytes(rng.choices(b"ab\xff", k=known_bytes))
    texts = [
        reference,
        *(bytes(rng.choices(b"aaabbb\xffq", k=n)) for n in (0, 1, 255, 256, 257, 900)),
    ]
    ragged_texts = Ragged.of(
        np.frombuffer(b"".join(texts), np.uint8), np.array(list(map(len, texts)))
    )
    automaton = SuffixAutomaton.of(reference)
    phrase_counts = automaton.count_phrases(Segments.of(ragged_texts)).tolist()
    assert phrase_counts == [
        count_phrases_brute_force(text, reference) for text in texts
    ]
    assert len(automaton.targets) <= 3 * known_bytes


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(3)
    cases = {
        None: "und",
        "": "und",
        "12 + 3 — 😀": "und",
        "ΑΒΓ ΔΕ!": "el",
        f"{generate_text(rng, 5000, 'abcde')} {generate_text(rng, 50_000, 'vwxyz')}": "zz",
    }
    docs = make_documents_df(
        spark, [(None, text, 1) for text in [*cases, *cases]], language="int"
    )
    predictions = collect_sorted_rows(
        identify_language(docs, model), "text", "language.lang", "language.score"
    )
    assert list(model.automata) == list(LETTERS)
    assert len(predictions) == 2 * len(cases)
    for text, lang, score in predictions:
        assert (lang, round(score, 3)) == (cases[text], lang != "und")
    assert identify_language(docs.limit(0), model).isEmpty()


def test_tie_resolves_to_first_language_and_is_filtered_as_low_confidence(spark):
    docs = make_documents_df(
        spark, [(1, "same words", "b"), (2, "same words", "a")], lang="string"
    )
    ambiguous_model = fit_languages(docs)
    assert (
        collect_sorted_rows(identify_language(docs, ambiguous_model), "language.*")
        == [("a", 0.5)] * 2
    )
    assert filter_by_language(docs, ambiguous_model).isEmpty()


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = make_documents_df(
        spark, [(1, "abc dea", "x"), (2, "xyz", "y"), (3, None, "z")], score="string"
    )
    assert collect_sorted_rows(
        filter_by_language(docs, model, min_score=0), "doc_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(filter_by_language(docs, model, languages=["zz"])) == [
        (2, "xyz", "y")
    ]


def test_unseen_script_gets_known_language_with_near_zero_confidence(spark, model):
    docs = make_documents_df(spark, [(1, "это выдуманный текст")])
    ((lang, score),) = collect_sorted_rows(identify_language(docs, model), "language.*")
    assert lang in LETTERS and score < 1e-6
    assert filter_by_language(docs, model).isEmpty()


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, [(1, "abc", None)], lang="string")
    assert collect_sorted_rows(
        identify_language(docs, fit_languages(docs)), "language.*"
    ) == [("und", 0.0)]


def test_training_sample_is_bounded_and_not_dominated_by_duplicates(spark):
    rng = random.Random(4)
    texts = ["qqq"] * 3000 + [generate_text(rng, 50, "abcde") for _ in range(300)]
    docs = make_documents_df(spark, [(1, text, "aa") for text in texts], lang="string")
    fitted_model = fit_languages(docs, sample_docs=20, sample_chars=1000)
    assert 900 < fitted_model.automata["aa"].length <= 1020
    with pytest.raises(ValueError, match="more than 5 languages"):
        fit_languages(docs, lang_col="text", max_languages=5)


def test_document_languages_query_predicts_held_out_labels(spark, corpus_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(corpus_dir, "documents")
    }
    predictions = queries.document_languages(spark, corpus_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels) and 0.25 < len(is_correct) / len(labels) < 0.4
    )
    assert np.mean(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in predictions)
