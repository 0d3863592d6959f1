"""Test language identification: cross-parsing against brute force, and held-out accuracy."""

from math import log2

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rangeloom.llm.corpus import read_corpus_table
from rangeloom.llm.language import (
    LanguageModel,
    count_phrases,
    identify_languages,
    filter_by_language_score,
    normalize,
    suffix_automaton,
)
from rangeloom.llm.queries import languages
from tests.llm.support import (
    SYLLABLES,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(lang, generate_text(n, 30, lang)) for lang in SYLLABLES for n in range(30)]
    rows += [(None, generate_text(0, 30)), ("north", None), ("digits", "123")] + [
        rows[0]
    ] * 200
    return make_df(spark, rows, "lang string, text string")


def reference_phrases(text, reference):
    num_phrases, phrase = 0, b""
    for symbol in normalize(pa.array([text]))[0].tobytes():
        phrase += bytes([symbol])
        if phrase not in reference:
            num_phrases, phrase = num_phrases + 1, b""
    return num_phrases


@settings(deadline=None)
@given(
    st.text("abc ", min_size=1, max_size=60),
    st.text("abcé ,", max_size=30),
    st.integers(1, 99),
)
@example("a" * 700, "a" * 30, 300)
@example("aaaaaa", "a" * 30, 300)
def test_phrases_are_longest_matches(reference, text, repeats):
    texts = ["other", text * repeats, "abc" * 200]
    counts = count_phrases(
        *normalize(pa.array(texts)), [suffix_automaton(reference.encode())]
    )
    assert counts[:, 0].tolist() == [
        reference_phrases(doc, reference.encode()) for doc in texts
    ]


def test_predictions_match_reference_parser_and_break_ties_by_name(spark, labelled):
    references = LanguageModel.fit(labelled).references
    references = {**references, "twin of north": references["north"]}
    texts = [
        f"{generate_text(-n, 60)} {generate_text(-n, 8 * n, 'south')}"
        for n in range(1, 16)
    ]

    def cost_in_bits(text, lang):
        return reference_phrases(text, references[lang]) * (
            log2(len(references[lang]) + 1) + 8
        )

    expected = [
        min(sorted(references), key=lambda lang: cost_in_bits(text, lang))
        for text in texts
    ]
    predictions_df = identify_languages(
        make_corpus_df(spark, enumerate(texts)), LanguageModel(references)
    )
    assert [row.lang_pred for row in predictions_df.collect()] == expected
    assert set(expected) == {"north", "south"}


def test_fit_samples_whole_texts_until_byte_budget_is_reached(spark):
    long_text = generate_text("long", 900)
    short_texts = [generate_text(n, 10, "south") for n in range(50)]
    rows = [("one", long_text), *(("many", text) for text in short_texts)]
    train_df = make_df(spark, rows, "lang string, text string")
    references = LanguageModel.fit(train_df, bytes_per_language=1000).references
    assert references["one"].decode() == f"{long_text} "
    sampled_texts = [
        text for text in short_texts if text.encode() in references["many"]
    ]
    assert len(" ".join(sampled_texts).encode()) + 1 == len(references["many"]) < 1200


def test_edge_case_rows(spark, labelled):
    model = LanguageModel.fit(labelled)
    rows = make_edge_case_rows() + [
        (10, generate_text("new", 6, "south").upper()),
        (11, generate_text("new", 3, "east")),
    ]
    docs_df = make_corpus_df(spark, rows)
    predictions = identify_languages(docs_df, model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    predicted_langs = [row.lang_pred for row in predictions]
    assert predicted_langs[:11] == ["und"] * 4 + ["north"] * 5 + ["und", "north"]
    assert predicted_langs[-2:] == ["south", "east"] and set(
        predicted_langs[11:]
    ) <= set(SYLLABLES)
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und")
        for _, lang, score in predictions
    )
    filtered_df = filter_by_language_score(docs_df, model, 0.9)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [
        r.doc_id for r in predictions if r.score >= 0.9
    ]
    assert identify_languages(make_corpus_df(spark, []), model).count() == 0


def test_unknown_language_scores_low_and_is_filtered_out(spark, labelled):
    unknown_texts = [
        "日本語のテキストです。" * 400,
        "ελληνικό κείμενο " * 3,
        "wqw xjxw qqwx " * 300,
    ]
    known_texts = [
        generate_text("new", 200),
        generate_text("new", 4),
        f"{generate_text('new', 60)} 日本語 😀",
    ]
    docs_df = make_corpus_df(spark, enumerate(unknown_texts + known_texts))
    for model in map(LanguageModel.fit, (labelled, labelled.where("lang = 'north'"))):
        predictions = identify_languages(docs_df, model).collect()
        assert all(
            row.lang_pred in SYLLABLES and 0 < row.score < 0.01
            for row in predictions[:3]
        )
        assert [
            row.text for row in filter_by_language_score(docs_df, model).collect()
        ] == known_texts


def test_empty_training_set_predicts_undetermined(spark, labelled):
    model = LanguageModel.fit(labelled.limit(0))
    docs_df = make_corpus_df(spark, [(1, "text"), (2, "12")])
    assert identify_languages(docs_df, model).collect() == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert filter_by_language_score(docs_df, model).count() == 1
    with pytest.raises(ValueError):
        LanguageModel.fit(labelled, max_languages=2)


def test_held_out_accuracy(spark, medium_dir):
    ground_truth_df = read_corpus_table(spark, medium_dir, "documents")
    held_out = (
        languages(spark, medium_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 250
    assert sum(row.lang == row.lang_pred for row in held_out) > 0.97 * len(held_out)
