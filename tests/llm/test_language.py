"""Tests for character n-gram models: synthetic languages and held-out accuracy on a stored corpus."""

import numpy as np
import pytest

from tallytree.llm import queries
from tallytree.llm.language import identify_language, train_language_models
from tests.llm.corpora import CONFLICTING_COLUMNS, create_corpus_df, generate_text

SYLLABLES = {"one": "ka lo mi ru ta", "two": "ak ol im ur at", "три": "жи ло ма ру"}


@pytest.fixture(scope="module", params=[1_000_000, 300], ids=["whole", "pruned"])
def models(spark, request):
    rows = [
        (None, generate_text(seed, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(400)
    ]
    rows += [(1, None, "one"), (2, "12345", "digits"), (3, "unlabelled", None), rows[0]]
    trained = train_language_models(
        create_corpus_df(spark, rows, ", lang string"), max_grams=request.param
    )
    assert (
        sum(len(model.weights.hashes) for model in trained.models.values())
        <= request.param
    )
    return trained


@pytest.mark.parametrize("context", [" ka", "kal", "qqq", "жил"])
def test_probabilities_sum_to_one(models, context):
    ngrams = np.array(
        [[*map(ord, context), code_point] for code_point in range(1 << 16)], np.uint32
    )
    assert [probs.sum() for probs in models.probabilities(ngrams)] == pytest.approx(
        [1] * 3, abs=1e-5
    )


def test_identifies_known_languages_and_rejects_unknown(spark, models):
    cases = [
        (generate_text(-1, 300, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
    ] * 2
    cases += [
        (generate_text(-2, 200_000, SYLLABLES["two"]), "two"),
        (generate_text(1, 40, "xy zw qe"), "und"),
    ]
    cases += [(None, "und"), ("", "und"), ("12 + 3 \u0301", "und")]
    docs_df = create_corpus_df(
        spark, [(None, text, 0) for text, _ in cases], ", language int"
    )
    actual = identify_language(docs_df, models).collect()
    assert [row.language for row in actual] == [lang for _, lang in cases]
    assert (
        actual[-4].best_language in SYLLABLES
        and actual[-4].confidence < 0.1 < actual[0].confidence
    )
    assert [(row.best_language, row.confidence) for row in actual[-3:]] == [
        ("und", 0)
    ] * 3
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def test_prunes_only_excess_ngrams_from_largest_models(spark):
    # Synthetic languages with 3, 16 and 27 equally frequent characters, including the space.
    texts = {
        "small": "ab",
        "medium": "abcdefghijklmno",
        "large": "abcdefghijklmnopqrstuvwxyz",
    }
    docs_df = create_corpus_df(
        spark, [(None, text, lang) for lang, text in texts.items()], ", lang string"
    )
    for max_grams, expected in [
        (46, [3, 16, 27]),
        (40, [3, 16, 21]),
        (23, [3, 10, 10]),
    ]:
        trained = train_language_models(docs_df, order=1, max_grams=max_grams).models
        sizes = {lang: len(model.weights.hashes) for lang, model in trained.items()}
        assert sizes == dict(zip(texts, expected))


def test_language_is_undetermined_without_training_data(spark):
    empty_df = create_corpus_df(spark, [], ", lang string")
    empty_models = train_language_models(empty_df)
    assert (
        identify_language(create_corpus_df(spark, [(1, "text")]), empty_models)
        .first()
        .language
        == "und"
    )
    assert identify_language(empty_df, empty_models).count() == 0


def test_held_out_accuracy_exceeds_95_percent(spark, medium_dir):
    docs_df = queries.documents(spark, medium_dir)
    rows = (
        queries.predicted_languages(spark, medium_dir).join(docs_df, "doc_id").collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) > 0.95 * len(is_correct) > 0
    assert all(0 <= row.score <= 1 for row in rows)
