"""Tests for character n-gram models and language identification on three synthetic languages."""

from collections import Counter

import numpy as np
import pytest

from rowtide.llm.batches import Ragged
from rowtide.llm.kneser_ney import (
    ORDER,
    surprisal_bits,
    character_ngrams,
    count_ngrams,
    estimate_models,
)
from rowtide.llm.language import fit_languages
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {"ka": "ka lo mi nu re", "kö": "kö lo mü sch re", "ди": "ди на ро ку"}
LABELED_TEXT_SCHEMA = "text string, lang string"


def kneser_ney_probability(texts, ngram):
    padded = [" " * (ORDER - 1) + text for text in texts]
    counts_by_order = [
        Counter(
            text[i : i + ORDER] for text in padded for i in range(len(text) - ORDER + 1)
        )
    ]
    while len(counts_by_order) < ORDER:
        counts_by_order.insert(
            0, Counter(longer_ngram[1:] for longer_ngram in counts_by_order[0])
        )
    probability = 2**-16
    for order, ngram_counts in enumerate(counts_by_order, start=1):
        count_of_counts = Counter(ngram_counts.values())
        discount = np.clip(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
            0.9,
        )
        if successor_counts := [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[-order:-1]
        ]:
            discounted_count = max(ngram_counts[ngram[-order:]] - discount, 0)
            probability = (
                discounted_count + discount * len(successor_counts) * probability
            ) / sum(successor_counts)
    return probability


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(n, 5 + n % 40, SYLLABLES[language]), language)
        for language in SYLLABLES
        for n in range(1500)
    ]
    rows += [
        (text, language) for text in EDGE_CASE_TEXTS for language in ("ka", None)
    ] + [(None, "mute")]
    return fit_languages(
        with_conflicting_columns(frame(spark, rows, LABELED_TEXT_SCHEMA))
    )


def identify_languages(identifier, texts):
    return identifier.identify_texts(Ragged.of_texts(texts)).to_pylist()


@pytest.mark.parametrize("max_grams", [1000, 12])
def test_probabilities_match_reference_and_sum_to_one_even_when_pruned(
    spark, max_grams
):
    texts = [generate_text(n, 12, "ka lo 黑 mi") for n in range(6)]
    counts = count_ngrams(
        frame(spark, [(0, text) for text in texts], "model int, text string")
    )
    (model,) = estimate_models(counts, max_grams).values()
    ngrams = character_ngrams(Ragged.of_texts(["kalo 黑mikq"])).values
    for ngram in ngrams:
        all_continuations = ngram >> 16 << 16 | np.arange(1 << 16, dtype=np.uint64)
        assert np.exp2(
            -surprisal_bits(all_continuations, [model])
        ).sum() == pytest.approx(1, abs=1e-5)
    assert all(len(table.hashes) <= max_grams for table in model.shares)
    if max_grams == 1000:
        expected = [
            kneser_ney_probability(texts, "   kalo 黑mikq"[i : i + ORDER])
            for i in range(10)
        ]
        assert np.exp2(-surprisal_bits(ngrams, [model])[0]) == pytest.approx(
            expected, rel=1e-4
        )


def test_identifies_unseen_texts_with_low_rejection_rate(identifier):
    assert identifier.languages == sorted(SYLLABLES)
    for language, syllables in SYLLABLES.items():
        predictions = identify_languages(
            identifier, [generate_text(n, 20, syllables) for n in range(5000, 5400)]
        )
        assert all(
            prediction["language"] == language and prediction["score"] > 0.9
            for prediction in predictions
        )
        assert sum(prediction["rejected"] for prediction in predictions) <= 20


def test_unknown_language_is_labeled_but_rejected(identifier):
    (prediction,) = identify_languages(
        identifier, ["These are words that none of the models was ever shown."]
    )
    assert prediction["language"] in SYLLABLES and prediction["rejected"]


def test_handles_edge_cases_and_long_text_starting_in_another_language(
    spark, identifier
):
    long_text = f"{generate_text(0, 2000, SYLLABLES['ди'])} {generate_text(0, 400_000, SYLLABLES['kö'])}"
    prediction_col = identifier.identify(spark, "text")
    actual = collect_ordered_by_id(
        documents(spark, [*EDGE_CASE_TEXTS, long_text]),
        prediction_col.language,
        prediction_col.score,
    )
    assert (
        actual[:4] == [("und", 0.0)] * 4
        and actual[6] == actual[7]
        and actual[8] == ("kö", 1.0)
    )
    assert all(
        language in SYLLABLES and 0 < score <= 1 for language, score in actual[4:]
    )
    assert collect_ordered_by_id(documents(spark, []), prediction_col) == []


@pytest.mark.parametrize(
    "names, expected", [([], ("und", 0.0)), (["b", "a"], ("a", 0.5))]
)
def test_handles_empty_training_set_and_tied_languages(spark, names, expected):
    model = fit_languages(
        frame(spark, [("same text", name) for name in names], LABELED_TEXT_SCHEMA)
    )
    (prediction,) = identify_languages(model, ["text"])
    assert (prediction["language"], prediction["score"]) == expected


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(
            frame(spark, [("x", "a"), ("y", "b")], LABELED_TEXT_SCHEMA), max_languages=1
        )
