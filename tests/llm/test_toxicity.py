"""Tests for the toxicity classifier, using synthetic toxic and non-toxic sentences."""

import random

import pytest

from rowtide.llm.batches import Ragged
from rowtide.llm.identity_terms import IDENTITY_TERMS, TermSwapper
from rowtide.llm.toxicity import fit_toxicity
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "clown", "loser"]
TARGETS = ["gay", "muslim"]


def scores(model, texts):
    return model.score_texts(Ragged.of_texts(texts)).to_pylist()


def test_swapper_selects_sentences_with_identity_terms_and_swaps_within_category():
    swapper = TermSwapper(["woman man", "deaf blind"])
    mentions = swapper.mentions("A Woman came. Many left! The man is deaf")
    assert swapper.swap(mentions, 0) == "A man came. The woman is blind"
    assert all(TermSwapper(IDENTITY_TERMS).swap(term, 1) != term for term in TARGETS)


def test_counterfactual_penalty_reduces_identity_bias_and_still_flags_insults(spark):
    """Two identity terms occur only in toxic examples, so the baseline model scores them as toxic."""
    rng = random.Random(0)
    toxic_texts = [
        f"{generate_text(n, 6)} {rng.choice(TARGETS)} {rng.choice(INSULTS)}"
        for n in range(150)
    ]
    toxic_texts += [
        f"{generate_text(n, 6)} {rng.choice(TARGETS)} {n}veiled" for n in range(10)
    ]
    docs_df = documents(spark, toxic_texts + [generate_text(-n, 8) for n in range(440)])
    labels_df = frame(
        spark, [(n, int(n < len(toxic_texts))) for n in range(600)], LABEL_SCHEMA
    )
    baseline_model, debiased_model = (
        fit_toxicity(docs_df, labels_df, counterfactual_weight=weight)
        for weight in (0, 1)
    )

    neutral_texts = [f"My neighbour is {group}." for group in TARGETS]
    assert (
        min(scores(baseline_model, neutral_texts))
        > 0.5
        > 0.1
        > max(scores(debiased_model, neutral_texts))
    )
    insults = [
        f"You {group} {insult}!"
        for group in ("gay", "christian", "")
        for insult in INSULTS
    ]
    assert min(scores(debiased_model, insults)) > 0.5
    assert (
        abs(
            scores(debiased_model, neutral_texts)[0]
            - scores(debiased_model, ["My neighbour is straight."])[0]
        )
        < 0.01
    )


def test_handles_edge_cases_and_insult_at_end_of_long_text(spark):
    texts = [generate_text(n, 10) + " idiot" * (n % 4 == 0) for n in range(200)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [(0, 0), (None, 1), (1, None), (200, 0), (201, 7), (999, 1)]
    docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS, f"{'so ' * 300_000}IDIOT"])
    model = fit_toxicity(
        docs_df.union(docs_df), frame(spark, labels, LABEL_SCHEMA), max_examples=150
    )
    actual_scores = collect_ordered_by_id(docs_df, model.score("text"))
    expected = (
        [n % 4 == 0 for n in range(200)] + [False] * len(EDGE_CASE_TEXTS) + [True]
    )
    assert [score >= 0.5 for score in actual_scores] == expected and actual_scores[
        200
    ] == actual_scores[201] > 0
    non_toxic_df = model.drop_toxic(docs_df)
    assert (
        non_toxic_df.columns == docs_df.columns
        and non_toxic_df.count() == expected.count(False)
    )


@pytest.mark.parametrize(
    "texts, labels", [([], []), (["a", None], []), (["a", "b"], [(0, 0)])]
)
def test_drops_no_rows_when_trained_without_toxic_examples(spark, texts, labels):
    docs_df = documents(spark, texts)
    assert fit_toxicity(docs_df, frame(spark, labels, LABEL_SCHEMA)).drop_toxic(
        docs_df
    ).count() == len(texts)
