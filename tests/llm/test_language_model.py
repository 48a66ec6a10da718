"""Tests for the GRU language model, using a reference loop, finite differences and held-out documents."""

import math
import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from courtside.llm import gru
from courtside.llm.language_model import fit_language_model, score_documents
from courtside.llm.learning import softmax
from tests.llm import brute_force
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

CLASSES, HIDDEN = 3, 4


def make_random_weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(np.ones((CLASSES, CLASSES)), HIDDEN, seed=0)
    return {
        name: 0.7 * rng.standard_normal(values.shape)
        for name, values in initial_weights.items()
    }


def make_sequential_text(seed):
    """Return a text in which each word is determined by the previous word."""
    return " ".join(f"w{(seed + step) % 23}" for step in range(60))


def test_batched_forward_pass_matches_sequential_reference():
    weights = make_random_weights()
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, CLASSES**2, size), gru.END_SYMBOL]
        for size in [0, 700, *rng.integers(0, 9, 500)]
    ]
    expected = []
    for symbols in sequences:
        state = np.zeros(HIDDEN)
        for prev_symbol, symbol in zip([gru.END_SYMBOL, *symbols], symbols):
            input_proj = np.split(
                weights["input"] @ weights["embedding"][prev_symbol]
                + weights["bias"][:, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            features, (class_id, member_id) = np.append(state, 1), divmod(
                symbol, CLASSES
            )
            class_probs, member_probs = (
                softmax(features @ layer)
                for layer in (weights["class"], weights["member"][class_id])
            )
            expected.append(math.log(class_probs[class_id] * member_probs[member_id]))
    assert gru.log_probabilities(weights, np.concatenate(sequences)) == pytest.approx(
        expected
    )


def test_gradients_match_finite_differences():
    weights = make_random_weights()
    rng = np.random.default_rng(2)
    window_args = (
        *rng.integers(CLASSES**2, size=(2, 7, 5)),
        rng.random((7, 5)) < 0.8,
        rng.uniform(-1, 1, (HIDDEN, 5)),
    )

    def loss(perturbed_weights):
        return -gru.Window(perturbed_weights, *window_args).log_probabilities().mean()

    gradients = gru.Window(weights, *window_args).gradients()
    for name, values in weights.items():
        step = 1e-6 * rng.standard_normal(values.shape)
        loss_delta = loss(weights | {name: values + step}) - loss(
            weights | {name: values - step}
        )
        assert (gradients[name] * step).sum() == pytest.approx(loss_delta / 2, rel=1e-5)


def test_counts_and_base_scores_are_exact_for_broadcast_and_long_tail_words(spark):
    train_rows = make_edge_case_rows() + [
        (n, generate_prose(n, 50, language))
        for n, language in enumerate([*LANGUAGES] * 10)
    ]
    rows = train_rows + [
        (-n, generate_prose(-n, 50) + " NEVER-seen") for n in range(1, 9)
    ]
    model = fit_language_model(
        with_colliding_columns(documents(spark, train_rows)), classes=4, head_words=100
    )
    scored = score_documents(
        with_colliding_columns(documents(spark, rows), "score"), model
    ).toArrow()

    n_train_tokens, unigram_scorer = brute_force.fit_unigram_scorer(
        text for _, text in train_rows
    )
    assert model.n_tokens == n_train_tokens
    assert_same_rows(
        collect_rows(scored.drop("score")),
        [(doc_id, *unigram_scorer(text)) for doc_id, text in rows],
    )
    assert all(-math.inf < score < 0 for (score,) in collect_rows(scored, "score"))


def test_gru_learns_word_order_and_beats_unigram_baseline_on_unseen_text(spark):
    model = fit_language_model(
        documents(
            spark, [(n, make_sequential_text(2 * (n % 11))) for n in range(900)], 2
        ),
        classes=8,
    )
    ordered = make_sequential_text(1)
    shuffled = " ".join(random.Random(0).sample(ordered.split(), 60))
    scored = sorted(
        collect_rows(
            score_documents(documents(spark, [(1, ordered), (2, shuffled)]), model)
        )
    )
    (*_, base_score, score), (*_, shuffled_base_score, shuffled_score) = scored
    assert base_score == pytest.approx(shuffled_base_score)
    assert shuffled_score < base_score < 3 * score


def test_first_token_probabilities_sum_to_one(spark):
    text = generate_prose("vocabulary", 300)
    model = fit_language_model(
        documents(spark, [(1, text)]), classes=4, epochs=0, head_words=20
    )
    vocabulary = sorted(set(brute_force.words(text, lower=True)))
    oov_words = [
        f"unseen{first}{second}" for first, second in product(ascii_lowercase, repeat=2)
    ]
    scored = score_documents(
        documents(spark, enumerate(["", *vocabulary, *oov_words])), model
    )
    end_prob, *word_probs = (
        10**score for _, score in sorted(collect_rows(scored, "doc_id", "score"))
    )
    # The untrained network ignores its hidden state. OOV words with the same suffix hash count as one event.
    event_probs = (
        word_probs[: len(vocabulary)]
        + list({float(f"{prob:.4g}") for prob in word_probs[len(vocabulary) :]}) * 2
    )
    assert end_prob + sum(event_probs) / end_prob == pytest.approx(1, abs=1e-4)


def test_model_fitted_on_empty_corpus_returns_finite_score(spark):
    scored = score_documents(
        documents(spark, [(1, "a b")]),
        fit_language_model(documents(spark, []), classes=4),
    )
    ((*counts, score),) = collect_rows(scored)
    assert counts == [1, 3, 0, pytest.approx(0)] and -math.inf < score < 0
