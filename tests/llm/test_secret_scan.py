"""Tests for secret scanning. All credentials in this file are synthetic test data."""

import random
import string
import uuid

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtside.llm import secret_network
from courtside.llm.secret_candidates import KINDS, find_candidates
from courtside.llm.secret_examples import generate_labelled_snippet
from courtside.llm.secret_scan import (
    FINDINGS_SCHEMA,
    fit_secret_scanner,
    format_spans,
    redact_secrets,
    scan_secrets,
    generate_seed_findings,
)
from courtside.operators.frames import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

TEXT_FRAGMENTS = "token TOKEN api_key apikey Passwd secret ſecret toKen = : \" ' abc abcdef AKIA 0123456789 ABCDEFGH é 🏀 . \n"


def make_random_text(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_secret_scanner(
        generate_seed_findings(
            documents(
                spark,
                [(n, generate_prose(n, 80)) for n in range(40)] + make_edge_case_rows(),
            )
        )
    )


@given(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS.split(" "), " "]), max_size=30).map(
        "".join
    )
)
def test_base_spans_match_reference_regexes(text):
    actual = [
        (KINDS[span.kind], span.start, span.end)
        for span in find_candidates(text)
        if span.is_base
    ]
    assert actual == brute_force.find_reference_secrets(text)


def test_match_below_min_length_still_consumes_input():
    assert not any(span.is_base for span in find_candidates("secret:token : abcdefgh"))


def test_scan_returns_base_spans_for_every_row_without_shuffle(spark, scanner):
    hex_digits = "0123456789abcdef" * 2
    rows = make_edge_case_rows() + [
        (1, f'🏀 Token = "{hex_digits}" AKIA{"7" * 24}'),
        (2, f"{generate_prose(2, 50_000)} password:hunter22"),
    ]
    docs = with_colliding_columns(documents(spark, rows), "secrets")
    actual = collect_rows(scan_secrets(docs, scanner), "doc_id", "text", "secrets")

    assert_same_rows([row[:2] for row in actual], rows)
    for _, text, spans in actual:
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans
        ] == brute_force.find_reference_secrets(text)
    assert "Exchange" not in get_executed_plan(
        scan_secrets(create_small_dataframe(spark, [("a",)], "text string"), scanner)
    )


def test_formatted_assignment_span_starts_at_key_name(spark, scanner):
    texts = [f'🏀 Token = "{"0f" * 12}"', f"api_key:AKIA{'7' * 16} secret=short", None]
    scanned = scan_secrets(documents(spark, list(enumerate(texts))), scanner)
    actual = collect_rows(
        scanned.select("doc_id", format_spans(scanned.secrets).alias("spans"))
    )
    assert sorted(actual) == [
        (0, "assign:2:35,hex:11:35"),
        (1, "assign:0:28,access:8:28"),
        (2, ""),
    ]


def test_classifier_detects_secrets_missed_by_rules_and_uses_context(spark, scanner):
    ambiguous_value = make_random_text(1, 32, string.ascii_uppercase + string.digits)
    secrets = {
        "use {} to push": f"ghp_{make_random_text(2, 36)}",
        "Authorization: Bearer {}\n": make_random_text(3, 40),
        "mysql://admin:{}@db.example.com": "q7!Lm2#xPz9w",
        'private_key = "{}"': ambiguous_value,
        "signing_key: {}": make_random_text(4, 5000),
    }
    benign_texts = [
        f'request_id = "{ambiguous_value}"',
        f"see {uuid.UUID(int=random.Random(5).getrandbits(128), version=4)} there",
    ]
    benign_texts += [
        "card 4925377718832302 ends",
        "write to ann.58@mail7.example.com",
        "call getCustomerByOrderId now",
    ]
    texts = [
        template.format(value) for template, value in secrets.items()
    ] + benign_texts

    spans_by_text = dict(
        collect_rows(
            scan_secrets(documents(spark, list(enumerate(texts))), scanner),
            "text",
            "secrets",
        )
    )
    detected = [
        [text[span["start"] : span["end"]] for span in spans_by_text[text]]
        for text in texts
    ]
    assert detected == [[value] for value in secrets.values()] + [[]] * len(
        benign_texts
    )


def test_recall_precision_and_calibration_on_held_out_findings(scanner):
    rng = random.Random(99)
    findings = [
        generate_labelled_snippet(rng, generate_prose(-n, 20).split())
        for n in range(4000)
    ]
    labels = np.array([finding[3] for finding in findings])
    probs = scanner.probabilities([finding[:3] for finding in findings])
    flagged = probs >= scanner.threshold
    assert flagged[labels].mean() >= 0.98
    assert labels[flagged].mean() >= 0.95
    for bin_mask in (probs < 0.5, probs >= 0.5):
        assert probs[bin_mask].mean() == pytest.approx(
            labels[bin_mask].mean(), abs=0.015
        )


def test_threshold_is_lowered_to_meet_min_recall_on_noisy_labels(spark):
    rng = random.Random(1)
    keys = rng.choices([("key=", 0.9), ("id=", 0.2)], k=4000)
    rows = [
        (key, make_random_text(n, 12), None, rng.random() < prob)
        for n, (key, prob) in enumerate(keys)
    ]
    findings = create_small_dataframe(
        spark,
        rows[:3000] + [(None, None, None, True), ("a", "b", "c", None)],
        FINDINGS_SCHEMA,
    )
    high_recall_scanner, low_recall_scanner = (
        fit_secret_scanner(findings, min_recall=recall, steps=60)
        for recall in (0.95, 0.5)
    )
    held_out_secrets = [
        (key, value, "") for key, value, _, is_secret in rows[3000:] if is_secret
    ]
    assert high_recall_scanner.threshold < low_recall_scanner.threshold == 0.5
    assert (
        high_recall_scanner.probabilities(held_out_secrets)
        >= high_recall_scanner.threshold
    ).mean() >= 0.93
    with pytest.raises(ValueError, match="too few"):
        fit_secret_scanner(findings.filter("is_secret"))


def test_redaction_masks_merged_spans_and_preserves_other_data(spark, scanner):
    raw_text = f'é token="{"ab12" * 8}" and AKIA{"X" * 16}.'
    masked_text = 'é token="[REDACTED]" and [REDACTED].'
    input_docs, expected_docs = (
        with_colliding_columns(documents(spark, [*make_edge_case_rows(), (1, text)]))
        for text in (raw_text, masked_text)
    )
    redacted = redact_secrets(input_docs, scanner)
    assert redacted.dtypes == input_docs.dtypes
    assert_same_rows(collect_rows(redacted), collect_rows(expected_docs))


def test_gradients_match_finite_differences():
    examples = [("key = ", "aB3xY9", " and"), ("", "order_123" * 9, "")]
    labels = np.array([1.0, 0.0])
    trained_weights = secret_network.train_network(examples, labels, steps=2, seed=0)
    weights = {name: values.astype(float) for name, values in trained_weights.items()}
    codes = np.random.default_rng(0).integers(256, size=(2, 30))

    def loss(perturbed_weights):
        logits = secret_network.ForwardPass(perturbed_weights, codes).logits
        return (np.logaddexp(0, logits) - labels * logits).mean()

    for name, gradient in (
        secret_network.ForwardPass(weights, codes).gradients(labels).items()
    ):
        step = 1e-7 * np.random.default_rng(1).standard_normal(gradient.shape)
        loss_delta = loss(weights | {name: weights[name] + step}) - loss(
            weights | {name: weights[name] - step}
        )
        assert (gradient * step).sum() == pytest.approx(loss_delta / 2, rel=1e-4)
