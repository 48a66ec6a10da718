"""Detect and redact credentials in document text.

Pattern matching generates candidates (see `secret_candidates`), and a character-level network (see `secret_network`)
scores each one in context. The network is trained on labelled findings. A holdout set is used to calibrate its
probabilities and select the decision threshold, which is lowered from 0.5 as needed to reach the target recall. The
scan itself is a single pass without a shuffle.
"""

from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import batch_udf, chunks, with_struct_fields
from courtside.llm.documents import (
    doc_id,
    seeded_fraction,
    get_unused_column_name,
    sanitized_text,
    replace_text,
)
from courtside.llm.learning import Weights, sigmoid
from courtside.llm.secret_candidates import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    KINDS,
    find_candidates,
)
from courtside.llm.secret_examples import generate_labelled_snippet
from courtside.llm.secret_network import ValueWithContext, predict_logits, train_network

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, probability: double, match_start: bigint>>"
_Span = tuple[str, int, int, float, int]
_MAX_TRAINING_VALUE_LENGTH = 512
# One-sided 95% quantile of the normal distribution.
_CONFIDENCE_Z = 1.645


class SecretScanner(NamedTuple):
    """Trained network weights, Platt scaling parameters, and the probability threshold for reporting a span."""

    weights: Weights
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, examples: list[ValueWithContext]) -> np.ndarray:
        return sigmoid(
            self.slope * predict_logits(self.weights, examples) + self.intercept
        )


def generate_seed_findings(
    docs: DataFrame,
    max_documents: int = 2000,
    num_snippets: int = 12_000,
    seed: int = 0,
) -> DataFrame:
    """Generate training rows in `FINDINGS_SCHEMA` for use when no reviewed findings exist.

    Assignments and access keys matched by the base rules in a random sample of at most `max_documents` are labelled as
    secrets. About `num_snippets` synthetic secrets and hard negatives are added, embedded in words from each document
    so that the network learns the corpus's typical context.
    """
    doc_count = docs.count()
    snippets_per_doc = -(-num_snippets // (min(doc_count, max_documents) + 1))
    randomized = docs.select(
        sanitized_text().alias("text"), seeded_fraction(seed, doc_id()).alias("draw")
    )
    sample = (
        randomized.filter(F.col("draw") * doc_count < 1.2 * max_documents)
        .orderBy("draw", "text")
        .limit(max_documents)
    )
    # Add one empty document so that training data is generated even if the corpus is empty.
    empty_doc = docs.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias("text"), F.lit(0.0).alias("draw")
    )

    def generate_findings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings = []
            for text, doc_seed in zip(
                batch["text"].to_pylist(), batch["draw"].to_pylist()
            ):
                positives = (
                    span
                    for span in find_candidates(text)
                    if KINDS[span.kind] in ("assign", "access")
                )
                findings += ((*span.in_context(text), True) for span in positives)
                rng, words = Random(doc_seed), [
                    word for word in text.split() if len(word) < CONTEXT_BEFORE
                ]
                findings += (
                    generate_labelled_snippet(
                        rng, rng.sample(words, min(len(words), 20))
                    )
                    for _ in range(snippets_per_doc)
                )
            yield pa.record_batch(
                list(map(pa.array, zip(*findings))),
                ["before", "value", "after", "is_secret"],
            )

    return sample.union(empty_doc).mapInArrow(generate_findings, FINDINGS_SCHEMA)


def fit_secret_scanner(
    findings: DataFrame,
    *,
    min_recall: float = 0.98,
    max_findings: int = 20_000,
    steps: int = 600,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on a random sample of at most `max_findings` distinct rows, holding out 20% for calibration.

    `findings` must match `FINDINGS_SCHEMA`. The threshold is the highest value, capped at 0.5, that achieves
    `min_recall` on the holdout set with 95% confidence. Rows with a missing value or label, or a value longer than
    512 characters, are ignored. Both classes must be present in each split.
    """
    valid_findings = findings.filter(
        F.isnotnull("is_secret")
        & F.length("value").between(1, _MAX_TRAINING_VALUE_LENGTH)
    ).select(
        F.right(F.coalesce("before", F.lit("")), F.lit(CONTEXT_BEFORE)).alias("before"),
        "value",
        F.left(F.coalesce("after", F.lit("")), F.lit(CONTEXT_AFTER)).alias("after"),
        "is_secret",
    )
    rows = (
        valid_findings.distinct()
        .orderBy(seeded_fraction(seed, *valid_findings.columns))
        .limit(max_findings)
        .collect()
    )
    examples = [row[:3] for row in rows]
    labels = np.array([row.is_secret for row in rows], np.float32)
    holdout_size = len(rows) // 5
    if len(set(labels[:holdout_size])) < 2 or len(set(labels[holdout_size:])) < 2:
        raise ValueError(
            "too few findings: training and calibration each need secret and harmless ones"
        )

    weights = train_network(examples[holdout_size:], labels[holdout_size:], steps, seed)
    logits = predict_logits(weights, examples[:holdout_size])
    labels = labels[:holdout_size]
    slope, intercept = _fit_platt_scaling(logits, labels)
    positive_probs = np.sort(sigmoid(slope * logits[labels == 1] + intercept))
    expected_misses = len(positive_probs) * (1 - min_recall)
    max_misses = max(
        0, int(expected_misses - _CONFIDENCE_Z * (expected_misses * min_recall) ** 0.5)
    )
    return SecretScanner(
        weights,
        slope,
        intercept,
        min(0.5, float(positive_probs[min(max_misses, len(positive_probs) - 1)])),
    )


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a `secrets` column containing the detected spans, ordered by start offset.

    Each span has a `kind`, `start`, `end` (code points, end exclusive), `probability` and `match_start`, the offset of
    the full match. For an assignment, `match_start` points to the key name and `start` to its value.

    Base rule matches are always included. Other candidates are included as `learned` if their probability is at least
    the scanner's threshold. Null or empty text has no spans. An existing `secrets` column is replaced; rows are
    otherwise unchanged.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        return (
            {"secrets": _detect_spans(texts.to_pylist(), scanner)}
            for texts in chunks(batches)
        )

    return with_struct_fields(
        docs, batch_udf(scan_batches, f"secrets {_SPANS_SCHEMA}")(sanitized_text())
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the spans that `scan_secrets` detects in `text` with `mask`.

    Overlapping or adjacent spans share one mask. All rows and columns are preserved, and null text stays null.
    """

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for texts in (chunk.to_pylist() for chunk in chunks(batches)):
            yield {
                "text": [
                    _mask_spans(text, spans, mask)
                    for text, spans in zip(texts, _detect_spans(texts, scanner))
                ]
            }

    redacted_col = get_unused_column_name(docs, "redacted")
    with_redacted = docs.withColumn(
        redacted_col, batch_udf(redact_batches, "text string")(sanitized_text())
    )
    return replace_text(with_redacted, F.col(redacted_col)["text"]).drop(redacted_col)


def format_spans(spans: Column) -> Column:
    """Format the spans' full matches as comma-separated `kind:start:end` entries, sorted by start and then kind."""

    def to_sortable_entry(span: Column, index: Column) -> Column:
        text = F.concat_ws(":", span.kind, span.match_start, span.end).alias("text")
        return F.struct(
            span.match_start,
            F.array_position(F.lit(list(KINDS)), span.kind),
            index,
            text,
        )

    return F.array_join(F.sort_array(F.transform(spans, to_sortable_entry)).text, ",")


def _detect_spans(texts: list[str], scanner: SecretScanner) -> list[list[_Span]]:
    candidates = [
        (row_idx, candidate)
        for row_idx, text in enumerate(texts)
        for candidate in find_candidates(text)
    ]
    probs = scanner.probabilities(
        [candidate.in_context(texts[row_idx]) for row_idx, candidate in candidates]
    )
    spans = [[] for _ in texts]
    for (row_idx, candidate), prob in zip(candidates, probs.tolist()):
        if candidate.is_base or prob >= scanner.threshold:
            spans[row_idx].append(
                (
                    KINDS[candidate.kind],
                    candidate.start,
                    candidate.end,
                    prob,
                    candidate.match_start,
                )
            )
    return spans


def _mask_spans(text: str, spans: list[_Span], mask: str) -> str | None:
    parts, offset = [], 0
    for _, start, end, *_ in spans:
        if start > offset or not parts:
            parts += [text[offset:start], mask]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]]) if spans else None


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of the labels on the logits using Platt's smoothed targets and Newton's method."""
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs, params = np.column_stack([logits, np.ones(len(logits))]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        ).sum()

    while True:
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        best_params = min(
            (params + step / 2**halvings for halvings in range(10)), key=log_loss
        )
        if not log_loss(best_params) < log_loss(params) - 1e-9:
            return float(params[0]), float(params[1])
        params = best_params
