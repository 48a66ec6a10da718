"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

Subwords are the byte n-grams (n = 2 to 4) of a word padded with a space on each side. The model is trained by
stochastic gradient descent on a bounded sample of labelled documents. It uses passages of one to a few dozen words,
because short texts are the hardest to classify. A fifth of the sample is held out for calibration: the logits are
scaled by a power of the text length so that confidence matches accuracy, and two thresholds determine when a
prediction is rejected.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.batches import (
    batch_udf,
    sizes_to_offsets,
    chunks,
    concat_ranges,
    get_byte_buffer,
    dictionary_encode_words,
    sum_segments,
    with_struct_fields,
)
from courtside.llm.documents import seeded_fraction, sanitized_text
from courtside.llm.learning import init_random_weights, softmax
from courtside.operators.frames import create_small_dataframe

UNDETERMINED = "und"

_BUCKET_BITS = 18
_MAX_SUBWORD_LENGTH = 4
_MAX_LANGUAGES = 2000
_BATCH = 32
_LONGEST_PASSAGE = 32
_LEARNING_RATE = 1.0
_CALIBRATION_PASSAGES = 3000
_LONGEST_CALIBRATION_PASSAGE = 128


class LanguageIdentifier(NamedTuple):
    """A fitted model. `embeddings` has shape (dimension, bucket), and `is_seen` marks the buckets seen in training."""

    languages: list[str]
    embeddings: np.ndarray
    classifier: np.ndarray
    is_seen: np.ndarray
    scale: float = 1.0
    length_power: float = 0.0
    min_confidence: float = 0.0
    min_familiarity: float = 0.0

    def logits(self, totals: np.ndarray) -> np.ndarray:
        """Compute logits from one column per text: its embedding sum, seen subword count and total subword count."""
        n_subwords = np.maximum(totals[-1], 1)
        return (
            totals[:-2] * (self.scale * n_subwords ** (self.length_power - 1))
        ).T @ self.classifier


def fit_language_identifier(
    docs_df: DataFrame,
    label_col: str = "lang",
    *,
    sample_bytes: int = 4_000_000,
    embedding_dim: int = 16,
    passages_per_language: int = 10_000,
    target_precision: float = 0.99,
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit a model on `text` and `label_col`, using a random sample of whole documents totalling about `sample_bytes`.

    Each language gets an equal share of the byte budget, plus at most one document. Rows with a null label or no
    letters are ignored. Rejection is calibrated so that the accepted held-out passages reach `target_precision`.
    """
    sample = _sample_balanced_by_language(docs_df, label_col, sample_bytes, seed)
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((embedding_dim, 1 << _BUCKET_BITS), np.float32)
    classifier = init_random_weights(rng, 1.0, embedding_dim, len(languages))
    model = LanguageIdentifier(
        languages.tolist(), embeddings, classifier, np.zeros(1 << _BUCKET_BITS, bool)
    )
    if not len(languages):
        return model

    features = _SubwordFeatures(sample["text"].combine_chunks())
    rows_by_language = [
        np.flatnonzero(labels == language) for language in range(len(languages))
    ]
    train_sampler = _PassageSampler(
        features, [np.delete(rows, np.s_[4::5]) for rows in rows_by_language], rng
    )
    holdout_sampler = _PassageSampler(
        features,
        [rows[4::5] if len(rows) > 4 else rows for rows in rows_by_language],
        rng,
    )

    n_steps = passages_per_language * len(languages) // _BATCH
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, n_steps, endpoint=False
    ).tolist():
        targets, buckets, offsets = train_sampler.draw(_BATCH, _LONGEST_PASSAGE)
        subword_counts = np.diff(offsets)
        mean_embeddings = (
            np.add.reduceat(embeddings.take(buckets, axis=1), offsets[:-1], axis=1)
            / subword_counts
        )
        grad_logits = softmax(mean_embeddings.T @ classifier)
        grad_logits[np.arange(_BATCH), targets] -= 1
        updates = (learning_rate * classifier @ grad_logits.T / subword_counts).astype(
            np.float32
        )
        classifier -= learning_rate / _BATCH * mean_embeddings @ grad_logits
        for embedding_row, update in zip(embeddings, updates):
            np.subtract.at(embedding_row, buckets, np.repeat(update, subword_counts))
        model.is_seen[buckets] = True

    # The classifier's rank is at most the number of languages, so drop the other dimensions to save memory and compute.
    basis, classifier = np.linalg.qr(classifier)
    return _calibrate(
        model._replace(embeddings=basis.T @ embeddings, classifier=classifier),
        holdout_sampler,
        target_precision,
    )


def identify_languages(docs_df: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `accepted`, using only the full `text`. No shuffle.

    A prediction is rejected if its confidence is low, or if too few of the text's subwords were seen in training, as
    with an unseen script. A text that is null or has no letters gets `und` with score 0, as does every text if the
    model had no training data. Ties go to the language that sorts first. Rows are otherwise unchanged.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        labels = pa.array([*model.languages, UNDETERMINED])
        for texts in chunks(batches):
            features = _SubwordFeatures(texts)
            word_totals = _totals(model, features.buckets, features.word_bounds)
            totals = np.array(
                [
                    sum_segments(
                        row.astype(np.float64)[features.tokens], features.text_bounds
                    )
                    for row in word_totals
                ]
            )
            probs = (
                softmax(model.logits(totals))
                if model.languages
                else np.zeros((len(texts), 1))
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            score = probs.max(axis=1) * has_letter
            has_min_coverage = totals[-2] >= model.min_familiarity * totals[-1]
            yield {
                "lang_pred": labels.take(
                    np.where(has_letter, probs.argmax(axis=1), len(model.languages))
                ),
                "score": score,
                "accepted": (score > model.min_confidence) & has_min_coverage,
            }

    return with_struct_fields(
        docs_df,
        batch_udf(predict_batches, "lang_pred string, score double, accepted boolean")(
            sanitized_text()
        ),
    )


class _SubwordFeatures:
    """The dictionary-encoded words of a batch of texts, with the hashed subwords of each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.tokens, self.text_bounds = dictionary_encode_words(texts)
        space = pa.scalar(" ", words.type)
        data, offsets = get_byte_buffer(
            pc.binary_join_element_wise(space, space, pc.utf8_lower(words))
        )
        remaining_bytes = (
            (np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)))
            .clip(max=255)
            .astype(np.uint8)
        )
        ngram_sizes = np.arange(2, _MAX_SUBWORD_LENGTH + 1, dtype=np.uint8)
        padded = np.append(data, np.zeros(_MAX_SUBWORD_LENGTH, np.uint8))
        packed = data.astype(np.uint32)
        buckets = np.empty((len(data), len(ngram_sizes)), np.uint32)
        for column, size in enumerate(ngram_sizes.tolist()):
            packed = packed << 8 | padded[size - 1 : size - 1 + len(data)]
            buckets[:, column] = packed * np.uint32(2_654_435_761) >> (
                32 - _BUCKET_BITS
            )
        self.buckets = buckets[remaining_bytes[:, None] >= ngram_sizes]
        self.word_bounds = sizes_to_offsets(
            np.maximum(np.diff(offsets)[:, None] - ngram_sizes + 1, 0).sum(axis=1)
        )


class _PassageSampler:
    """Samples random passages from the given documents, with equally likely languages and log-uniform lengths."""

    def __init__(
        self,
        features: _SubwordFeatures,
        rows_by_language: list[np.ndarray],
        rng: np.random.Generator,
    ) -> None:
        self._corpus, self._rng = features, rng
        self._rows = np.concatenate(rows_by_language)
        self._bounds = sizes_to_offsets(list(map(len, rows_by_language)))

    def draw(
        self, n_passages: int, max_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample passages and return their language indices, flattened subword buckets and offsets into the buckets."""
        features, rng = self._corpus, self._rng
        languages = rng.integers(len(self._bounds) - 1, size=n_passages)
        rows = self._rows[
            rng.integers(self._bounds[languages], self._bounds[languages + 1])
        ]
        starts = features.text_bounds[rows]
        ends = features.text_bounds[rows + 1]
        lengths = np.minimum(
            (max_words ** rng.random(n_passages)).astype(np.int64), ends - starts
        )
        word_ids = features.tokens[
            concat_ranges(rng.integers(starts, ends - lengths + 1), lengths)
        ]
        subword_counts = (
            features.word_bounds[word_ids + 1] - features.word_bounds[word_ids]
        )
        return (
            languages,
            features.buckets[
                concat_ranges(features.word_bounds[word_ids], subword_counts)
            ],
            sizes_to_offsets(subword_counts)[sizes_to_offsets(lengths)],
        )


def _totals(
    model: LanguageIdentifier, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Aggregate subword features into one column per segment, in the layout `LanguageIdentifier.logits` expects."""
    buckets = buckets.astype(np.intp)
    return np.array(
        [
            *(
                sum_segments(row.take(buckets), offsets)
                for row in (*model.embeddings, model.is_seen)
            ),
            np.diff(offsets),
        ]
    )


def _calibrate(
    model: LanguageIdentifier, sampler: _PassageSampler, target_precision: float
) -> LanguageIdentifier:
    targets, buckets, offsets = sampler.draw(
        _CALIBRATION_PASSAGES, _LONGEST_CALIBRATION_PASSAGE
    )
    totals = _totals(model, buckets, offsets)

    def log_loss(candidate: LanguageIdentifier) -> float:
        # The probability floor prevents a few mislabelled passages from flattening every score.
        return -np.log(
            softmax(candidate.logits(totals))[np.arange(len(targets)), targets] + 1e-3
        ).mean()

    param_grid = product(np.geomspace(0.01, 4, 20).tolist(), (0.0, 0.25, 0.5, 0.75))
    model = min(
        (
            model._replace(scale=scale, length_power=power)
            for scale, power in param_grid
        ),
        key=log_loss,
    )

    probs = softmax(model.logits(totals))
    confidence_order = np.argsort(-probs.max(axis=1), kind="stable")
    cumulative_precision = np.cumsum(
        (probs.argmax(axis=1) == targets)[confidence_order]
    ) / np.arange(1, len(targets) + 1)
    n_accepted = (
        np.flatnonzero(cumulative_precision >= target_precision).max(initial=-1) + 1
    )
    return model._replace(
        min_confidence=np.append(probs.max(axis=1)[confidence_order], 0.0)[n_accepted],
        min_familiarity=np.quantile(totals[-2] / totals[-1], 1 - target_precision)
        * 0.8,
    )


def _sample_balanced_by_language(
    docs_df: DataFrame, label_col: str, sample_bytes: int, seed: int
) -> pa.Table:
    """Sample each language's documents in seeded random order until they fill its share of `sample_bytes`."""
    labelled_df = docs_df.select(
        F.col(label_col).cast("string").alias("label"), sanitized_text().alias("text")
    )
    labelled_df = labelled_df.filter(
        F.isnotnull("label") & F.col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.withColumns(
        {"bytes": F.octet_length("text"), "draw": seeded_fraction(seed, "text")}
    )
    language_stats = (
        labelled_df.groupBy("label")
        .agg(F.sum("bytes"), F.min("draw"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(language_stats) > _MAX_LANGUAGES:
        raise ValueError(
            f"column {label_col} has over {_MAX_LANGUAGES} different values"
        )

    # Pre-filter to about twice each language's budget so that the window below processes a bounded number of rows.
    bytes_per_language = sample_bytes / max(len(language_stats), 1)
    thresholds = [
        (language, max(2 * bytes_per_language / total_bytes, min_fraction))
        for language, total_bytes, min_fraction in language_stats
    ]
    thresholds = F.broadcast(
        create_small_dataframe(
            docs_df.sparkSession, thresholds, "label string, bar double"
        )
    )
    candidates_df = (
        labelled_df.join(thresholds, "label").filter("draw <= bar").distinct()
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("label").orderBy("draw")
    ) - F.col("bytes")
    sample_df = candidates_df.withColumn("before", preceding_bytes).filter(
        F.col("before") < bytes_per_language
    )
    return (
        sample_df.select("label", "draw", "text")
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
