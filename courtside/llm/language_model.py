"""Document scoring with a recurrent language model trained on the full corpus.

Text is split on ASCII whitespace, with A to Z lower-cased and one end token appended per document. The network (see
`gru`) has a dedicated symbol for each of the most frequent words. Any other word maps to its "ending", a hash bucket
of its last two bytes. Its probability is P(ending) times the word's share of that ending in the corpus, with add-0.5
smoothing applied to every word and to "unseen". The vocabulary is therefore unbounded: it is stored as a DataFrame,
and only a bounded head of frequent words is broadcast.

Training is data-parallel. In each phase, every task trains on its partition from the same initial weights, and the
results are averaged on the executors. The phases grow in size and together cover each document once per epoch.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import (
    flatten_words,
    to_list_array,
    sizes_to_offsets,
    chunks,
    get_byte_buffer,
    dictionary_encode_words,
    sum_segments,
)
from courtside.llm.documents import doc_id, seeded_fraction, sanitized_text
from courtside.llm.gru import END_SYMBOL, init_weights, log_probabilities, train
from courtside.llm.learning import Adam, Weights
from courtside.operators.joins import lookup_join
from courtside.sources.scratch import materialize

# Represents the end token in the vocabulary table. Words are never empty, so it cannot collide with one.
_END_WORD = ""
_SMOOTHING_COUNT = 0.5
# Longer words are excluded from the broadcast head to bound its size in bytes.
_MAX_HEAD_WORD_LENGTH = 48
# Maps the cumulative fraction of documents at which each training phase ends to that phase's learning rate.
_LEARNING_RATE_SCHEDULE = {1 / 64: 0.03, 1 / 16: 0.02, 1 / 4: 0.01, 1.0: 0.004}
_WORD_CHUNK_BYTES = 8 << 20


class Lexicon(NamedTuple):
    """The vocabulary head, most frequent first. The first `n_own` words have dedicated symbols, numbered from 1."""

    words: pa.Array
    counts: np.ndarray
    n_own: int
    n_endings: int


class LanguageModel(NamedTuple):
    """A fitted language model.

    `vocabulary` holds the `word` and `count` of every training token, and `ending_counts` holds the smoothed total
    count of the words that map to each ending.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    ending_counts: np.ndarray
    weights: Weights


def fit_language_model(
    docs_df: DataFrame,
    *,
    classes: int = 64,
    hidden_size: int = 16,
    epochs: int = 1,
    head_words: int = 250_000,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in `docs_df` and train a network with `classes ** 2` symbols and `hidden_size` units on them.

    A null text is treated as empty and yields one end token. Duplicate rows are each counted, and empty input gives an
    untrained model. `head_words` only controls which counts are broadcast and which are joined.
    """
    if not 4 <= classes <= 256:
        raise ValueError("there must be from 4 to 256 classes")
    texts_df = docs_df.select(doc_id(), sanitized_text().alias("text"))
    n_endings = classes**2 // 8
    n_dedicated = classes**2 - n_endings - 1
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_words, n_endings=n_endings),
        "word string, ending int, count bigint",
    )
    vocabulary_df = materialize(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )

    ending_stats = (
        vocabulary_df.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    )
    short_words_df = vocabulary_df.filter(
        F.octet_length("word").between(1, _MAX_HEAD_WORD_LENGTH)
    )
    top_words = _get_most_frequent_words(short_words_df, max(head_words, n_dedicated))
    lexicon = Lexicon(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        n_dedicated,
        n_endings,
    )

    frequencies = np.full(classes**2, _SMOOTHING_COUNT)
    for ending, count, n_words in ending_stats:
        frequencies[END_SYMBOL if ending is None else 1 + n_dedicated + ending] += (
            count + _SMOOTHING_COUNT * n_words
        )
    dedicated_counts = lexicon.counts[:n_dedicated] + _SMOOTHING_COUNT
    frequencies[1 : 1 + len(dedicated_counts)] = dedicated_counts
    np.subtract.at(
        frequencies,
        1 + n_dedicated + top_words["ending"].to_numpy()[:n_dedicated],
        dedicated_counts,
    )

    weights = init_weights(frequencies.reshape(classes, classes), hidden_size, seed)
    training_lexicon = lexicon._replace(
        words=pa.concat_arrays([lexicon.words[:n_dedicated]]),
        counts=lexicon.counts[:n_dedicated],
    )
    for epoch in range(epochs):
        split_key = seeded_fraction(seed + epoch, "doc_id")
        for low, high in pairwise([0, *_LEARNING_RATE_SCHEDULE]):
            weights = _train_phase(
                texts_df.filter((split_key >= low) & (split_key < high)),
                training_lexicon,
                weights,
                _LEARNING_RATE_SCHEDULE[high],
            )
    n_tokens = sum(row[1] for row in ending_stats)
    n_distinct = sum(row[2] for row in ending_stats)
    return LanguageModel(
        vocabulary_df,
        n_tokens,
        n_distinct,
        lexicon,
        frequencies[1 + n_dedicated :],
        weights,
    )


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 text probabilities.

    `score` comes from the network, with its hidden state carried across the whole document. `base_score` comes from a
    unigram model with add-0.5 smoothing. A null or empty text counts as one end token. Rows with null or duplicate ids
    are scored and returned like any other, and other columns are ignored.
    """
    score_batches = partial(
        _score,
        lexicon=model.lexicon,
        ending_counts=model.ending_counts,
        weights=model.weights,
    )
    scored_df = docs_df.select(doc_id(), sanitized_text().alias("text")).mapInArrow(
        score_batches,
        "doc_id bigint, n_tokens bigint, network double, head_log_counts double, rare array<string>",
    )
    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )

    rare_words_df = scored_df.select("row", F.explode("rare").alias("word"))
    rare_totals_df = (
        lookup_join(
            rare_words_df, model.vocabulary.select("word", "count"), ["word"], "left"
        )
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.zeroifnull("count") + _SMOOTHING_COUNT)).alias(
                "rare_log_counts"
            ),
            F.count_if(F.isnull("count")).alias("n_unseen"),
        )
    )
    n_end_tokens = (
        model.vocabulary.filter(F.col("word") == _END_WORD)
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
    log_total = math.log10(model.n_tokens + _SMOOTHING_COUNT * (model.n_distinct + 1))
    log_counts = (
        F.col("head_log_counts")
        + F.zeroifnull("rare_log_counts")
        + math.log10(n_end_tokens + _SMOOTHING_COUNT)
    )
    return scored_df.join(rare_totals_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.zeroifnull("n_unseen") - int(not n_end_tokens)).alias(
            "n_known"
        ),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("network") + F.zeroifnull("rare_log_counts")).alias("score"),
    )


def _get_most_frequent_words(vocabulary_df: DataFrame, top_k: int) -> pa.Table:
    """Return the `top_k` most frequent words.

    A minimum count derived from the count histogram prevents every task from emitting `top_k` candidates.
    """
    cumulative_words, min_count = 0, 0
    # The histogram is safe to collect: N tokens have at most about sqrt(2N) distinct counts.
    for min_count, n_words in sorted(
        vocabulary_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words >= top_k:
            break
    return (
        vocabulary_df.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(top_k)
        .toArrow()
    )


def _train_phase(
    texts_df: DataFrame,
    lexicon: Lexicon,
    initial_weights: Weights,
    learning_rate: float,
) -> Weights:
    """Train on each partition from `initial_weights` and average the results, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {name: values.copy() for name, values in initial_weights.items()}
        n_tokens = 0
        optimiser = Adam(weights)
        for batch in batches:
            stream = np.concatenate(
                [chunk.stream() for chunk in _tokenize(batch["text"], lexicon)]
            )
            train(weights, optimiser, stream, learning_rate)
            n_tokens += len(stream)
        if n_tokens:
            flat_weights = np.concatenate(
                [*(values.ravel() for values in weights.values()), [1]],
                dtype=np.float32,
            )
            yield pa.record_batch({"weighted": [(flat_weights * n_tokens).tobytes()]})

    weights_rdd = texts_df.mapInArrow(train_partition, "weighted binary").rdd.map(
        lambda row: np.frombuffer(row[0], np.float32)
    )
    depth = max(2, math.ceil(math.log(max(weights_rdd.getNumPartitions(), 1), 32)))
    weighted_sum = weights_rdd.treeAggregate(
        np.zeros(1, np.float32), np.add, np.add, depth
    )
    if not weighted_sum[-1]:
        return initial_weights
    layers = np.split(
        weighted_sum / weighted_sum[-1],
        np.cumsum([values.size for values in initial_weights.values()]),
    )
    return {
        name: layer.reshape(values.shape)
        for (name, values), layer in zip(initial_weights.items(), layers)
    }


def _count_words(
    batches: Iterator[pa.RecordBatch], n_endings: int
) -> Iterator[pa.RecordBatch]:
    for texts in chunks((batch["text"] for batch in batches), _WORD_CHUNK_BYTES):
        words, word_ids, _ = dictionary_encode_words(pc.ascii_lower(texts))
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([words, pa.array([_END_WORD], words.type)]),
                "ending": pa.concat_arrays(
                    [pa.array(_hash_endings(words, n_endings)), pa.nulls(1, pa.int32())]
                ),
                "count": np.append(np.bincount(word_ids), len(texts)),
            }
        )


def _score(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    ending_counts: np.ndarray,
    weights: Weights,
) -> Iterator[pa.RecordBatch]:
    """Compute partial network and unigram scores, omitting the log counts of `rare` (out-of-lexicon) words."""
    log_counts = np.append(np.log10(lexicon.counts + _SMOOTHING_COUNT), 0)
    # P(word | symbol) is the word's count divided by the symbol's total, or 1 if the word has a dedicated symbol.
    shared_log_counts = log_counts * (np.arange(len(log_counts)) >= lexicon.n_own)
    log_totals = np.append(np.zeros(1 + lexicon.n_own), np.log10(ending_counts))
    for batch in batches:
        streams = []
        within_ending_log_probs = []
        head_log_counts = []
        rare_words = []
        for chunk in _tokenize(batch["text"], lexicon):
            streams.append(chunk.stream())
            within_ending_log_probs.append(
                sum_segments(
                    shared_log_counts[chunk.ranks] - log_totals[chunk.symbols],
                    chunk.bounds,
                )
            )
            head_log_counts.append(sum_segments(log_counts[chunk.ranks], chunk.bounds))
            rare_positions = np.flatnonzero(chunk.ranks < 0)
            rare_words.append(
                to_list_array(
                    chunk.words.take(rare_positions),
                    np.searchsorted(rare_positions, chunk.bounds),
                )
            )
        stream = np.concatenate(streams)
        offsets = np.append(0, np.flatnonzero(stream == END_SYMBOL) + 1)
        network_log_probs = np.add.reduceat(
            log_probabilities(weights, stream), offsets[:-1], dtype=np.float64
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "network": network_log_probs / math.log(10)
                + np.concatenate(within_ending_log_probs),
                "head_log_counts": np.concatenate(head_log_counts),
                "rare": pa.concat_arrays(rare_words),
            }
        )


class _TokenBatch:
    """A tokenized batch of texts, with each word's lexicon rank (-1 if absent) and symbol."""

    def __init__(self, texts: pa.Array, lexicon: Lexicon) -> None:
        self.words, self.bounds = flatten_words(pc.ascii_lower(texts))
        self.ranks = pc.index_in(self.words, lexicon.words).fill_null(-1).to_numpy()
        endings = lexicon.n_own + _hash_endings(self.words, lexicon.n_endings)
        self.symbols = 1 + np.where(
            (self.ranks >= 0) & (self.ranks < lexicon.n_own), self.ranks, endings
        )

    def stream(self) -> np.ndarray:
        return np.insert(self.symbols.astype(np.uint16), self.bounds[1:], END_SYMBOL)


def _tokenize(texts: pa.Array, lexicon: Lexicon) -> Iterator[_TokenBatch]:
    return (_TokenBatch(chunk, lexicon) for chunk in chunks([texts], _WORD_CHUNK_BYTES))


def _hash_endings(words: pa.Array, n_endings: int) -> np.ndarray:
    data, offsets = get_byte_buffer(words)
    suffixes = (
        data[offsets[1:] - 2].astype(np.uint16) * (np.diff(offsets) > 1) << 8
        | data[offsets[1:] - 1]
    )
    return (
        ((np.arange(1 << 16) * 2_654_435_761 >> 16) % n_endings)
        .astype(np.int32)
        .take(suffixes)
    )
