"""Quality filtering by weak supervision, using built-in Spark functions.

Each rule checks one text statistic and votes good, votes bad or abstains. No labels are needed: rule accuracies are
estimated from how often the rules agree (Dawid and Skene, 1979). The corpus is aggregated to document counts per vote
combination, expectation-maximisation fits the accuracies to those counts, and every document gets the posterior
probability that it is good. A single bad vote therefore does not reject a document that the other rules rate as good.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.documents import (
    doc_id,
    document_key,
    get_unused_column_name,
    sanitized_text,
    split_on_whitespace,
)
from courtside.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

_REPEAT_WINDOW = 5
# Documents this short or repetitive are rejected regardless of the votes.
_BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Model priors and their weight as a pseudo-count of documents. The accuracies are asymmetric because a good document
# rarely fails a rule, whereas a bad one typically fails only a few and passes the rest.
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_GOOD_SHARE = 0.7
_PRIOR_DOCUMENTS = 10
# Cap rule accuracy, because the rules are not as independent as the model assumes.
_MAX_ACCURACY = 0.99
_TOLERANCE, _MAX_STEPS = 1e-5, 100_000


class Rule(NamedTuple):
    """SQL conditions on the columns of `compute_text_statistics`. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule("marks", bad="n_marks > 0.2 * word_chars", good="n_marks < 0.08 * word_chars"),
    Rule(
        "mark_words",
        bad="n_mark_words > 0.2 * n_words",
        good="n_mark_words < 0.05 * n_words",
    ),
    Rule(
        "digits", bad="n_digits > 0.5 * word_chars", good="n_digits < 0.1 * word_chars"
    ),
    Rule(
        "capitals",
        bad="n_capitals > 0.4 * word_chars",
        good="n_capitals BETWEEN 1 AND 0.15 * word_chars",
    ),
    Rule(
        "short_words",
        bad="n_words >= 30 AND n_short_words < 0.06 * n_words",
        good="n_short_words > 0.15 * n_words",
    ),
    Rule(
        "word_length",
        bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        good="word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
    ),
    # The vocabulary of prose grows at least with the square root of its length.
    Rule(
        "vocabulary",
        bad="n_distinct_words < 2 * sqrt(n_words) - 2",
        good="n_distinct_words > 4 * sqrt(n_words)",
    ),
    Rule(
        "repeats",
        bad="n_repeat_words > 0.2 * n_words",
        good="n_repeat_words < 0.05 * n_words",
    ),
    Rule(
        "repeated_lines",
        bad="n_dup_lines > 0.4 * n_lines",
        good="n_lines > 1 AND n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "sentences",
        bad="n_ended_lines < 0.2 * n_lines",
        good="n_ended_lines > 0.8 * n_lines",
    ),
)


class LabelModel(NamedTuple):
    """The fraction of good documents and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good versus bad) of each possible vote, per rule."""
        return [
            {
                GOOD: math.log(good_accuracy / (1 - bad_accuracy)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_accuracy) / bad_accuracy),
            }
            for good_accuracy, bad_accuracy in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def posterior(self, votes: Column) -> Column:
        log_odds = F.lit(self.prior_log_odds())
        for rule_index, weights in enumerate(self.evidence()):
            log_odds += (
                F.when(votes[rule_index] == GOOD, weights[GOOD])
                .when(votes[rule_index] == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the `compute_text_statistics` columns plus `votes`, the posterior `quality`, `base_failed` and `kept`.

    A document is always rejected (`base_failed`) if it has fewer than ten words, including null or empty text, or if
    over 20% of its words are in repeated n-grams. Others are kept if `quality` is at least `min_probability`. The model
    is fitted to all rows. Duplicate rows are each counted and returned, null ids are preserved, and other columns are
    ignored.
    """
    votes = F.array(
        *(
            F.when(F.expr(r.bad), BAD).when(F.expr(r.good), GOOD).otherwise(ABSTAIN)
            for r in rules
        )
    )
    votes_df = materialize(compute_text_statistics(docs)).withColumn("votes", votes)
    # Collects at most 3 ** len(rules) rows, regardless of corpus size.
    vote_counts = {
        tuple(pattern): count
        for pattern, count in votes_df.groupBy("votes").count().collect()
    }
    quality = fit_label_model(vote_counts, len(rules)).posterior(F.col("votes"))
    scored_df = votes_df.withColumns(
        {"quality": quality, "base_failed": F.expr(_BASE_FAILURE_CONDITION)}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` keeps, with all their columns unchanged."""
    key_col = get_unused_column_name(docs, "rejected")
    rejected_df = (
        score_quality(docs, rules, min_probability)
        .filter(~F.col("kept"))
        .select(F.col("key").alias(key_col))
    )
    return docs.join(rejected_df, document_key() == F.col(key_col), "left_anti")


def fit_label_model(
    vote_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Run expectation-maximisation on the document counts per vote combination until convergence."""
    sorted_counts = sorted(vote_counts.items())
    model = LabelModel(
        _PRIOR_GOOD_SHARE, [_PRIOR_ON_GOOD] * n_rules, [_PRIOR_ON_BAD] * n_rules
    )
    for _ in range(_MAX_STEPS):
        prior, evidence = model.prior_log_odds(), model.evidence()
        # E-step: expected counts of good and bad documents for each rule and vote.
        good_counts, bad_counts = (
            [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(n_rules)]
            for _ in range(2)
        )
        for votes, count in sorted_counts:
            log_odds = prior + sum(
                weights[vote] for weights, vote in zip(evidence, votes)
            )
            expected_good = count / (1 + math.exp(-log_odds))
            for rule_index, vote in enumerate(votes):
                good_counts[rule_index][vote] += expected_good
                bad_counts[rule_index][vote] += count - expected_good

        accuracy_on_good = [
            max(_estimate_smoothed_rate(counts[GOOD], counts[BAD], _PRIOR_ON_GOOD), 0.5)
            for counts in good_counts
        ]
        # The lower bound lets a rule become uninformative but prevents its votes from being inverted.
        accuracy_on_bad = [
            max(
                _estimate_smoothed_rate(counts[BAD], counts[GOOD], _PRIOR_ON_BAD),
                1 - accuracy,
            )
            for counts, accuracy in zip(bad_counts, accuracy_on_good)
        ]
        good_share = _estimate_smoothed_rate(
            sum(good_counts[0].values()), sum(bad_counts[0].values()), _PRIOR_GOOD_SHARE
        )
        previous_params = [
            model.good_share,
            *model.accuracy_on_good,
            *model.accuracy_on_bad,
        ]
        model = LabelModel(good_share, accuracy_on_good, accuracy_on_bad)
        if (
            math.dist(
                previous_params, [good_share, *accuracy_on_good, *accuracy_on_bad]
            )
            < _TOLERANCE
        ):
            return model
    raise ArithmeticError(f"the accuracies have not settled after {_MAX_STEPS} steps")


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the row's `key` and the counts used by the rules, computed in one pass without a shuffle.

    Words are separated by ASCII whitespace, and blank lines are ignored. A mark is any non-alphanumeric character in a
    word. `n_repeat_words` counts the words covered by 5-grams that occur more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = docs.select(
        doc_id(), document_key().alias("key"), sanitized_text().alias("text")
    ).withColumns(
        {
            "words": split_on_whitespace(text),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )

    def count_matching_words(pattern: str) -> Column:
        return F.regexp_count(F.concat(F.lit(" "), text), F.lit(rf"\s{pattern}(?!\S)"))

    def has_terminal_punctuation(line: Column) -> Column:
        return F.substring(F.rtrim(line, F.lit(" \t\r")), -1, 1).isin(*".!?\"'”…。")

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_short_words": count_matching_words(r"\p{L}{1,3}+"),
        "n_mark_words": count_matching_words(r"[^\p{L}\p{N}\p{M}\s]++"),
        "n_marks": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{N}\p{M}]")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(F.filter(lines, has_terminal_punctuation)),
    }
    return tokenized_df.select(
        "doc_id",
        "key",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    n_ngrams = F.size(words) - (_REPEAT_WINDOW - 1)

    def map_ngrams(func: Callable[[Column, list[Column]], Column]) -> Column:
        starts = F.sequence(F.lit(0), n_ngrams - 1)
        return F.transform(
            starts,
            lambda start: func(
                start, [words[start + k] for k in range(_REPEAT_WINDOW)]
            ),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = map_ngrams(lambda _, ngram: F.xxhash64(*ngram))
    ngrams = map_ngrams(
        lambda start, ngram: F.struct(
            F.concat_ws(" ", *ngram).alias("words"), start.alias("start")
        )
    )
    # Distinct hashes imply distinct n-grams, so most documents skip the sort.
    return F.when(
        (n_ngrams < 2) | (F.size(F.array_distinct(hashes)) == n_ngrams), 0
    ).otherwise(
        _evaluate_once(
            _evaluate_once(F.sort_array(ngrams), find_duplicate_starts),
            count_covered_words,
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _estimate_smoothed_rate(successes: float, failures: float, prior: float) -> float:
    rate = (successes + prior * _PRIOR_DOCUMENTS) / (
        successes + failures + _PRIOR_DOCUMENTS
    )
    return min(max(rate, 1 - _MAX_ACCURACY), _MAX_ACCURACY)
