"""Tests for the quality rules and their label model. The junk texts are synthetic test data."""

import random
from collections import Counter

import pytest

from courtside.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    drop_low_quality,
    fit_label_model,
    score_quality,
    compute_text_statistics,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

CLEAN_TEXTS = [
    generate_prose(n, 12 + 5 * n, language) for n in range(50) for language in LANGUAGES
]
JUNK_TEXTS = [
    corrupt(generate_prose(n, 40 + n).split())
    for n in range(10)
    for corrupt in (
        " | ".join,
        "$$$ ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(words * 3),
    )
]
# Good texts that each violate one rule and would be dropped if all rules had to pass.
BORDERLINE_TEXTS = [
    generate_prose("unended", 90).replace(".", ""),
    generate_prose("refrain", 90) + "\nYes." * 6,
]


def test_base_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "a", "a", "b#", " ", " ", " ", "\n", "\r\n", " "]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=rng.randrange(120)))) for n in range(300)
    ]
    rows += [
        (400, "a a a a a"),
        (401, "a a a a a a"),
        (402, f"a b c d e {' '.join(map(str, range(40)))} a b c d e"),
    ]
    scored = score_quality(
        with_colliding_columns(documents(spark, rows), "kept", "n_words")
    )
    expected = [
        (doc_id, *brute_force.compute_reference_statistics(text).values())
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(scored, "doc_id", *brute_force.compute_reference_statistics("")),
        expected,
    )
    assert scored.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_label_model_recovers_rule_accuracies_without_ground_truth():
    rng = random.Random(1)
    accuracies = [(0.95, 0.8), (0.9, 0.6), (0.7, 0.9), (0.97, 0.3), (0.55, 0.5)]

    def sample_votes(label):
        rule_accuracies = (pair[label == BAD] for pair in accuracies)
        return tuple(
            ABSTAIN if rng.random() < 0.3 else label if rng.random() < p else -label
            for p in rule_accuracies
        )

    model = fit_label_model(
        Counter(
            sample_votes(GOOD if rng.random() < 0.6 else BAD) for _ in range(60_000)
        ),
        5,
    )
    assert model.good_share == pytest.approx(0.6, abs=0.02)
    for fitted, expected in zip(
        zip(model.accuracy_on_good, model.accuracy_on_bad), accuracies
    ):
        assert fitted == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize(
    "junk",
    [[], JUNK_TEXTS, JUNK_TEXTS * 10],
    ids=["no junk", "some junk", "mostly junk"],
)
def test_rejects_junk_and_tolerates_single_rule_violation(spark, junk):
    texts = [*BORDERLINE_TEXTS, *CLEAN_TEXTS, *junk]
    scored = sorted(
        collect_rows(
            score_quality(documents(spark, list(enumerate(texts)))),
            "doc_id",
            "kept",
            "votes",
        )
    )
    assert [kept for _, kept, _ in scored] == [text not in JUNK_TEXTS for text in texts]
    assert [votes.count(BAD) for _, _, votes in scored[: len(BORDERLINE_TEXTS)]] == [
        1
    ] * len(BORDERLINE_TEXTS)


def test_filter_returns_passing_rows_unchanged(spark):
    good_rows = [
        (1, CLEAN_TEXTS[9]),
        (1, CLEAN_TEXTS[9]),
        (None, CLEAN_TEXTS[10]),
        *enumerate(CLEAN_TEXTS, start=10),
    ]
    bad_rows = [
        (1, JUNK_TEXTS[0]),
        (None, JUNK_TEXTS[1]),
        (None, None),
        (2, None),
        (3, ""),
        *enumerate(JUNK_TEXTS, start=500),
    ]
    filtered = drop_low_quality(
        with_colliding_columns(documents(spark, good_rows + bad_rows), "kept")
    )
    assert_same_rows(
        collect_rows(filtered),
        collect_rows(with_colliding_columns(documents(spark, good_rows), "kept")),
    )


def test_statistics_plan_has_no_python_udf_or_shuffle(spark, small_folder):
    plan = get_executed_plan(
        compute_text_statistics(spark.read.parquet(f"{small_folder}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
