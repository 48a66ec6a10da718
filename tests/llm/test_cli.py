"""The commands, from a Parquet table to the files that they write."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from courtside.llm.byte_bpe import ID_TYPE
from courtside.llm.cli import COMMANDS, main
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_prose
from tests.support import collect_rows, settings

# The junk and the credential are made up for the test.
JUNK, COPY, LEAK = 20, 21, 22
TEXTS = {n: generate_prose(n, 60) for n in range(20)} | {
    JUNK: " | ".join(generate_prose(JUNK, 80).split()),
    COPY: generate_prose(0, 60),
    LEAK: f'{generate_prose(LEAK, 90)} token = "{"0f3a" * 10}" is old.',
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Holds the table `source`, and what each command makes of it under the command's name."""
    folder = tmp_path_factory.mktemp("commands")
    docs = documents(spark, [(*row, "aa", "web") for row in TEXTS.items()])
    one_of_two_axes = F.array(F.col("doc_id") % 2, 1 - F.col("doc_id") % 2)
    docs.withColumns(
        {"vec_id": F.col("doc_id"), "embedding": one_of_two_axes}
    ).write.parquet(str(folder / "source"))
    calls = [
        [command.__name__, str(folder / "source"), str(folder / command.__name__)]
        for command in COMMANDS
    ]
    # A command sets the session's time zone; the tests' own comes back afterwards.
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(main, calls))
        yield folder


def read_output_rows(path, *columns):
    return sorted(collect_rows(pq.read_table(path), *columns))


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("drop_junk", {n: text for n, text in TEXTS.items() if n != JUNK}),
        ("drop_copies", {n: text for n, text in TEXTS.items() if n != COPY}),
        ("cut_repeats", TEXTS | {COPY: ""}),
        ("redact", TEXTS | {LEAK: TEXTS[LEAK].replace("0f3a" * 10, "[REDACTED]")}),
        ("shard", TEXTS),
    ],
)
def test_the_texts_themselves_are_written(folder, command, expected):
    assert read_output_rows(folder / command, "doc_id", "text") == sorted(
        expected.items()
    )


def test_every_row_gets_its_language_score_and_group(folder):
    assert read_output_rows(folder / "tag_languages", "doc_id", "lang_pred") == [
        (n, "aa") for n in TEXTS
    ]
    assert [
        n
        for n, score in read_output_rows(folder / "score", "doc_id", "score")
        if score < 0
    ] == list(TEXTS)
    assert read_output_rows(folder / "group_vectors", "vec_id", "component_id") == [
        (n, n % 2) for n in TEXTS
    ]


def test_token_ids_and_sequences_decode_to_the_texts(folder):
    encoded = read_output_rows(folder / "tokenize", "doc_id", "ids")
    assert {
        n: brute_force.rank_encoding().decode(np.frombuffer(ids, ID_TYPE).tolist())
        for n, ids in encoded
    } == TEXTS

    unpacked = {
        doc_id: brute_force.json_tokenizer().decode(piece[:-1].tolist())
        for ids, doc_ids, lengths in read_output_rows(
            folder / "pack", "ids", "doc_ids", "lengths"
        )
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(ids, ID_TYPE), np.cumsum(lengths))
        )
    }
    assert unpacked == TEXTS


def test_an_existing_destination_is_refused_and_left_alone(folder):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["tokenize", str(folder / "drop_junk"), str(folder / "source")])
    assert read_output_rows(folder / "source", "doc_id", "text") == sorted(
        TEXTS.items()
    )
