"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

from pyspark.sql import functions as F

from courtside.operators.frames import create_small_dataframe

# Syllables and stop words for three synthetic languages.
LANGUAGES = {
    "aa": ("th er on an re he in ed nd ha at en es", "the of and to in is"),
    "bb": ("sch ung ei ch ver ge pf ü ö keit lich zu", "der die und zu im ein"),
    "cc": ("ción ll rr ñ ado os ue í ja mente que bo", "el la de y por un"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "ÀÉ İstanbul ǅ ſ K MiXed Case no-break em\x1cfile\x85next line",
    "日本語のテキスト 🏀🏀 é \x00 nul ﻿",
    "it's  we'll 'd\n\n\n  x  \n 12345 6,7 <|endoftext|> trailing   ",
    "x" * 30_000,
    "la " * 30_000,
]

# Output and intermediate column names used by the operators.
COLLIDING_COLUMN_NAMES = """
    key key_ row result cell earlier nth rejected redacted new_text repeats spans places leads copies source_id digest
    row_key stratum size fraction count words lines votes fingerprint root label draw bytes word vector node
""".split()


def generate_prose(seed, n_words, language="aa"):
    rng = random.Random(f"{language}{seed}")
    syllables, stop_words = map(str.split, LANGUAGES[language])
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_edge_case_rows():
    """Return (id, text) rows with each edge-case text twice, a very long text, and extreme, null and duplicate IDs."""
    rows = [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (2000, generate_prose("long", 40_000)),
        (-(2**63), generate_prose("low", 40)),
        (2**63 - 1, generate_prose("low", 40)),
    ]
    rows += [
        (None, generate_prose("no id", 30)),
        (None, None),
        *[(2001, generate_prose("twice", 30))] * 2,
        (2001, generate_prose("other", 30)),
    ]
    return rows


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (id, text) tuples, with optional language and source fields."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    docs = create_small_dataframe(
        spark,
        padded_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return docs.repartition(partitions)


def with_colliding_columns(docs, *extra_names):
    colliding_columns = {
        name: F.lit(name) for name in (*COLLIDING_COLUMN_NAMES, *extra_names)
    }
    return docs.withColumns(
        colliding_columns | {"a.b c": F.create_map(F.lit("k"), F.lit(1))}
    )
