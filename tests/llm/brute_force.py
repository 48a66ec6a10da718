"""Naive single-machine reference implementations of the operators."""

import base64
import hashlib
import math
import os
import re
from collections import Counter
from functools import cache
from pathlib import Path

import tiktoken
import xxhash
from tokenizers import Tokenizer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Secret kind -> (regex, capture group containing the secret, minimum secret length).
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def words(text, lower=False):
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sliding_windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def find_reference_secrets(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def rank_encoding():
    lines = map(
        bytes.split,
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def json_tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))


def remove_duplicate_spans(rows, window):
    """For each (id, text), yield the words not covered by an n-gram that also occurs in a document with a lower ID."""
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in sliding_windows(words(text), window) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        ngrams = sliding_windows(words(text), window) if doc_id is not None else ()
        removed = {
            start + k
            for start, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < doc_id
            for k in range(window)
        }
        yield [
            word for position, word in enumerate(words(text)) if position not in removed
        ]


def compute_reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 5))
    repeated = {
        start + k
        for start, ngram in enumerate(sliding_windows(tokens, 5))
        if counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    }


def fingerprint(text):
    tokens = words(text, lower=True)
    shingles = sliding_windows(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def fit_unigram_scorer(training_texts):
    """Return the training token count and a function mapping text to (n_tokens, n_known, log10 probability)."""
    counts = Counter(
        token for text in training_texts for token in [*words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score(text):
        freqs = [counts[token] for token in [*words(text, lower=True), None]]
        return (
            len(freqs),
            sum(count > 0 for count in freqs),
            sum(math.log10((count + 0.5) / smoothed_total) for count in freqs),
        )

    return counts.total(), score
