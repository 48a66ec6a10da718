"""Synthetic labelled snippets, for teams that have no triaged findings yet.

Secrets are random strings in publicly documented formats, so none is real. The benign snippets cover common false
positives: checksums, ids, identifiers, paths, addresses, numbers and placeholders.
"""

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# In a template, <alphabet:low-high> is a random string, and <word>, <Word> or <WORD> is a word from the context.
_ALPHABETS = {
    "digit": digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": ascii_lowercase + digits,
    "UPPER": ascii_uppercase + digits,
    "mixed": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "url": ascii_letters + digits + "-_",
    "any": ascii_letters + digits + "!#$%&*+?^~",
    "symbol": "!#$%&*?",
}
_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)(?::(\d+)(?:-(\d+))?)?>")

# Credentials are secret in any context, opaque values depend on their key name, and benign values are never secret.
_CREDENTIAL_TEMPLATES = """
    ghp_<mixed:36> github_pat_<mixed:22>_<mixed:59> glpat-<url:20> sk_live_<mixed:24> sk-<mixed:32-48> AIza<url:35>
    xoxb-<digit:11>-<digit:12>-<mixed:24> ASIA<UPPER:16> AKIA<UPPER:16> npm_<mixed:36> hf_<mixed:34>
    SG.<url:22>.<url:43> eyJ<url:17-33>.eyJ<url:30-70>.<url:43> <mixed:24-48> <base64:40>
""".split()
_OPAQUE_TEMPLATES = "<hex:16-64> <HEX:24-64> <lower:16-40> <UPPER:16-32> <mixed:16-40> <base64:22-86>==".split()
_PASSWORD_TEMPLATES = "<any:8-20> <mixed:8-16> <Word><digit:2-4><symbol:1> <word><symbol:1><Word><digit:1-4>".split()
_BENIGN_TEMPLATES = """
    <hex:8>-<hex:4>-4<hex:3>-<hex:4>-<hex:12> <digit:16> <digit:6-19> <digit:4>-<digit:4>-<digit:4>-<digit:4>
    20<digit:2>-0<digit:1>-<digit:2>T<digit:2> <digit:1-3>.<digit:1-3>.<digit:1-3>.<digit:1-3> <digit:1-4>.<digit:4-14>
    <word><Word><Word><Word> get<Word>By<Word>Id <Word><Word>Factory<digit:1> <word>_<word>_<word>_<digit:1-4>
    defaultRequestHandler<Word> createElement<Word>Listener <WORD>_<WORD>_<digit:1-2> <word>.<word>.<Word><Word>
    /usr/lib/<word><digit:1>/<word>.py //www.<word>.org/<word>/<digit:4>/<word>-<word>.html <word><word>.<digit:2>
    <word><digit:1>.example.com <WORD><digit:1>.EXAMPLE.COM mail<digit:1>.<word>.net <WORD><WORD>.<digit:2>
    <word>-<digit:1>.<digit:1-2>.<digit:1>-linux-x86_64.tar.gz IMG_20<digit:6>_<digit:6>.jpg #<hex:6>
    ${<WORD>_KEY} YOUR_<WORD>_KEY_HERE_1 <Word><word>.<digit:2>
""".split()

_SECRET_NAMES = """
    password passwd pwd pass passphrase db_password secret client_secret secret_key secret_access_key token auth_token
    access_token api_key apikey x-api-key key private_key access_key auth credentials session_key signing_key
""".split()
_BENIGN_NAMES = """
    id request_id trace_id uuid sha1 sha256 md5 checksum digest etag commit revision integrity version build name file
    path url host date order serial color class
""".split()
_ASSIGNMENT_TEMPLATES = [
    '{} = "|"',
    "{}='|'",
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "export {}=|\n",
    "--{}=|",
    "{} = |;",
]
_SECRET_CONTEXTS = [
    "Authorization: Bearer |\n",
    "Authorization: Basic |\n",
    "postgres://<word>:|@localhost",
    "<word>://<lower:3-8>:|@<word>.net",
    "https://<word>:|@<lower:2-8>.com",
]
_BENIGN_CONTEXTS = ["commit |\n", "data:image/png;base64,|", "sha256:|"]


def generate_labelled_snippet(
    rng: Random, words: list[str]
) -> tuple[str, str, str, bool]:
    """Generate a (text before, value, text after, is_secret) example, sampling the surrounding text from `words`."""
    ascii_words = [
        word.lower() for word in words if word.isascii() and word.isalpha()
    ] or ["item"]

    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if min_length:
            return "".join(
                rng.choices(
                    _ALPHABETS[name],
                    k=rng.randint(int(min_length), int(max_length or min_length)),
                )
            )
        return {"word": str.lower, "Word": str.title, "WORD": str.upper}[name](
            rng.choice(ascii_words)
        )

    def sample_assignment(key_names: list[str]) -> str:
        return rng.choice(_ASSIGNMENT_TEMPLATES).format(
            rng.choice([str.lower, str.lower, str.upper])(rng.choice(key_names))
        )

    is_secret = rng.random() < 0.5
    key_names, contexts = (
        (_SECRET_NAMES, _SECRET_CONTEXTS)
        if is_secret
        else (_BENIGN_NAMES, _BENIGN_CONTEXTS)
    )
    if rng.random() < (0.4 if is_secret else 0.7):
        value_template = rng.choice(
            _CREDENTIAL_TEMPLATES if is_secret else _BENIGN_TEMPLATES
        )
        context_template = rng.choice(
            [
                "|",
                "|",
                "|.",
                "|!!",
                sample_assignment(key_names),
                sample_assignment(ascii_words),
            ]
        )
    else:
        value_template = rng.choice(
            _OPAQUE_TEMPLATES + _PASSWORD_TEMPLATES if is_secret else _OPAQUE_TEMPLATES
        )
        context_template = (
            rng.choice(contexts)
            if rng.random() < 0.25
            else sample_assignment(key_names)
        )

    prefix, suffix = _PLACEHOLDER_PATTERN.sub(
        expand_placeholder, context_template
    ).split("|")
    before, after = (
        " ".join(rng.choices(words or ascii_words, k=rng.choice([0, 6, 6, 6])))
        for _ in range(2)
    )
    return (
        f"{before} {prefix}".lstrip(),
        _PLACEHOLDER_PATTERN.sub(expand_placeholder, value_template),
        f"{suffix} {after}".rstrip(),
        is_secret,
    )
