"""Find potential secrets in text: matches of three base rules, which are always reported, and looser candidates."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Tie-break order for spans with the same start offset. The last kind is for secrets that only the network detects.
KINDS = ("assign", "access", "hex", "learned")
# Number of context characters passed to the network before and after a candidate.
CONTEXT_BEFORE, CONTEXT_AFTER = 24, 8

# In every pattern, group 1 captures the secret value.
_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"(AKIA[A-Z0-9]{16,})")
_HEX = re.compile(r"([0-9a-f]{24,})")

_LONG_TOKEN = re.compile(r"([A-Za-z0-9+/_][A-Za-z0-9+/_.-]{15,}={0,2})")
_ANY_VALUE = re.compile(r"""[:=] *["']?([!#-&(-+\--9<>?A-~]{6,}={0,2})""")
# Ordinary words have no digit, no uppercase letter after a lowercase one, and no symbol before a letter.
_NON_WORD_PATTERN = re.compile(r"[0-9]|[a-z][A-Z]|[!#$%&*+?^~][A-Za-z]")


class Candidate(NamedTuple):
    """A span in code points, end exclusive. `kind` is an index into `KINDS`.

    `start` is the offset of the secret value. `match_start` is the offset of the full match, which for an assignment
    begins at the key name.
    """

    start: int
    kind: int
    end: int
    match_start: int

    @property
    def is_base(self) -> bool:
        return KINDS[self.kind] != "learned"

    def in_context(self, text: str) -> tuple[str, str, str]:
        before = text[max(self.start - CONTEXT_BEFORE, 0) : self.start]
        return (
            before,
            text[self.start : self.end],
            text[self.end : self.end + CONTEXT_AFTER],
        )


def find_candidates(text: str) -> list[Candidate]:
    """Return all base matches and any loose candidates not contained in one, sorted by start and then kind."""
    candidates, max_base_end = [], 0
    for candidate in sorted(
        set(_iter_matches(text)), key=lambda span: (span.start, span.kind, -span.end)
    ):
        if candidate.is_base or candidate.end > max_base_end:
            candidates.append(candidate)
            max_base_end = (
                max(max_base_end, candidate.end) if candidate.is_base else max_base_end
            )
    return candidates


def _iter_matches(text: str) -> Iterator[Candidate]:
    has_assignment_operator = ":" in text or "=" in text
    for kind, pattern in enumerate([_ASSIGNMENT, _ACCESS_KEY, _HEX]):
        if has_assignment_operator or pattern is not _ASSIGNMENT:
            matches = (
                match
                for match in pattern.finditer(text)
                if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH
            )
            yield from (
                Candidate(match.start(1), kind, match.end(), match.start())
                for match in matches
            )
    for pattern in (
        [_LONG_TOKEN, _ANY_VALUE] if has_assignment_operator else [_LONG_TOKEN]
    ):
        for match in pattern.finditer(text):
            start = match.start(1)
            value = match[1].rstrip(".")
            if _NON_WORD_PATTERN.search(value):
                yield Candidate(
                    start, KINDS.index("learned"), start + len(value), start
                )
