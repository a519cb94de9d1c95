"""Secret detection using three fixed regexes and data-flow analysis of literals assigned to sensitive names.

The regexes match keys by format. The lexer covers what they miss: passwords with spaces or symbols, other
names and syntaxes, and values that reach a sensitive name only through other variables.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from farehouse.llm.arrays import to_object_array
from farehouse.llm.assignments import Literal, parse_assignments
from farehouse.llm.runtime import map_text_batches

# Maps each kind to its regex and the minimum length of the last capture group, which holds the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LITERAL = "literal"
KINDS = (*PATTERNS, LITERAL)

# How strongly a name part, or a pair of adjacent parts, indicates a secret.
SENSITIVE_NAME_PARTS = {
    1.0: {
        "password",
        "passwd",
        "passphrase",
        "pwd",
        "secret",
        "apikey",
        "accesskey",
        "privatekey",
        "accountkey",
    },
    0.9: {
        "token",
        "credential",
        "credentials",
        "signingkey",
        "encryptionkey",
        "masterkey",
        "sessionkey",
    },
    0.7: {"auth", "authorization", "bearer", "pass", "passcode", "psk"},
}

# Names with these suffixes hold metadata about a secret, not the secret itself.
NON_SECRET_SUFFIXES = {
    *(
        "count",
        "dir",
        "endpoint",
        "field",
        "file",
        "header",
        "hint",
        "id",
        "label",
        "length",
        "limit",
    ),
    *("name", "path", "policy", "prompt", "size", "ttl", "type", "uri", "url"),
}

MIN_SCORE = 0.5

# Estimated entropy at which a value gets the full score.
FULL_SCORE_ENTROPY_BITS = 24

# Score multiplier for unquoted values that look like a word or a variable name.
PLAIN_WORD_WEIGHT = 0.4

REDACTION_MARKER = "[REDACTED]"

_PLACEHOLDER = re.compile(
    r"(?i)null|none|true|false|todo|change_?me|example|your[\w -]*|[<\[{%].*[>\]}%]|[x*.\s]*"
)
_PLAIN_WORD = re.compile(r"(?:[^\W\d]|[.!?:-])+")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Every kind of finding requires one of these, so texts without a match skip the Python scan.
_PREFILTER_PATTERN = r"[=:]|</|AKIA|[0-9a-f]{24}"

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret_start": pa.int64(),
        "score": pa.float64(),
    }
)


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int
    score: float


class _Constant(NamedTuple):
    """Summary of a value for scoring. It stays small even if repeated concatenation grows the value exponentially."""

    length: int = 0
    characters: frozenset = frozenset()
    plain_word: bool = True

    def joined(self, other: "_Constant") -> "_Constant":
        length = min(self.length + other.length, FULL_SCORE_ENTROPY_BITS)
        return _Constant(
            length,
            self.characters | other.characters,
            self.plain_word and other.plain_word,
        )

    def plausibility(self) -> float:
        entropy_bits = self.length * math.log2(len(self.characters) or 1)
        return min(1.0, entropy_bits / FULL_SCORE_ENTROPY_BITS) * (
            PLAIN_WORD_WEIGHT if self.plain_word else 1.0
        )


def find_secrets(text: Column | str) -> Column:
    """Return all findings in the text, sorted by ``start`` and then ``KINDS`` order. Null or empty text has none.

    Each finding has a ``kind``, ``start`` and ``end`` offsets in code points, ``secret_start`` (the offset of the
    value, after any name) and a ``score``, which is 1 for regex matches. Findings of different kinds may overlap.
    """
    fields = "kind: string, start: long, end: long, secret_start: long, score: double"
    return map_text_batches(_find_secrets_batch, f"array<struct<{fields}>>", text)


def redact_secrets(text: Column | str, marker: str = REDACTION_MARKER) -> Column:
    """Replace each secret value with ``marker``. Names are preserved, and null text stays null."""
    redacted = map_text_batches(
        lambda texts: _redact_secrets_batch(texts, marker), "string", text
    )
    return coalesce(redacted, text)


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if it does not match the prefilter."""
    candidate_mask = to_object_array(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    return (
        texts[row].as_py() if is_candidate else None
        for row, is_candidate in enumerate(candidate_mask)
    )


def _find_secrets_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_scan_text(text) if text else [] for text in _prefilter_texts(texts)],
        pa.list_(_FINDING_TYPE),
    )


def _redact_secrets_batch(texts: pa.Array, marker: str) -> pa.Array:
    return pa.array(
        [
            text and marker.join(_split_on_secrets(text))
            for text in _prefilter_texts(texts)
        ],
        pa.string(),
    )


def _split_on_secrets(text: str) -> Iterator[str]:
    position = None
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in _scan_text(text)
    ):
        if position is None or start > position:
            yield text[position:start]
        position = max(end, position or 0)
    yield text[position:]


def _scan_text(text: str) -> list[_Finding]:
    findings = [
        _Finding(kind, *match.span(), match.start(match.lastindex), 1.0)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]
    for literal, score in _score_literals(text):
        if score >= MIN_SCORE:
            findings.append(
                _Finding(LITERAL, literal.start, literal.end, literal.start, score)
            )
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def _score_literals(text: str) -> Iterator[tuple[Literal, float]]:
    """Propagate constants forwards through assignments, then propagate each name's score back to its source literals."""
    assignments = parse_assignments(text)
    constants = {}
    scores = {}
    for assignment in assignments:
        assignment.literals = [
            literal
            for literal in assignment.literals
            if not _PLACEHOLDER.fullmatch(text, *literal[:2])
        ]
        constant = _Constant()
        for start, end, quoted in assignment.literals:
            is_plain_word = (
                not quoted and _PLAIN_WORD.fullmatch(text, start, end) is not None
            )
            constant = constant.joined(
                _Constant(end - start, frozenset(text[start:end]), is_plain_word)
            )
        for source in assignment.sources:
            constant = constant.joined(constants[source])
        constants[assignment], scores[assignment] = (
            constant,
            _score_name_sensitivity(assignment.name) * constant.plausibility(),
        )
    for assignment in reversed(assignments):
        for source in assignment.sources:
            scores[source] = max(scores[source], scores[assignment])
        yield from ((literal, scores[assignment]) for literal in assignment.literals)


def _score_name_sensitivity(name: str) -> float:
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    if not parts or parts[-1] in NON_SECRET_SUFFIXES:
        return 0.0
    terms = {*parts, *map("".join, zip(parts, parts[1:]))}
    return max(
        (
            weight
            for weight, keywords in SENSITIVE_NAME_PARTS.items()
            if terms & keywords
        ),
        default=0.0,
    )
