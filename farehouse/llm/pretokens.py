"""Tokenizer steps that run before BPE merges: added token matching, normalisation and pre-tokenization."""

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import regex
import tokenizers

# Split pattern used by the ByteLevel pre-tokenizer when ``use_regex`` is set.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# This byte never occurs in valid UTF-8, so it distinguishes an added token from a word with the same spelling.
ADDED_TOKEN_MARKER = b"\xff"


class PreTokenizer:
    """Splits text into words and added tokens. Unsupported steps raise ``ValueError`` rather than being skipped.

    Python uses different Unicode versions from the ``tokenizers`` library, the reference implementation of the
    format. The few texts with version-dependent characters fall back to that library, which is slower.
    """

    def __init__(
        self,
        normalizer: dict | None,
        pre_tokenizer: dict | None,
        added_tokens: Sequence[dict],
    ):
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must be matched as they are written")
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._normalizers = [
            _build_normalizer(step)
            for step in _flatten_steps(normalizer, "normalizers")
        ]
        self._word = regex.compile(
            _build_word_pattern(list(_flatten_steps(pre_tokenizer, "pretokenizers")))
        )
        self._doubtful = re.compile(f"[^{_stable_unicode_ranges()}]")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        config = {
            "normalizer": normalizer,
            "pre_tokenizer": pre_tokenizer,
            "model": empty_model,
        }
        self._defining_steps = tokenizers.Tokenizer.from_str(json.dumps(config))

    def split(self, text: str) -> list[str | bytes]:
        """Return the pre-tokens in order. Added tokens are returned as bytes prefixed with ``ADDED_TOKEN_MARKER``."""
        pretokens = []
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                pretokens.append(ADDED_TOKEN_MARKER + part.encode())
            elif part.isascii() or not self._doubtful.search(part):
                pretokens += self._words(part)
            else:
                pretokens += self._words_as_defined(part)
        return pretokens

    def _words(self, text: str) -> list[str]:
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text, concurrent=False)

    def _words_as_defined(self, text: str) -> list[str]:
        if self._normalizers:
            text = self._defining_steps.normalizer.normalize_str(text)
        return [
            text[start:end]
            for _, (start, end) in self._defining_steps.pre_tokenizer.pre_tokenize_str(
                text
            )
        ]


def _stable_unicode_ranges() -> str:
    """Return regex ranges for characters with the same category since Unicode 3.2, plus newer punctuation and symbols."""
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    categories = zip(
        map(unicodedata.category, characters),
        map(unicodedata.ucd_3_2_0.category, characters),
    )
    stable_mask = bytes(
        current != "Cn" and (current == legacy or current[0] in "PS")
        for current, legacy in categories
    )
    return "".join(
        rf"\U{run.start():08x}-\U{run.end() - 1:08x}"
        for run in re.finditer(b"\1+", stable_mask)
    )


def _flatten_steps(step: dict | None, children_key: str) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step[children_key]:
            yield from _flatten_steps(child, children_key)
    elif step:
        yield step


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lower_by_character
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(
                regex.compile(pattern).sub,
                content.replace("\\", r"\\"),
                concurrent=False,
            )
    raise ValueError(f"unsupported normalizer: {step}")


def _lower_by_character(text: str) -> str:
    """Lowercase text without the final-sigma rule that ``str.lower`` applies."""
    return text.replace("Σ", "σ").lower()


def _build_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
