"""Text normalization and pre-tokenization as configured by a byte-level ``tokenizer.json``."""

import functools
import json
import re
import unicodedata
from collections.abc import Callable, Mapping

import regex
import tokenizers

# Regex that the byte-level pre-tokenizer uses to split text into words.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
)
_BYTE_TO_SYMBOL = {byte: symbol for symbol, byte in _SYMBOL_TO_BYTE.items()}
# Characters other than Latin, Greek, Cyrillic, common punctuation, kana, Han and Hangul.
_RARE_CHAR_PATTERN = re.compile(r"[^\x00-ԯḀ-⁯　-ヿ一-龥가-힣]")


def token_to_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return token.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def to_symbols(word: str) -> str:
    """Encode a word as byte-level vocabulary symbols."""
    return word.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)


def is_unicode_stable(text: str) -> bool:
    """Return whether all characters are stable across the libraries' Unicode versions."""
    return text.isascii() or not _RARE_CHAR_PATTERN.search(text)


def _get_steps(component: Mapping | None, steps_key: str) -> list[Mapping]:
    return component.get(steps_key, [component]) if component else []


def _build_normalizer(step: Mapping) -> Callable[[str], str] | None:
    match step:
        case {"type": "NFC"}:
            return functools.partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # The tokenizers library lowercases per character, so it never produces a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return functools.partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")
    return None


def _get_word_pattern(steps: list[Mapping]) -> str | None:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def build_pretokenizer(config: Mapping) -> Callable[[str], list[str]]:
    """Build a function that normalizes text and splits it into words, given a tokenizer config.

    Common steps run directly in Python, which is many times faster because it skips the offset
    tracking in ``tokenizers``. Falls back to that library for unsupported steps and for characters
    whose handling may depend on the Unicode version.
    """
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    fallback_tokenizer = tokenizers.Tokenizer.from_str(
        json.dumps({**config, **empty_model})
    )
    normalizers = list(
        map(_build_normalizer, _get_steps(config["normalizer"], "normalizers"))
    )
    pattern = _get_word_pattern(_get_steps(config["pre_tokenizer"], "pretokenizers"))
    word_regex = regex.compile(pattern) if pattern and all(normalizers) else None

    def pretokenize(text: str) -> list[str]:
        if word_regex and not word_regex.groups and is_unicode_stable(text):
            for normalize in normalizers:
                text = normalize(text)
            return word_regex.findall(text, concurrent=False)
        if normalizers:
            text = fallback_tokenizer.normalizer.normalize_str(text)
        pretokens = fallback_tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [token_to_bytes(symbols).decode() for symbols, _ in pretokens]

    return pretokenize
