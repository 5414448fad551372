"""Load the preprocessing rules, merges and vocabulary from a byte-level BPE ``tokenizers`` file."""

from __future__ import annotations

import json
import re
import sys
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers

from shopgauge.llm.bpe_merges import Merges

# Supported pre-tokenization patterns. The first drops whitespace; the second preserves it and is
# the ByteLevel default. Both can be applied to chunked input.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT = dict(
    type="Split", pattern={"Regex": WORD_PATTERN}, behavior="Removed", invert=True
)
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# The normaliser and pre-tokenizer config for each pattern, as serialized in a tokenizer file.
_TEXT_RULES = {
    WORD_PATTERN: (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _COLLAPSE_WHITESPACE,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
        },
    ),
    SPACED_PATTERN: (None, {**_BYTE_LEVEL, "use_regex": True}),
}
# Model and added-token options that must be disabled.
_UNSUPPORTED_OPTIONS = "dropout continuing_subword_prefix ignore_merges single_word lstrip rstrip normalized".split()

# Latin letters and common punctuation: unaffected by NFC and stable across Unicode versions.
_PLAIN = r"\x00-˿‐-‧"
_NOT_PLAIN = re.compile(f"[^{_PLAIN}]")


class BpeFile:
    """A parsed tokenizer file. Truncation, padding and post-processor settings are ignored."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added = config["added_tokens"]
        rules = (config["normalizer"], config["pre_tokenizer"])
        pattern = next(
            (pattern for pattern, known in _TEXT_RULES.items() if known == rules), None
        )
        unsupported = [
            entry.get(key) for entry in (model, *added) for key in _UNSUPPORTED_OPTIONS
        ]
        if model["type"] != "BPE" or pattern is None or any(unsupported):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer of a supported kind."
            )
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"{path} has a decoder that is not supported.")

        vocabulary = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = Merges(pairs, vocabulary, self.suffix)
        self.inner_symbols = [vocabulary[symbol] for symbol in byte_symbols()]
        self.last_symbols = [
            vocabulary[symbol + self.suffix] for symbol in byte_symbols()
        ]
        self.specials = {token["content"]: token["id"] for token in added}
        self.spellings = {
            index: token for token, index in (vocabulary | self.specials).items()
        }
        self.has_decoder = bool(config["decoder"])

        self.lowers = pattern == WORD_PATTERN
        # No need to collapse whitespace, since this pattern drops it anyway.
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        codes = np.arange(sys.maxunicode + 1, dtype="<u4")
        all_chars = (
            codes[(codes < 0xD800) | (codes > 0xDFFF)].tobytes().decode("utf-32-le")
        )
        self._any_words = _compile_pattern(pattern, all_chars)
        self._plain_words = _compile_pattern(
            pattern, "".join(re.findall(f"[{_PLAIN}]+", all_chars))
        )

    def normalise(self, text: str) -> str:
        """Apply NFC normalisation and lowercasing if the tokenizer config enables them."""
        if not self.lowers:
            return text
        return (
            self._normalizer.normalize_str(text)
            if _NOT_PLAIN.search(text)
            else text.lower()
        )

    def words(self, text: str) -> list[str]:
        """Pre-tokenize normalised text into words. Merges never cross word boundaries."""
        return (
            self._any_words if _NOT_PLAIN.search(text) else self._plain_words
        ).findall(text)


def byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table. Visible bytes map to themselves, others to U+0100 on."""
    substitutes = map(chr, range(0x100, 0x200))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [chr(byte) if is_visible[byte] else next(substitutes) for byte in range(256)]


def _compile_pattern(pattern: str, alphabet: str) -> re.Pattern:
    """Compile ``pattern`` with its character classes expanded to ranges over ``alphabet``.

    Class membership comes from ``tokenizers``, because it uses a different Unicode version than
    Python does.
    """
    for char_class in (r"\p{L}", r"\p{N}", r"\s"):
        members = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            alphabet
        )
        codes = np.frombuffer(members.encode("utf-32-le"), "<u4")
        runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
        pattern = pattern.replace(
            char_class, "".join(rf"\U{r[0]:08x}-\U{r[-1]:08x}" for r in runs)
        )
    return re.compile(pattern)
