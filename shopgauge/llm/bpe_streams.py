"""Streaming BPE encoder and decoder that accept input in chunks of any size."""

from __future__ import annotations

import codecs
import re
import struct
import unicodedata
from collections.abc import Iterable, Sequence

from shopgauge.llm.batches import WordCache
from shopgauge.llm.bpe_file import BpeFile, byte_symbols

# Characters of lookahead needed to confirm a word boundary: "'" and "l" may become "'ll".
_UNDECIDED = 3
# Hangul vowels and final consonants, the only letters that compose with the preceding character.
_JOINING_JAMO = range(0x1160, 0x1200)


class WordEncoder:
    """Incrementally encodes one word at a time, buffering unstable bytes in ``symbols``."""

    def __init__(self, bpe_file: BpeFile) -> None:
        self.merges = bpe_file.merges
        self.inner_symbols = bpe_file.inner_symbols
        self.at_word_end = dict(zip(bpe_file.inner_symbols, bpe_file.last_symbols))
        self.symbols: list[int] = []

    def extend(self, text: str) -> list[int]:
        """Append ``text`` to the current word and return any newly stable tokens."""
        new_symbols = map(self.inner_symbols.__getitem__, text.encode())
        return list(self.merges.release(self.symbols, new_symbols))

    def end(self, text: str) -> bytes:
        """End the current word with ``text`` and return its remaining tokens as packed bytes."""
        stable_tokens = self.extend(text)
        symbols, self.symbols = self.symbols, []
        symbols[-1] = self.at_word_end[symbols[-1]]
        return _pack_tokens(stable_tokens + self.merges.apply(symbols))


class StreamEncoder:
    """Incrementally encodes text to token IDs, packed as little-endian 32-bit integers.

    Call :meth:`feed` with each chunk, then :meth:`finish` to flush and reset the encoder. The
    output is independent of chunk boundaries. Regardless of word length, the state buffered between
    calls is limited to a partial special token, one character with its combining marks, a few
    normalised characters and three times the merge lookahead.
    """

    def __init__(self, bpe_file: BpeFile) -> None:
        self.file = bpe_file
        special_tokens = sorted(bpe_file.specials, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.special_length = max(map(len, special_tokens), default=1)
        self.word = WordEncoder(bpe_file)
        self.whole_words = WordCache(WordEncoder(bpe_file).end)
        self.raw = ""
        self.normalised = ""

    def feed(self, chunk: str) -> bytes:
        """Consume ``chunk`` and return the tokens that further input cannot change."""
        text = self.raw + chunk
        limit = len(text) - self.special_length + 1
        tokens, start = self._through_specials(text, limit)
        end = min(max(start, limit), len(text) - 1)
        while end > start and _is_combining(text[end]):
            end -= 1
        end = max(end, start)
        self.raw = text[end:]
        return tokens + self._continue_text(text[start:end])

    def finish(self, chunk: str = "") -> bytes:
        """Consume the final ``chunk``, return all remaining tokens and reset the encoder."""
        text, self.raw = self.raw + chunk, ""
        tokens, start = self._through_specials(text, len(text))
        return tokens + self._end_text(text[start:])

    def _through_specials(self, text: str, limit: int) -> tuple[bytes, int]:
        """Encode up to the end of the last special token that starts before ``limit``."""
        tokens, start = [], 0
        while (match := self.special.search(text, start)) and match.start() < limit:
            tokens.append(self._end_text(text[start : match.start()]))
            tokens.append(_pack_tokens([self.file.specials[match[0]]]))
            start = match.end()
        return b"".join(tokens), start

    def _end_text(self, raw: str) -> bytes:
        text, self.normalised = self.normalised + self.file.normalise(raw), ""
        return self._complete_words(self.file.words(text))

    def _continue_text(self, raw: str) -> bytes:
        """Encode ``raw``, buffering the trailing words (only the suffix of a long word)."""
        text = self.normalised + self.file.normalise(raw)
        words = self.file.words(text)
        pending_start = len(text)
        word = ""
        while words:
            start = text.rfind(words[-1], 0, pending_start)
            if start + len(words[-1]) + _UNDECIDED <= len(text):
                break
            pending_start, word = start, words.pop()
        # A long word is a run of one character class, so matching can resume from its suffix.
        prefix = word[:-_UNDECIDED]
        self.normalised = text[pending_start + len(prefix) :]
        return self._complete_words(words) + _pack_tokens(self.word.extend(prefix))

    def _complete_words(self, words: list[str]) -> bytes:
        flushed = self.word.end(words.pop(0)) if self.word.symbols and words else b""
        return flushed + b"".join(map(self.whole_words.__getitem__, words))


class StreamDecoder:
    """Incrementally decodes token IDs to text, buffering at most one partial UTF-8 character.

    The output matches ``tokenizers`` for the same file, with special tokens kept and unknown IDs
    skipped. If the file has no decoder, the token strings are joined with spaces. With
    ``readable``, tokens are instead decoded to their underlying bytes, with a space after each
    word. Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, bpe_file: BpeFile, *, readable: bool = False) -> None:
        self.separated = not (readable or bpe_file.has_decoder)
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}

        def token_to_bytes(token: str) -> bytes:
            if self.separated:
                return f" {token}".encode()
            if token in bpe_file.specials:
                return token.encode()
            stem = token.removesuffix(bpe_file.suffix)
            return bytes(map(symbol_to_byte.__getitem__, stem)) + b" " * (stem != token)

        self.meanings = {
            idx: token_to_bytes(token) for idx, token in bpe_file.spellings.items()
        }
        self.characters = codecs.getincrementaldecoder("utf-8")(errors="replace")
        self.at_start = True

    def feed(self, tokens: Iterable[int]) -> str:
        """Consume ``tokens`` and return any fully decoded characters."""
        data = b"".join(filter(None, map(self.meanings.get, tokens)))
        if data and self.at_start:
            data, self.at_start = data[self.separated :], False
        return self.characters.decode(data)

    def finish(self) -> str:
        """Flush any remaining text and reset the decoder."""
        self.at_start = True
        return self.characters.decode(b"", final=True)


def _is_combining(character: str) -> bool:
    return unicodedata.category(character)[0] == "M" or ord(character) in _JOINING_JAMO


def _pack_tokens(tokens: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(tokens)}I", *tokens)
