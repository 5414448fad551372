"""Count unigram tokens without materializing the token sequence."""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Mapping
from operator import itemgetter

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from shopgauge.llm.batches import WordCache, map_texts, with_struct_fields

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_SPANS_WORDS = re.compile(f"[^{SPACE}]{SPACE}")


def mark_spaces(text: str) -> str:
    """Replace spaces with the SentencePiece space marker, and prepend one to non-empty text."""
    return text and SPACE + text.replace(" ", SPACE)


class UnigramCounter:
    """Counts the tokens in a text's best segmentation under the given piece ``scores``.

    An Aho-Corasick automaton yields all matching pieces by end position, longest first. The Viterbi
    search keeps only the best score and token count for the last few positions in a ring buffer,
    with no lattice or backtracking.

    Segmentation follows the unigram models of SentencePiece and ``tokenizers``. A path is replaced
    only by a strictly better one, so ties go to the longer final piece. Out-of-vocabulary
    characters are unknown: with ``byte_fallback`` they count as one token per UTF-8 byte, and
    otherwise consecutive unknowns count as one token. Scores are summed in double precision, as in
    ``tokenizers``; SentencePiece agrees unless its single precision rounds two paths to a tie.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        *,
        byte_fallback: bool = False,
        normalise: Callable[[str], str] = mark_spaces,
    ) -> None:
        self.byte_fallback = byte_fallback
        self.normalise = normalise
        self.characters = frozenset(piece for piece in scores if len(piece) == 1)
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.ring = 1 << max(map(len, scores)).bit_length()
        fuses_unknown_spaces = SPACE not in self.characters and not byte_fallback
        self.words_are_apart = not (
            fuses_unknown_spaces or any(map(_SPANS_WORDS.search, scores))
        )
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, False))
        self.automaton.make_automaton()

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramCounter:
        """Build a counter from a SentencePiece model's normal pieces, scores and normaliser.

        A BPE model is also read as a unigram vocabulary, so its counts reflect the best-scoring
        segmentation rather than its merge rules.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            index for index in ids if not any(check(index) for check in reserved_checks)
        ]
        return cls(
            {model.id_to_piece(index): model.get_score(index) for index in normal_ids},
            byte_fallback=any(map(model.is_byte, ids)),
            normalise=lambda text: model.normalize(text),
        )

    def words(self, text: str) -> list[str]:
        """Normalise the text and split it into words, unless a token could span a word boundary."""
        text = self.normalise(text)
        return _WORD.findall(text) if self.words_are_apart else [text]

    def count(self, word: str) -> int:
        """Count the tokens in already normalised text."""
        matches = self.automaton.iter(word)
        if not self.characters.issuperset(word):
            unknown = (1, self.unknown_score, True)
            unknown_matches = (
                (i, unknown)
                for i, char in enumerate(word)
                if char not in self.characters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        mask = self.ring - 1
        best_scores = [0.0] * self.ring
        counts = [0] * self.ring
        last_end = last_unknown = -2
        for end, (length, piece_score, is_unknown) in matches:
            slot = end & mask
            prev_slot = (end - length) & mask
            score = best_scores[prev_slot] + piece_score
            if end != last_end or score > best_scores[slot]:
                last_end, best_scores[slot], counts[slot] = (
                    end,
                    score,
                    counts[prev_slot] + 1,
                )
                if is_unknown:
                    if self.byte_fallback:
                        counts[slot] += len(word[end].encode()) - 1
                    elif last_unknown == end - 1:
                        counts[slot] -= 1
                    last_unknown = end
        return counts[last_end & mask]


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each full ``text``.

    Null or empty text has zero tokens, and invalid UTF-8 is decoded as U+FFFD. Rows are processed
    independently, with no shuffle, and each task caches token counts per word.
    """
    cache = WordCache(counter.count)

    def count_batch(texts: list[bytes]) -> list[tuple[int]]:
        words_per_text = (
            counter.words(text.decode(errors="replace")) for text in texts
        )
        return [(sum(map(cache.__getitem__, words)),) for words in words_per_text]

    return with_struct_fields(
        docs, map_texts("text", count_batch, "struct<n_tokens bigint>")
    )
