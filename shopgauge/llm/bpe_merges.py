"""Apply BPE merges to a stream of symbols with bounded lookahead."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import repeat

_NO_MERGE = 1 << 62


class Merges:
    """Ranked BPE merge rules over ``vocabulary`` token IDs. ``suffix`` marks the end of a word."""

    def __init__(
        self,
        pairs: Sequence[Sequence[str]],
        vocabulary: Mapping[str, int],
        suffix: str = "",
    ) -> None:
        self.ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        self.results = [vocabulary[left + right] for left, right in pairs]
        self.lengths = {
            index: 1
            for token, index in vocabulary.items()
            if len(token.removesuffix(suffix)) == 1
        }
        for (left, right), merged in zip(self.ranks, self.results, strict=True):
            if (
                merged in self.lengths
                or left not in self.lengths
                or right not in self.lengths
            ):
                raise ValueError(
                    "Each token must be made by one merge, after both of its parts."
                )
            self.lengths[merged] = self.lengths[left] + self.lengths[right]
        self.lookahead = self._sufficient_lookahead()

    def apply(self, symbols: Iterable[int]) -> list[int]:
        """Repeatedly merge the lowest-ranked pair (leftmost on ties) until no merge applies."""
        tokens, get_rank = list(symbols), self.ranks.get
        ranks = [*map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE)), _NO_MERGE]
        while (rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(rank)
            tokens[pos] = token = self.results[rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], token), _NO_MERGE)
            if pos + 1 < len(tokens):
                ranks[pos] = get_rank((token, tokens[pos + 1]), _NO_MERGE)
        return tokens

    def release(self, buffer: list[int], symbols: Iterable[int]) -> Iterator[int]:
        """Append a partial word's ``symbols`` to ``buffer``, removing and yielding stable tokens.

        A token is stable once more than ``lookahead`` symbols follow it. The extra symbol is needed
        because it may end the word. ``buffer`` never exceeds ``3 * lookahead + 2`` symbols.
        """
        for symbol in symbols:
            buffer.append(symbol)
            if len(buffer) >= 3 * self.lookahead + 2:
                for token in self.apply(buffer):
                    if len(buffer) - self.lengths[token] <= self.lookahead:
                        break
                    del buffer[: self.lengths[token]]
                    yield token

    def _sufficient_lookahead(self) -> int:
        """Return an upper bound on how many trailing symbols further input can retokenize.

        Instability propagates left one token at a time, and only through merges of increasing rank:
        if a merge's right token is unstable, so are its left token and its result. ``max_distance``
        is how far from the end of the word an unstable token can start. See Berglund and van der
        Merwe, "Formalizing BPE tokenization", 2023.
        """
        max_distance = Counter()
        for (left, right), merged in zip(self.ranks, self.results):
            max_distance[left] = max_distance[merged] = max(
                max_distance[left], self.lengths[left] + max_distance[right]
            )
        return max(max_distance.values(), default=0)
