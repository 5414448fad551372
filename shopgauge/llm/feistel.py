"""Keyed permutations of arbitrary-size integer domains using a Feistel network."""

from __future__ import annotations

import hashlib
import math

ROUNDS = 10


class FeistelPermutation:
    """A keyed permutation of ``range(size)``. Each ``tweak`` selects an independent permutation.

    The network operates on two digits in base ``ceil(sqrt(size))``. Out-of-range results are
    handled by cycle walking (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    The round function is SHAKE-256 over the key, tweak, domain size, round index and one digit.
    """

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self.size = size
        self.base = math.isqrt(size - 1) + 1
        self.width = self.base.bit_length() // 8 + 1
        parts = (key, tweak.encode(errors="replace"), f"{size:x}".encode())
        self.keyed = hashlib.shake_256(
            b"".join(hashlib.sha256(part).digest() for part in parts)
        )

    def encrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self.base)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._round(round_index, right)) % self.base,
                )
            if (value := left * self.base + right) < self.size:
                return value

    def decrypt(self, value: int) -> int:
        while True:
            left, right = divmod(value, self.base)
            for round_index in reversed(range(ROUNDS)):
                left, right = (right - self._round(round_index, left)) % self.base, left
            if (value := left * self.base + right) < self.size:
                return value

    def step(self, value: int, direction: int) -> int:
        """Return the next (1) or previous (-1) value in a keyed cycle over the whole domain.

        Unlike :meth:`encrypt`, this has no fixed points unless ``size`` is 1.
        """
        return self.decrypt((self.encrypt(value) + direction) % self.size)

    def _round(self, round_index: int, digit: int) -> int:
        state = self.keyed.copy()
        state.update(bytes([round_index]) + digit.to_bytes(self.width, "big"))
        # Sixteen extra bytes make the modulo bias negligible.
        return int.from_bytes(state.digest(self.width + 16), "big")
