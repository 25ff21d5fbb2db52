"""A keyed permutation of mixed-radix numbers, as a Feistel network of SQL expressions."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

from custlens.llm.frames import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """The permutation for one secret and tweak, or its inverse.

    The halves of the network are the even and the odd places. Each round adds to the places of one
    half, modulo their radix, a SHA-256 of the key and the other half. So every round can be undone,
    and no place ever leaves its range.
    """

    secret: str = field(repr=False)
    tweak: str
    inverse: bool = False

    def permute(self, places: Column, radices: Column) -> Column:
        """Another array of numbers, each from 0 to below the radix at its index."""
        first, last = (ROUNDS - 1, 0) if self.inverse else (0, ROUNDS - 1)
        rounds = sequence(lit(first), lit(last))
        return let(
            radices,
            lambda limits: aggregate(
                rounds,
                places.cast("array<long>"),
                lambda state, number: self._round(state, limits, number),
            ),
        )

    def permute_valid(
        self,
        places: Column,
        radices: Column,
        is_valid: Callable[[Column], Column],
        n_invalid: int,
    ) -> Column:
        """Permute a valid number again and again until it is valid once more (cycle walking).

        That is a permutation of the valid numbers. It meets no invalid one twice, so it always ends
        if there are at most `n_invalid` of these.
        """

        def walk(state: Column, number: Column) -> Column:
            has_arrived = (number > 0) & is_valid(state)
            return when(has_arrived, state).otherwise(self.permute(state, radices))

        return aggregate(
            sequence(lit(0), lit(n_invalid)), places.cast("array<long>"), walk
        )

    def _round(self, places: Column, radices: Column, number: Column) -> Column:
        def changes(index: Column) -> Column:
            return index % 2 == number % 2

        def moved(seed: Column, place: Column, index: Column) -> Column:
            digest = sha2(concat_ws(":", seed, index), 256)
            step = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = pmod(
                place - step if self.inverse else place + step, radices[index]
            )
            return when(changes(index), shifted).otherwise(place)

        key = hashlib.sha256(f"{self.tweak}:{self.secret}".encode()).hexdigest()
        resting = F.filter(places, lambda _, index: ~changes(index)).cast(
            "array<string>"
        )
        return let(
            sha2(concat_ws(":", lit(key), size(places), number, resting), 256),
            lambda seed: transform(
                places, lambda place, index: moved(seed, place, index)
            ),
        )
