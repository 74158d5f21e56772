"""User activity bitmaps with one bit per day or week.

Most engagement metrics check whether a user was active in a date range. Aggregating the log into
bitmaps once gives exact results for any such range. ``bit_or`` has a fixed-size buffer and is
partially aggregated before the shuffle, so a user with billions of rows costs one row per task.

A *slot* is a day or week index. ``Bitmap`` covers a known range of slots with one row per user;
``build_bitmap_blocks`` covers arbitrary slots with one row per user and 64-slot block.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.operators.filters import drop_null_users

WORD_BITS = 64


def _shift_left(bits: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", bits, num_bits)


def _bit_mask(slot: Column) -> Column:
    """Return the slot's mask within its word. Shifts use only the low six bits of the distance."""
    return _shift_left(F.lit(1).cast("long"), slot)


def _bitwise_or_all(words: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), words)


def _bits_between(word: Column, low: Column, high: Column) -> Column:
    """Extract bits ``low`` through ``high`` of ``word``, without preserving their positions."""
    low = F.greatest(low, F.lit(0))
    high = F.least(high, F.lit(WORD_BITS - 1))
    shifted = F.call_function("shiftrightunsigned", word, low)
    return F.when(
        low <= high, _shift_left(shifted, low - high + (WORD_BITS - 1))
    ).otherwise(0)


@dataclass(frozen=True)
class Bitmap:
    """A bitmap over slots 0 to ``slots - 1``, stored as one column per 64-bit word."""

    name: str
    slots: int

    def of(self, *slots: Column) -> list[Column]:
        """Return aggregates that set each row's slot bits, ignoring null or out-of-range slots."""

        def build_word_mask(base: int) -> Column:
            last_slot = min(base + WORD_BITS, self.slots) - 1
            return _bitwise_or_all(
                F.when(s.between(base, last_slot), _bit_mask(s)).otherwise(0)
                for s in slots
            )

        return [
            F.bit_or(build_word_mask(base)).alias(word)
            for base, word in self._words().items()
        ]

    def merged(self) -> list[Column]:
        """Return aggregates that merge bitmaps across rows with bitwise OR."""
        return [F.bit_or(word).alias(word) for word in self._words().values()]

    def has(self, slot: Column) -> Column:
        """Check whether a slot is set."""
        return self.any_between(slot, slot)

    def any_between(self, low: Column, high: Column) -> Column:
        """Check whether any slot from ``low`` to ``high`` (inclusive) is set."""
        return _bitwise_or_all(self._between(low, high)) != 0

    def count_between(self, low: Column, high: Column) -> Column:
        """Count the set slots from ``low`` to ``high`` (inclusive)."""
        return reduce(operator.add, map(F.bit_count, self._between(low, high)))

    def count(self) -> Column:
        """Count the set slots."""
        return reduce(operator.add, map(F.bit_count, self._words().values()))

    def as_blocks(self, user_bitmaps: DataFrame, origin: Column) -> DataFrame:
        """Convert bitmaps to the ``build_bitmap_blocks`` schema, mapping slot 0 to ``origin``."""
        block_structs = (
            F.struct((origin + base).alias("base"), F.col(word).alias("bits"))
            for base, word in self._words().items()
        )
        return user_bitmaps.select("user_id", F.inline(F.array(*block_structs))).filter(
            F.col("bits") != 0
        )

    def _words(self) -> dict[int, str]:
        return {base: f"{self.name}_{base}" for base in range(0, self.slots, WORD_BITS)}

    def _between(self, low: Column, high: Column) -> list[Column]:
        words = self._words().items()
        return [
            _bits_between(F.col(word), low - base, high - base) for base, word in words
        ]


def build_bitmap_blocks(
    activity: DataFrame, slot: Column, *aggregates: Column
) -> DataFrame:
    """Return ``base`` (the first slot), ``bits`` and any aggregates per user and 64-slot block.

    Rows with a null slot form a block with null ``base`` and ``bits``, so that they still count
    in the aggregates.
    """
    grouped = drop_null_users(activity).groupBy(
        "user_id", slot.bitwiseAND(-WORD_BITS).alias("base")
    )
    return grouped.agg(F.bit_or(_bit_mask(slot)).alias("bits"), *aggregates)


def any_slot_between(low: Column, high: Column) -> Column:
    """Aggregate a user's blocks to check whether any slot in the range is set. Never null."""
    base = F.col("base")
    return F.count_if(_bits_between(F.col("bits"), low - base, high - base) != 0) > 0


def count_set_slots() -> Column:
    """Aggregate a user's blocks to count the set slots."""
    return F.zeroifnull(F.sum(F.bit_count("bits")))


def explode_set_slots(user_blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per set ``slot``."""
    bit_positions = user_blocks.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))
    )
    return (
        bit_positions.filter(F.getbit("bits", "bit") == 1)
        .withColumn("slot", F.col("base") + F.col("bit"))
        .drop("base", "bits", "bit")
    )
