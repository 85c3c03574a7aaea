"""Bitmaps stored as DataFrames, so that they can be built in parallel and probed with a join.

Each row holds one ``_block`` of the bitmap as an array of 64-bit ``_words``. Blocks with no bits set are omitted.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 64


class BitMask(NamedTuple):
    """The bits that represent a row: ``mask`` within the bitmap word at index ``word``."""

    word: Column
    mask: Column

    @property
    def block(self) -> Column:
        return F.floor(self.word / WORDS_PER_BLOCK).alias("_block")

    @property
    def are_set(self) -> Column:
        """Whether all bits of the mask are set. The row must already be left-joined to its block."""
        return (
            F.coalesce(F.get("_words", self._slot), F.lit(0)).bitwiseAND(self.mask)
            == self.mask
        )

    def bitmap(self, df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Build the bitmap blocks for all rows of ``df``, with a separate bitmap for each ``per`` group."""
        masks = df.select(
            *per, self.block, self._slot.alias("_slot"), self.mask.alias("_mask")
        )
        slots = (
            masks.repartition(*per, "_block")
            .groupBy(*per, "_block", "_slot")
            .agg(F.bit_or("_mask").alias("_word"))
        )
        blocks = slots.groupBy(*per, "_block").agg(
            F.expr("map_from_entries(collect_list((_slot, _word))) AS _used")
        )
        words_expr = f"transform(sequence(0, {WORDS_PER_BLOCK - 1}), _at -> coalesce(try_element_at(_used, _at), 0L))"
        return blocks.select(*per, "_block", F.expr(words_expr).alias("_words"))

    @property
    def _slot(self) -> Column:
        return (self.word % WORDS_PER_BLOCK).cast("int")


def bitmap_mask(position_col: str) -> BitMask:
    """Map a non-negative integer to its unique bit in a bitmap."""
    return BitMask(F.shiftright(position_col, 6), _single_bit_mask(F.col(position_col)))


def bloom_mask(hash_col: str, num_words: int) -> BitMask:
    """Map a 64-bit hash to four bits of a single word in a Bloom filter of ``num_words`` words."""
    bits = (_single_bit_mask(F.shiftright(hash_col, shift)) for shift in (0, 6, 12, 18))
    return BitMask(
        F.shiftrightunsigned(hash_col, 24) % num_words,
        reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    )


def _single_bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
