"""Encode a mapping from integer keys to a few labels as one bitmap per label and block.

Dense keys take about one byte each, so a table that is far too large to broadcast may fit once
packed. Sparse keys gain nothing; measure the packed size before use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions.columns import named

_WORDS_PER_BLOCK = 8


def _get_bit_position(key: str) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index within the block, and bit index within the word."""
    word = F.pmod(F.shiftright(key, 6), _WORDS_PER_BLOCK)
    bit = F.pmod(key, 64)
    return F.shiftright(key, 9), word.cast("int"), bit.cast("int")


def pack_bitmaps(df: DataFrame, key: str, label: str) -> DataFrame:
    """Pack a DataFrame into bitmaps. ``key`` must be a unique bigint column."""
    block, word, bit = _get_bit_position(key)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    words = (
        F.bit_or(F.when(word == i, mask).otherwise(0)) for i in range(_WORDS_PER_BLOCK)
    )
    return df.groupBy(block.alias("_block"), label).agg(F.array(*words).alias("_words"))


def join_bitmaps(df: DataFrame, bitmaps: DataFrame, key: str, how: str) -> DataFrame:
    """Broadcast join to ``bitmaps``, equivalent to an inner or left join to the unpacked table."""
    block, word, bit = _get_bit_position(key)
    join_condition = (block == F.col("_block")) & (
        F.getbit(F.get("_words", word), bit) == 1
    )
    joined = df.join(F.broadcast(bitmaps), join_condition, how).drop("_block", "_words")
    return joined.select(key, *(named(name) for name in joined.columns if name != key))
