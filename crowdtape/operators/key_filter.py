"""Approximate membership tests against a large key set, without shuffling the probed rows.

Keys are hashed into a blocked Bloom filter (Putze et al., WEA 2007): a table of 64-bit words in which each key sets
a few bits of a single word. With one row per eight keys and a fixed size cap, the filter can be broadcast even when
the keys cannot. Once it reaches the cap, additional keys only increase the false positive rate.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from crowdtape.operators.joins import (
    MAX_BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    SLOT_BYTES,
)
from crowdtape.storage.scratch import materialize

KEYS_PER_WORD, BITS_PER_KEY = 8, 4
WORD_BYTES = ROW_OVERHEAD_BYTES + 2 * SLOT_BYTES


class KeyFilter:
    """Bloom filter over `keys`, sized for about `count` rows. `size` is its estimated broadcast size in bytes."""

    def __init__(self, keys: DataFrame, count: int):
        self._schema = keys.schema
        self._length = max(
            1, min(math.ceil(count / KEYS_PER_WORD), MAX_BROADCAST_BYTES // WORD_BYTES)
        )
        self._words = materialize(
            self._hashed(keys).groupBy("_word").agg(bit_or("_bits").alias("_set"))
        )
        self.size = self._length * WORD_BYTES

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches. Key columns are matched by name."""
        probed = self._hashed(df).join(broadcast(self._words), "_word", "left")
        might_match = col("_set").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
        return probed.filter(might_match).select(df.columns), probed.filter(
            ~might_match
        ).select(df.columns)

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn(
            "_hash",
            xxhash64(
                *(col(field.name).try_cast(field.dataType) for field in self._schema)
            ),
        )
        bit_positions = (
            shiftrightunsigned("_hash", 58 - 6 * i).bitwiseAND(63)
            for i in range(BITS_PER_KEY)
        )
        bit_masks = (
            call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
            for pos in bit_positions
        )
        word_index = col("_hash").bitwiseAND(2**32 - 1) % self._length
        return hashed.withColumns(
            {
                "_word": word_index,
                "_bits": reduce(lambda left, right: left.bitwiseOR(right), bit_masks),
            }
        )
