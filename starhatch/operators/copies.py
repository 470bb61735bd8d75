"""Deduplicate wide rows without shuffling the rows that occur only once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starhatch.scratch import materialize

FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of keys, stored as a table of its non-zero 64-bit words.

    The table has at most ``FILTER_WORDS`` rows, so it can be broadcast regardless of the number of keys. The false
    positive rate is about 1% at ten million keys and grows with more keys. There are no false negatives.
    """

    words: DataFrame
    on: Sequence[str]

    @classmethod
    def of(cls, keys_df: DataFrame, on: Sequence[str]) -> "KeyFilter":
        words_df = keys_df.groupBy(_word(on).alias("_word")).agg(
            bit_or(_bits(on)).alias("_bits")
        )
        return cls(materialize(words_df), list(on))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        words_df = broadcast(self.words)
        might_contain = (_word(self.on) == col("_word")) & (
            col("_bits").bitwiseAND(_bits(self.on)) == _bits(self.on)
        )
        return df.join(words_df, might_contain, "left_semi"), df.join(
            words_df, might_contain, "left_anti"
        )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> KeyFilter:
    """Build a Bloom filter of the keys that occur more than once. Only the key columns are read."""
    return KeyFilter.of(
        df.groupBy(*key).agg(count("*").alias("_rows")).filter(col("_rows") > 1), key
    )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical.

    ``df`` is read multiple times, so it should be a plain scan.
    """
    candidates_df, unique_df = find_duplicate_keys(df, key).split(df)
    return unique_df.unionByName(candidates_df.dropDuplicates(list(key)))


def _word(key: Sequence[str]) -> Column:
    return pmod(shiftright(xxhash64(*key), 12), lit(FILTER_WORDS))


def _bits(key: Sequence[str]) -> Column:
    bit_positions = (
        shiftright(xxhash64(*key), shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_mask, second_mask = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    return first_mask.bitwiseOR(second_mask)
