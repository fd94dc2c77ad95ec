"""A blocked Bloom filter stored as a table of 64-bit words, so that it scales with the number of rows.

All bits for a row are in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
Building therefore takes one aggregation and probing one join, and the filter never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import quoted, row_hash

# 16 bits per row, with 5 of them set, give a false positive rate of about 0.5%.
_ROWS_PER_WORD = 4
_BITS_SET_PER_ROW = 5


@dataclass(frozen=True)
class BloomFilter:
    """Parameters of a Bloom filter over ``columns``. Its bitset is a DataFrame of ``word_no`` and ``bits``."""

    columns: Sequence[str]
    size: int

    @classmethod
    def for_rows(cls, columns: Sequence[str], expected_rows: int) -> BloomFilter:
        return cls(columns, expected_rows // _ROWS_PER_WORD + 1)

    def words(
        self, df: DataFrame, existing_words_df: DataFrame | None = None
    ) -> DataFrame:
        """Build the bitset for ``df``, merged with ``existing_words_df`` if provided."""
        masks_df = df.select(
            self._word_no().alias("word_no"), self._bits().alias("bits")
        )
        masks_df = (
            masks_df
            if existing_words_df is None
            else masks_df.unionByName(existing_words_df)
        )
        return masks_df.groupBy("word_no").agg(F.bit_or("bits").alias("bits"))

    def screen(self, df: DataFrame, words_df: DataFrame, output_col: str) -> DataFrame:
        """Probe the filter and add ``output_col``, which is false only for rows that were definitely never added."""
        lookup_df = words_df.select(
            F.col("word_no").alias("_word_no"), F.col("bits").alias("_bits")
        )
        probe_df = df.withColumns(
            {"_word_no": self._word_no(), "_wanted": self._bits()}
        )
        is_hit = (
            F.col("_bits").bitwiseAND(F.col("_wanted")).eqNullSafe(F.col("_wanted"))
        )
        return probe_df.join(lookup_df, "_word_no", "left").select(
            *map(quoted, df.columns), is_hit.alias(output_col)
        )

    def _word_no(self) -> Column:
        return F.pmod(row_hash(self.columns, "word"), F.lit(self.size))

    def _bits(self) -> Column:
        """Build the row's bitmask. Each 6-bit chunk of the hash selects one bit of the word."""
        hash_value = row_hash(self.columns, "bits")
        mask = F.lit(0).cast("bigint")
        for index in range(_BITS_SET_PER_ROW):
            bit_position = (
                F.shiftright(hash_value, 6 * index).bitwiseAND(63).cast("int")
            )
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
            )
        return mask
