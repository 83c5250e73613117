"""A Bloom filter built from native Spark SQL functions, which lets most rows bypass a shuffle."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.llm.documents import wrap_in_struct, document_key
from voxmill.scratch import materialize

MAX_FILTER_BYTES = 256 << 20

# All cells (bits) for a value fall in one 64-bit word, so they fit in a single long. Words are stored in blocks the
# size of a Spark bitmap, so a membership test needs only one lookup.
_WORD_CELLS = 64
_BLOCK_CELLS = 1 << 15
_BLOCK_WORDS = _BLOCK_CELLS // _WORD_CELLS
_NUM_HASHES = 3
# The counting filter is sparse: only words that are hit use space, so it can have many words per row.
_COUNTED_WORDS_PER_ROW = 64
_STORED_CELLS_PER_WORD = 64


def _word(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_blocks * _BLOCK_WORDS))


def _block(word: Column, n_blocks: int) -> Column:
    return (F.call_function("div", word, F.lit(_BLOCK_WORDS)) % n_blocks).alias("block")


def _hash_bit_positions(column: str) -> list[Column]:
    return [
        F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(_WORD_CELLS)).cast("int")
        for seed in range(_NUM_HASHES)
    ]


def _cell_index(word: Column, bit: Column) -> Column:
    return word % _BLOCK_WORDS * _WORD_CELLS + bit


def _is_cell_set(cell: Column) -> Column:
    byte = F.substring("bitmap", F.shiftright(cell, 3).cast("int") + 1, F.lit(1))
    return F.getbit(
        F.conv(F.hex(byte), 16, 10).cast("int"), (cell % 8).cast("int")
    ).eqNullSafe(1)


def build_filter_words(
    df: DataFrame, column: str, min_count: int, n_blocks: int
) -> DataFrame:
    """Return each ``word`` with bits that may be hit by at least ``min_count`` rows, and the ``mask`` of those bits.

    Map-side aggregation means each task shuffles at most one row per value, however frequent the value is.
    The mask is exact for words with exactly ``min_count`` rows. For words with more, it includes every bit hit.
    """
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        for bit in _hash_bit_positions(column)
    )
    mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)
    merged_mask = F.when(F.count("*") == min_count, F.bit_and("mask")).when(
        F.count("*") > min_count, F.bit_or("mask")
    )
    masks_df = df.select(_word(column, n_blocks).alias("word"), mask.alias("mask"))
    return (
        masks_df.groupBy("word")
        .agg(merged_mask.alias("mask"))
        .filter(F.col("mask") != 0)
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over column values that occur at least a given number of times, with no false negatives.

    Hits are counted in a sparse, distributed filter. Its qualifying words are then folded into a dense filter sized
    by the number of those words rather than the row count. ``max_bytes`` caps the dense filter to bound the
    broadcast size. Reaching the cap increases the false positive rate but does not affect results.
    """

    column: str
    blocks: DataFrame
    n_counted_blocks: int
    n_blocks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        column: str,
        min_count: int = 1,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "BloomFilter":
        """Build a filter for values in at least ``min_count`` rows. ``df`` is counted first, so materialize it."""
        n_counted_blocks = df.count() * _COUNTED_WORDS_PER_ROW // _BLOCK_WORDS + 1
        words_df = materialize(
            build_filter_words(df, column, min_count, n_counted_blocks), "bloom-words"
        )
        n_target_blocks = words_df.count() * _STORED_CELLS_PER_WORD // _BLOCK_CELLS + 1
        n_blocks = max(1, min(n_target_blocks, 8 * max_bytes // _BLOCK_CELLS))
        set_bits = F.filter(
            F.sequence(F.lit(0), F.lit(_WORD_CELLS - 1)),
            lambda bit: F.getbit("mask", bit) == 1,
        )
        blocks_df = (
            words_df.select("*", _block(F.col("word"), n_blocks))
            .repartition("block")
            .withColumn("bit", F.explode(set_bits))
            .groupBy("block")
            .agg(
                F.bitmap_construct_agg(_cell_index(F.col("word"), F.col("bit"))).alias(
                    "bitmap"
                )
            )
        )
        return cls(
            column, materialize(blocks_df, "bloom-filter"), n_counted_blocks, n_blocks
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        word = _word(self.column, self.n_counted_blocks)
        probed_df = df.select("*", _block(word, self.n_blocks)).join(
            F.broadcast(self.blocks), "block", "left"
        )
        might_contain = reduce(
            and_,
            (
                _is_cell_set(_cell_index(word, bit))
                for bit in _hash_bit_positions(self.column)
            ),
        )
        return probed_df.filter(might_contain).select(df.columns), probed_df.filter(
            ~might_contain
        ).select(df.columns)


def join_decisions(
    docs_df: DataFrame, decisions_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join materialized decisions, one per ``key``, to the documents that pass a Bloom pre-filter.

    Returns the struct-wrapped candidate documents left-joined to their decisions, and the unwrapped documents that
    definitely have no decision. The latter make up nearly all of a corpus, and their text is not shuffled.
    """
    candidates_df, unmatched_df = BloomFilter.of(decisions_df, "key").split(
        wrap_in_struct(docs_df, document_key())
    )
    return candidates_df.join(decisions_df, "key", "left"), unmatched_df.select("row.*")
