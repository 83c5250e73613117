"""Generic row operations that stay parallel under key skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxmill.functions.aggregates import nulls_last_sort_key
from voxmill.scratch import materialize

_SLICE_COLUMN = "_slice"
_CONSTANT_KEY_COLUMN = "_only_key"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order`` ascending with nulls last.

    Implemented as an aggregation, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    first_rows = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), nulls_last_sort_key(*order)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*rows.columns)


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    With ``withColumn``, the optimizer may inline an expensive expression into later filters, or into a lambda
    where it would run once per array element. It never moves an expression across a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def range_partition_and_sort(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows globally into range partitions of similar size."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


@dataclass(frozen=True)
class OrderedRows:
    """Computes running sums and maxima in a given order without moving all rows of a key to one task.

    Rows are range-partitioned into slices of similar size, so a skewed key spans many slices. Each running
    value combines a window aggregate over the row's own slice with the totals of the key's preceding
    slices. ``order`` must be unique within a key. With no keys, the whole table is a single sequence.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sliced: DataFrame
    # The same rows with one partition per slice. Needed for window functions, but not for slice totals.
    partitioned: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedRows":
        if not keys:
            rows = rows.withColumn(_CONSTANT_KEY_COLUMN, F.lit(0))
            keys = [_CONSTANT_KEY_COLUMN]
        # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
        sliced = rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
        materialized = materialize(sliced, "ordered")
        return cls(
            keys,
            order,
            materialized,
            materialized.repartitionById(
                max(len(materialized.inputFiles()), 1), _SLICE_COLUMN
            ),
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN, _CONSTANT_KEY_COLUMN)

    def running_sums(self, **values: Column) -> "OrderedRows":
        """Add the running sum of each non-null value per key, including the current row."""
        return self._accumulate(
            values,
            F.sum,
            lambda local_sum, carry: F.zeroifnull(carry) + local_sum,
            up_to=0,
        )

    def maxima_before(self, **values: Column) -> "OrderedRows":
        """Add the maximum of each value over the key's preceding rows, or null for its first row."""
        return self._accumulate(values, F.max, F.greatest, up_to=-1)

    def _accumulate(
        self,
        values: dict[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        up_to: int,
    ) -> "OrderedRows":
        keys = self.keys
        slice_keys = [*self.keys, _SLICE_COLUMN]
        frame_start = Window.unboundedPreceding
        preceding_slices = (
            Window.partitionBy(*keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(frame_start, -1)
        )
        within_slice = (
            Window.partitionBy(*slice_keys)
            .orderBy(*self.order)
            .rowsBetween(frame_start, up_to)
        )
        carry = F.struct(
            *(aggregate(name).over(preceding_slices).alias(name) for name in values)
        )
        # Only the first key in a slice can have preceding slices, so there is at most one carry row per slice.
        carry_df = (
            self.sliced.groupBy(*slice_keys)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .withColumns(
                {"_carry": carry, "_n_earlier": F.count("*").over(preceding_slices)}
            )
            .filter(F.col("_n_earlier") > 0)
            .select(F.struct(*slice_keys).alias("_piece"), "_carry")
        )
        running_cols = {
            name: combine(aggregate(value).over(within_slice), F.col("_carry")[name])
            for name, value in values.items()
        }
        join_conditions = [
            F.col(name).eqNullSafe(F.col("_piece")[name]) for name in slice_keys
        ]
        joined = self.partitioned.join(F.broadcast(carry_df), join_conditions, "left")
        result = joined.withColumns(running_cols).drop("_piece", "_carry")
        return replace(self, sliced=result, partitioned=result)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key. Safe for heavily skewed keys."""
    return OrderedRows.of(rows, keys, order).running_sums(**{output_col: F.lit(1)}).rows
