"""Quarantine table that stores invalid input with the failure reason, so bad records never fail a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.operators.problems import filter_errors, drop_errors
from voxmill.sources.tables import AppendTable


class Quarantine:
    def __init__(self, spark: SparkSession, location: str):
        self._table = AppendTable(spark, location, schemas.QUARANTINE)

    def read(self) -> DataFrame:
        return self._table.read()

    def add(
        self,
        df: DataFrame,
        step: str,
        source: str = "path",
        position: str | None = None,
        batch: str | int | None = None,
    ) -> DataFrame:
        """Append the error rows to the quarantine table and return them as stored.

        ``source`` and ``position`` name the columns that locate each error. A named ``batch`` is written only once.
        """
        rejected_df = filter_errors(df).select(
            F.lit(step).alias("step"),
            F.col(source).alias("source"),
            (F.col(position) if position else F.lit(None)).alias("position"),
            "problem",
            "detail",
            F.current_timestamp().alias("quarantined_at"),
        )
        return self._table.append(rejected_df, batch)

    def add_once(self, df: DataFrame, step: str, source: str = "path") -> bool:
        """Quarantine the error rows of a materialized DataFrame, unless the same set of rows was already added.

        Returns whether ``df`` contains any error rows.
        """
        checksum = (
            filter_errors(df)
            .agg(F.sum(F.xxhash64(*df.columns).cast("decimal(19, 0)")))
            .first()[0]
        )
        if checksum is not None:
            self.add(df, step, source, batch=f"{step}-{checksum}")
        return checksum is not None

    def set_aside(self, df: DataFrame, step: str, **add_kwargs: str | int) -> DataFrame:
        """Quarantine the error rows and return the valid ones.

        This evaluates ``df`` twice, so materialize it first if it is expensive to compute.
        """
        self.add(df, step, **add_kwargs)
        return drop_errors(df)
