"""Salted join of rows to per-group data, for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A salt bucket's target size exceeds 1 / MAX_SPLIT_GROUPS of all grouped rows, which caps the keys to broadcast.
MAX_SPLIT_GROUPS = 100_000
MIN_SHARE_ROWS = 1000


def salted_join(
    df: DataFrame, groups_df: DataFrame, key: str, size: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a materialized table with one row per ``key`` and the group's row count in ``size``.

    Large groups are split into salt buckets of about equal size, and the group's row is replicated for each bucket.
    The salt is a hash of the row's columns, so it is deterministic across task retries. The result is the same as
    for an unsalted join, without the ``size`` column.
    """
    n_rows = groups_df.agg(F.sum(size)).first()[0] or 0
    rows_per_bucket = max(n_rows // MAX_SPLIT_GROUPS + 1, MIN_SHARE_ROWS)
    bucket_counts = groups_df.withColumn(
        "_n_shares", F.floor(F.col(size) / rows_per_bucket) + 1
    ).drop(size)
    skewed_keys = bucket_counts.filter(F.col("_n_shares") > 1).select(key, "_n_shares")

    salt = F.zeroifnull(F.pmod(F.xxhash64(*df.columns), F.col("_n_shares")))
    salted_df = df.join(F.broadcast(skewed_keys), key, "left").withColumn(
        "_share", salt
    )
    replicated_df = bucket_counts.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.col("_n_shares") - 1))
    )
    return salted_df.join(replicated_df, [key, "_share"], how).drop(
        "_share", "_n_shares"
    )
