import pytest
from pyspark.sql import functions as F

from tests.llm.support import to_multiset
from voxmill.llm import salting
from voxmill.llm.exact_dedup import mark_exact_duplicates
from voxmill.llm.salting import salted_join
from voxmill.llm.simhash import SimHash
from voxmill.scratch import materialize

N_ROWS = 60_000


@pytest.fixture
def unaided(configure):
    """Disable automatic broadcast joins and AQE so that Spark does not mitigate skew itself."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )


def create_skewed_df(spark):
    """Return a DataFrame where a third of the rows share the hot key 0 and the rest have unique values."""
    return spark.range(N_ROWS).withColumn(
        "value", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(salting, "MIN_SHARE_ROWS", 2)
    rows = [
        *((n, "hot") for n in range(50)),
        (1, "hot"),
        (None, "hot"),
        (1, "alone"),
        (2, "unknown"),
        (3, None),
    ]
    df = spark.createDataFrame(rows, "id long, value string")
    group_rows = [("hot", 52, 7), ("alone", 1, 8), ("absent", 0, 9), (None, 1, 10)]
    groups_df = spark.createDataFrame(group_rows, "value string, size long, fact int")
    for right_df in groups_df, groups_df.limit(0):
        assert to_multiset(
            salted_join(df, right_df, "value", "size", how)
        ) == to_multiset(df.join(right_df, "value", how).drop("size"))


def test_salted_join_spreads_hot_key_across_partitions(spark, unaided):
    df = create_skewed_df(spark)
    groups_df = materialize(df.groupBy("value").count(), "groups")
    assert max_partition_size(df.join(groups_df.select("value"), "value")) > N_ROWS / 3
    assert max_partition_size(salted_join(df, groups_df, "value", "count")) < N_ROWS / 7


@pytest.mark.parametrize(
    "mark, size",
    [(mark_exact_duplicates, "group_size"), (SimHash().components, "component_size")],
)
def test_duplicate_texts_are_spread_across_partitions(spark, unaided, mark, size):
    docs = create_skewed_df(spark).select(
        F.col("id").alias("doc_id"), F.col("value").cast("string").alias("text")
    )
    partition_counts = (
        mark(docs)
        .groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col(size) == N_ROWS // 3))
        .collect()
    )
    duplicate_counts = [n for _, n in partition_counts]
    assert (
        sum(duplicate_counts) == N_ROWS // 3
        and max(duplicate_counts) < sum(duplicate_counts) / 3
    )
