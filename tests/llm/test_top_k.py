import duckdb
import numpy as np
import pytest

from tests.llm.support import to_multiset
from voxmill.llm import queries, queries_sql
from voxmill.llm.top_k import EUCLIDEAN, INNER_PRODUCT, TopKSearch, segment_statistics


def run_reference_sql(path_glob):
    connection = duckdb.connect()
    connection.read_parquet(path_glob).create_view("embeddings")
    return to_multiset(connection.sql(queries_sql.NEAREST_VECTORS).fetchall())


def test_query_matches_reference_sql(spark, tables):
    assert to_multiset(queries.nearest_vectors(spark, tables)) == run_reference_sql(
        f"{tables}/embeddings.parquet"
    )


def test_excludes_invalid_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (3, [0.0, 0.0]),
        (4, [1.0]),
    ]
    rows += [
        (50, None),
        (100, [None, 1.0]),
        (5, [float("nan"), 1.0]),
        (6, [float("inf"), 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(150, [])]
    schema = "vec_id long, embedding array<float>, score int, vector int"
    df = spark.createDataFrame([(*row, 1, 2) for row in rows], schema)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert to_multiset(queries.nearest_vectors(spark, str(tmp_path))) == to_multiset(
        [(0, 1, 1, 32640), (0, 2, 2, 32640), (0, 3, 3, 0)]
    )


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows_long(
    spark, tmp_path
):
    def find_nearest(subdir: str, rows: list):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        df.write.parquet(f"{tmp_path}/{subdir}/embeddings.parquet")
        return queries.nearest_vectors(spark, f"{tmp_path}/{subdir}").orderBy("rank")

    rows = [
        (0, [1.0, 0.0, 1.0]),
        (1, [2e7, 1.0, 0.0]),
        (2, [0.5, 3e38, 0.0]),
        (3, [1e30, 1.0, -1e30]),
    ]
    rows += [(4, [-1e30, 0.0, 0.0]), (5, [0.25, 0.0, 0.0]), (6, [-1.0, 0.0, 0.0])]
    expected = [(1, 2 * 10**7 * 65536), (2, 32768), (5, 16384), (3, 0), (6, -65536)]
    assert [
        (row.vec_id, row.score) for row in find_nearest("fits", rows).collect()
    ] == expected
    with pytest.raises(
        Exception, match="the score of 4 for query 0 does not fit a long"
    ):
        find_nearest("overflows", rows[:-1]).collect()


@pytest.mark.parametrize(
    "metric, width, spread",
    [(INNER_PRODUCT, 21, 2), (EUCLIDEAN, 7, 3), (INNER_PRODUCT, 4, 10**9)],
)
def test_tiled_search_with_ties_matches_brute_force(spark, metric, width, spread):
    vectors = np.random.default_rng(width).integers(-spread, spread, (900, width))
    vectors[::3] = vectors[0]
    scores = (
        vectors @ vectors.T
        if metric == INNER_PRODUCT
        else -((vectors[:, None] - vectors) ** 2).sum(2)
    )
    expected = []
    for query_id in range(0, 900, 20):
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores[query_id], kind="stable")
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[query_id, vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, vector array<long>"
    )
    search = TopKSearch(4, metric, queries_per_tile=20, candidates_per_tile=400)
    assert to_multiset(search.search(df.filter("vec_id % 20 = 0"), df)) == to_multiset(
        expected
    )


def test_finer_segments_give_tighter_lower_bounds():
    vectors = np.random.default_rng(0).integers(-99, 99, (200, 64))
    bounds = [
        ((level - level[0]) ** 2).sum(1)
        for level in (*segment_statistics(vectors), vectors)
    ]
    assert len(bounds) == 5 and (np.diff(bounds, axis=0) >= -1e-6).all()
