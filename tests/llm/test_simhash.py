import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from voxmill.llm import queries
from voxmill.llm.components import connected_components
from voxmill.llm.simhash import SimHash


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find, edge))
        parent[larger] = smaller
    return {node: find(node) for node in nodes}


def components(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    roots = find_component_roots(
        distinct,
        (
            pair
            for pair in combinations(distinct, 2)
            if (pair[0] ^ pair[1]).bit_count() <= 2
        ),
    )
    for doc_id, value in fingerprints:
        members = [
            other_id
            for other_id, other_value in fingerprints
            if roots[other_value] == roots[value]
        ]
        yield doc_id, f"{value:016x}", min(
            (member for member in members if member is not None), default=None
        ), len(members)


def test_query_matches_all_pairs_comparison(spark, tables):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_parquet_rows(tables)]
    assert to_multiset(queries.near_duplicate_components(spark, tables)) == to_multiset(
        components(rows)
    )


LONG_TEXT = generate_text(0, 70_000)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, LONG_TEXT + " more"),
    (2, LONG_TEXT),
    (3, "Two\x0bWORDS"),
    (4, "two words"),
]
ROWS += [(5, "É"), (6, "é"), (None, "one")]


def test_components_of_edge_case_rows_match_reference(spark):
    assert to_multiset(
        SimHash().components(create_documents_df(spark, ROWS, clashing=True))
    ) == to_multiset(components(ROWS))


def test_drop_near_duplicates_keeps_one_unmodified_row_per_component(spark):
    docs = create_documents_df(spark, ROWS, clashing=True)
    deduplicated = SimHash().drop_near_duplicates(docs).collect()
    assert to_multiset(deduplicated) <= to_multiset(docs)
    assert to_multiset([row.doc_id] for row in deduplicated) == to_multiset(
        zip([900, 903, 904, 905, 905, None, -7, 2**62, 1, 3, 5, 6])
    )


@pytest.mark.parametrize(
    "distance, max_shard", [(1, 1024), (2, 1024), (3, 1024), (2, 20), (3, 60)]
)
def test_finds_all_edges_in_dense_clusters(spark, distance, max_shard):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(900)
    )
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]
    df = spark.createDataFrame(list(zip(fingerprints)), "fingerprint long")
    assert to_multiset(
        SimHash(max_distance=distance, max_shard=max_shard).links(df)
    ) == to_multiset(expected)


def test_cluster_differing_in_only_two_bytes_is_split_to_fit_max_shard(spark):
    class ShardSizeCheckingSimHash(SimHash):
        def _link_within(self, shards):
            assert max(map(len, shards["members"])) <= self.max_shard
            return SimHash._link_within(self, shards)

    fingerprints = [i << 3 for i in range(1024)]
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    df = spark.createDataFrame(list(zip(fingerprints)), "fingerprint long")
    assert to_multiset(
        ShardSizeCheckingSimHash(max_shard=200).links(df)
    ) == to_multiset(expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 700)),
        (5000, 5000),
    ]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(250)]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(spark.createDataFrame(edges, "left long, right long"))
    assert to_multiset(actual) == to_multiset(
        item for item in expected.items() if item[0] != item[1]
    )
