import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from voxmill.llm import lm_scoring, queries
from voxmill.llm.elias_fano import EliasFano, Trie, build_tree_levels
from voxmill.llm.lm_scoring import QUANTIZATION_STEP, TrigramModel, prior_weight
from voxmill.llm.parcels import IntMatrixCodec
from voxmill.llm.word_index import UNKNOWN_ID, WordIndex, count_tokens
from voxmill.storage import map_arrays

END_TOKEN = None


def extract_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram model, without quantization."""

    def __init__(self, texts):
        self.counts = Counter(
            gram[start:]
            for text in texts
            for gram in extract_trigrams(text)
            for start in range(3)
        )
        unigram_counts = [n for gram, n in self.counts.items() if len(gram) == 1]
        self.n_tokens = sum(unigram_counts)
        self.n_distinct = len(unigram_counts)

    def unigram(self, w):
        return (self.counts[w,] + 0.1) / (self.n_tokens + 0.1 * (self.n_distinct + 1))

    def trigram(self, u, v, w):
        c = self.counts
        a = prior_weight(c[v,])
        b = prior_weight(c[u,] * c[v,] / max(self.n_tokens, 1))
        bigram = (c[v, w] + a * self.unigram(w)) / (c[v,] + a)
        return bigram if v is END_TOKEN else (c[u, v, w] + b * bigram) / (c[u, v] + b)

    def assert_scores(self, row, text):
        grams = extract_trigrams(text)
        assert (row.n_tokens, row.n_known) == (
            len(grams),
            sum(self.counts[gram[2:]] > 0 for gram in grams),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(self.unigram(gram[2])) for gram in grams), rel=1e-9
        )
        exact = sum(math.log10(self.trigram(*gram)) for gram in grams)
        assert row.score == pytest.approx(exact, abs=QUANTIZATION_STEP * len(grams))


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(["a b c a b", "", "b a b d"])
    for context in (
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, b"a"),
        (b"a", b"b"),
        (b"d", b"a"),
        (b"x", b"b"),
        (b"a", b"x"),
    ):
        assert sum(
            model.trigram(*context, w)
            for w in (b"a", b"b", b"c", b"d", END_TOKEN, b"unknown")
        ) == pytest.approx(1)


def test_query_matches_reference_and_beats_unigrams_on_held_out_texts(spark, tables):
    texts = {doc["doc_id"]: doc["text"] for doc in read_parquet_rows(tables)}
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    model = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    rows = queries.language_model_scores(spark, tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            model.n_tokens,
        )
        model.assert_scores(row, texts[row.doc_id])
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_scores_match_reference_with_small_shards_frequent_bigrams_rare_words_and_edge_cases(
    spark, tmp_path
):
    train_rows = [
        (
            n,
            generate_text(n, 40)
            + " of the "
            + generate_text(n + 500, 3)
            + " of the" * 9,
        )
        for n in range(150)
    ] + EDGE_CASE_ROWS
    eval_rows = [
        *train_rows[140:],
        (1000, generate_text(1000, 100_000)),
        (1001, "unseen of the unseen"),
    ]
    location = str(tmp_path / "model")
    docs = create_documents_df(spark, eval_rows, clashing=True)
    sharded = TrigramModel.train(
        create_documents_df(spark, train_rows, clashing=True),
        location,
        700,
        max_common_words=50,
    )
    assert min(sharded.n_shards, sharded.n_frequent_shards) > 2
    assert 0 < sharded.words.n_common <= 50 and sharded.words.n_distinct > 1400

    def collect_scores(model):
        return sorted(
            model.score(docs, shards_per_volume=3).collect(),
            key=lambda row: (str(row.doc_id), row.n_tokens),
        )

    rows = collect_scores(TrigramModel.load(spark, location))
    reference = ReferenceModel(text for _, text in train_rows)
    assert rows == collect_scores(
        TrigramModel.train(create_documents_df(spark, train_rows))
    )
    for row, (_, text) in zip(
        rows,
        sorted(eval_rows, key=lambda doc: (str(doc[0]), len(extract_trigrams(doc[1])))),
        strict=True,
    ):
        reference.assert_scores(row, text)
    with pytest.raises(FileExistsError):
        TrigramModel.train(docs, location)


def test_memory_mapped_vocabulary_is_bounded_and_word_ids_are_stable(spark, tmp_path):
    texts = [generate_text(n, 60) for n in range(30)]
    counts = count_tokens(create_documents_df(spark, list(enumerate(texts))))
    reference = ReferenceModel(texts)
    eval_texts = dict(enumerate([*texts, "", f"never-seen {texts[0]}"]))
    docs = (
        create_documents_df(spark, list(eval_texts.items()))
        .select("doc_id", "text")
        .repartition(3)
    )
    encodings = []

    def to_id_batches(slices):
        for encoded in slices:
            ids = pa.ListArray.from_arrays(encoded.bounds, encoded.ids[encoded.codes])
            yield pa.record_batch({"doc_id": encoded.docs["doc_id"], "ids": ids})

    for max_common in 0, 100, 10_000:
        word_index = WordIndex.build(counts, f"{tmp_path}/{max_common}", max_common)
        assert (
            len(map_arrays(f"{word_index.location}/common.arrow")["hashes"])
            == word_index.n_common
            <= max_common
        )
        encodings.append(
            dict(
                word_index.map_encoded(
                    docs, to_id_batches, "doc_id long, ids array<long>"
                ).collect()
            )
        )
        for doc_id, ids in encodings[-1].items():
            expected = [
                reference.counts[gram[2:]]
                for gram in extract_trigrams(eval_texts[doc_id])
            ]
            assert (
                word_index.counts(np.array(ids)).tolist() == expected
                and ids[-1] == word_index.end_id
            )
    assert (
        encodings[0] == encodings[1] == encodings[2]
        and encodings[0].keys() == eval_texts.keys()
    )
    assert set().union(*encodings[0].values()) == set(
        range(UNKNOWN_ID, reference.n_distinct)
    )


HIGH_FANOUT_TEXTS = [" ".join(f"w{n}x{i} of the" for i in range(50)) for n in range(40)]


@pytest.fixture(scope="module")
def crowded_model(spark):
    return TrigramModel.train(
        create_documents_df(spark, list(enumerate(HIGH_FANOUT_TEXTS))),
        tokens_per_shard=200,
    )


def build_requests(model, texts, shards_per_volume):
    """Build the trigram lookup requests for the texts, in the order a task receives them."""
    docs = (
        pa.record_batch({"doc_id": [n], "text": [text], "id": [n], "content": [n]})
        for n, text in enumerate(texts)
    )
    return pa.Table.from_batches(
        model._ask(shards_per_volume, model.words._encode_in_place(docs))
    ).sort_by("address")


def test_high_fanout_bigram_predecessors_are_spread_across_shards(spark, crowded_model):
    payloads = (
        build_requests(crowded_model, HIGH_FANOUT_TEXTS, 1)["parcel"]
        .drop_null()
        .to_pylist()
    )
    shards = np.concatenate(
        [IntMatrixCodec().unpack(payload)[3] for payload in payloads]
    )
    n_predecessors = np.bincount(shards)[crowded_model.n_shards :]
    assert n_predecessors.sum() == 2000 and n_predecessors.max() < 250

    eval_texts = [HIGH_FANOUT_TEXTS[0], "unseen of the", "the of the", "of the"]
    reference = ReferenceModel(HIGH_FANOUT_TEXTS)
    rows = sorted(
        crowded_model.score(
            create_documents_df(spark, list(enumerate(eval_texts)))
        ).collect()
    )
    for row, text in zip(rows, eval_texts, strict=True):
        reference.assert_scores(row, text)


def test_frequent_bigram_is_scored_in_shards_without_its_predecessors(spark):
    train_texts = ["x of the " * 300, generate_text(0, 40)]
    eval_texts = [f"{word} of the" for word in generate_text(0, 40).split()]
    model = TrigramModel.train(
        create_documents_df(spark, list(enumerate(train_texts))), tokens_per_shard=50
    )
    rows = sorted(
        model.score(create_documents_df(spark, list(enumerate(eval_texts)))).collect()
    )
    reference = ReferenceModel(train_texts)
    for row, text in zip(rows, eval_texts, strict=True):
        reference.assert_scores(row, text)


def test_task_opens_each_shard_once(crowded_model, monkeypatch):
    open_counts = Counter()
    monkeypatch.setattr(lm_scoring, "_RECORDS_AT_ONCE", 40)
    monkeypatch.setattr(
        lm_scoring,
        "map_arrays",
        lambda file: open_counts.update([file]) or map_arrays(file),
    )
    responses = list(
        crowded_model._answer(
            4, 1, build_requests(crowded_model, HIGH_FANOUT_TEXTS, 4).to_batches(10)
        )
    )
    assert (
        len(responses) > 100
        and len(open_counts) > 30
        and set(open_counts.values()) == {1}
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scored_df = TrigramModel.train(create_documents_df(spark, [])).score(
        create_documents_df(spark, [(1, "a b")])
    )
    assert list(map(tuple, scored_df.collect())) == [(1, 3, 0, 0.0, 0.0)]


@pytest.mark.parametrize("room", [4, 30, 10_000])
def test_response_aggregation_is_independent_of_buffer_size(monkeypatch, room):
    monkeypatch.setattr(lm_scoring, "_RECORDS_AT_ONCE", room)
    responses = np.random.default_rng(0).integers(-2, 3, (40, 3, 7))
    batch = lm_scoring._make_record_batch(
        lm_scoring._REQUEST_SCHEMA, parcel=list(map(IntMatrixCodec().pack, responses))
    )
    sums = Counter()
    for row in pa.Table.from_batches(
        lm_scoring._aggregate_responses([batch])
    ).to_pylist():
        sums[row["id"], row["content"]] += row["amount"]
    for key_id, content, amount in np.hstack(responses).T.tolist():
        sums[key_id, content] -= amount
    assert not any(sums.values())


NUMBERS = st.integers(0, 40) | st.integers(0, 2**45)


@given(st.lists(NUMBERS, min_size=1, max_size=300), st.lists(NUMBERS, max_size=30))
def test_elias_fano_returns_values_and_successors(values, targets):
    values, targets = np.array(sorted(values)), np.array(targets + values)
    sequence = EliasFano(EliasFano.encode(values))
    positions, is_equal = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (positions == np.searchsorted(values, targets)).all() and (
        is_equal == np.isin(targets, values)
    ).all()


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    assert 8 * EliasFano.encode(values).nbytes / len(values) < 12.1


PATHS = st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 7, 10**9])] * 3), max_size=40)


@given(PATHS, PATHS)
def test_trie_sums_values_of_stored_prefixes(stored_paths, query_paths):
    def to_columns(paths):
        return np.array(paths, np.int64).reshape(-1, 3).T

    trie = Trie(
        Trie.encode(
            (nodes, nodes.labels % 11 - 5)
            for nodes in build_tree_levels(to_columns(stored_paths))
        )
    )
    prefixes = {path[:n] for path in stored_paths for n in (1, 2, 3)}
    expected = [
        sum(path[n - 1] % 11 - 5 for n in (1, 2, 3) if path[:n] in prefixes)
        for path in query_paths
    ]
    assert trie.path_sums(to_columns(query_paths)).tolist() == expected


@given(st.lists(st.tuples(NUMBERS, st.integers(-(2**63), 2**63 - 1) | st.just(0))))
def test_int_matrix_codec_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert (
        IntMatrixCodec().unpack(IntMatrixCodec().pack(columns)).tolist()
        == columns.tolist()
    )
