import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from voxmill.llm import queries
from voxmill.scratch import materialize

# Fake credential, used only for testing.
LEAKED_SECRET = "token=7d1f9c3b5a8e2f60"


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 300, lang), lang, "web")
        for n, lang in enumerate(["en", "de"] * 10)
    ]
    long_text = generate_text(99, 9000)
    dirty_rows = [(30, clean_rows[0][1]), (31, long_text), (32, long_text + " more")]
    dirty_rows += [
        (33, f"{generate_text(33, 50)} {LEAKED_SECRET}"),
        (34, "иной язык и текст"),
    ]
    edge_rows = (
        [(*row, "en") for row in EDGE_CASE_ROWS[:2]]
        + [(n, generate_text(40, 50)) for n in (40, 40)]
        + [(None, generate_text(41, 50))]
    )
    docs = source_df = create_documents_df(
        spark, clean_rows + dirty_rows + edge_rows, clashing=True
    )

    dropped_by_stage = {}
    ids = {row.doc_id for row in source_df.collect()}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        texts = dict(docs.select("doc_id", "text").collect())
        assert docs.dtypes == source_df.dtypes
        dropped_by_stage[name], ids = ids - texts.keys(), set(texts)
    assert dropped_by_stage == {
        "language_id": {34, 900, 901},
        "exact_dedup": {0},
        "simhash_near_dedup": {32},
        "secret_scan": set(),
    }
    assert docs.count() == len(ids) and texts[33].endswith(" token=[SECRET]")

    source_df.write.parquet(str(tmp_path / "documents.parquet"))
    staged_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, str(tmp_path))
    end_to_end_df = corpus_pipeline.run(spark, str(tmp_path))
    pieces = end_to_end_df.orderBy("doc_id", "piece").collect()
    assert (
        pieces == staged_df.orderBy("doc_id", "piece").collect()
        and {row.doc_id for row in pieces} == ids
    )


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    create_documents_df(spark, []).write.parquet(f"{tables_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(
        f"{tables_dir}/embeddings.parquet"
    )
    return str(tables_dir)


EXPECTED_COLUMNS = {
    queries.packed_pieces: "doc_id piece:int start length ids_crc32 sequence_id offset",
    queries.secrets_by_ownership: "doc_id n_assign n_access n_hex base_sha256:string spans:string",
    queries.sampled_segmentations: "doc_id sample:int ids:array<int> log_prob:double",
    queries.toxicity_scores: "doc_id held_out:boolean score:double predicted:int",
    queries.near_duplicate_components: "doc_id fingerprint:string component_id",
    queries.nearest_vectors: "query_id rank:int vec_id score",
    queries.language_model_scores: (
        "doc_id held_out:boolean n_tokens n_known train_tokens base_score:double score:double"
    ),
    queries.exact_duplicates: "doc_id keep_id group_size kept:boolean text_sha256:string",
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    queries.predicted_languages: "doc_id held_out:boolean lang_pred:string score:double",
    corpus_pipeline.run: "doc_id piece:int start length ids:binary sequence_id offset",
}


@pytest.mark.parametrize("run", EXPECTED_COLUMNS, ids=lambda run: run.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_tables, run
):
    result = run(spark, empty_tables)
    assert (
        " ".join(f"{name}:{dtype}" for name, dtype in result.dtypes)
        .replace(":bigint", "")
        .startswith(EXPECTED_COLUMNS[run])
    )
    assert result.collect() == []
