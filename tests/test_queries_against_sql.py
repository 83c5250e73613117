"""Compare queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import create_arrow_table, assert_same_rows, records, run_sql
from voxmill import schemas
from voxmill.queries import (
    dataset,
    dataset_sql,
    decoding,
    decoding_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    ingest.read_channel_list: ingest_sql.CHANNEL_LIST,
    ingest.plan_channel_downloads: ingest_sql.DOWNLOAD_PLAN,
    ingest.scan_media_tree: ingest_sql.MEDIA_TREE,
    ingest.parse_media_paths: ingest_sql.MEDIA_PATHS,
    ingest.lookup_recording_ids: ingest_sql.RECORDING_IDS,
    ingest.pending_recordings: ingest_sql.PENDING_RECORDINGS,
    ingest.transcription_backlog: ingest_sql.TRANSCRIPTION_BACKLOG,
    ingest.reconcile_downloads: ingest_sql.RECONCILED_DOWNLOADS,
    dataset.good_clips: dataset_sql.GOOD_ENGLISH_CLIPS,
    dataset.clips_by_model_pattern: dataset_sql.CLIPS_BY_MODEL_PATTERN,
    dataset.deduplicate_audio: dataset_sql.UNIQUE_AUDIO,
    dataset.deduplicate_audio_and_transcripts: dataset_sql.UNIQUE_AUDIO_AND_TRANSCRIPTS,
    dataset.export_manifests: dataset_sql.EXPORTED_MANIFESTS,
    dataset.custom_manifest_export: dataset_sql.CUSTOM_MANIFEST,
    dataset.read_manifest_files: dataset_sql.MANIFEST_RECORDS,
    dataset.summarize_manifest_files: dataset_sql.MANIFEST_SUMMARIES,
    dataset.deduplicate_manifest_files: dataset_sql.DEDUPLICATED_MANIFESTS,
    dataset.import_manifests: dataset_sql.IMPORTED_CLIPS,
    reports.corpus_hours_report: reports_sql.CORPUS_HOURS,
    reports.corpus_progress_report: reports_sql.CORPUS_PROGRESS,
    reports.channel_hours_report: reports_sql.CHANNEL_HOURS,
    reports.quality_filter_funnel: reports_sql.QUALITY_FUNNEL,
    reports.confidence_threshold_sweep: reports_sql.CONFIDENCE_SWEEP,
    reports.repeated_audio_report: reports_sql.REPEATED_AUDIO,
    reports.audit_clip_store: reports_sql.STORE_AUDIT,
    reports.compare_model_yield: reports_sql.MODEL_YIELD,
    reports.compare_model_transcripts: reports_sql.MODEL_TRANSCRIPTS,
    reports.recording_speech_coverage: reports_sql.SPEECH_COVERAGE,
    reports.recording_language_runs: reports_sql.LANGUAGE_RUNS,
    decoding.greedy_transcripts: decoding_sql.GREEDY_TRANSCRIPTS,
    decoding.beam_texts: decoding_sql.BEAM_TEXTS,
    decoding.beam_confidence: decoding_sql.BEAM_CONFIDENCE,
    decoding.align_characters: decoding_sql.TIMED_CHARACTERS,
    decoding.align_words: decoding_sql.TIMED_WORDS,
    decoding.pack_clips: decoding_sql.PACKED_CLIPS,
    decoding.rescore_beams_with_lm: decoding_sql.RESCORED_BEAMS,
    maintenance.withdraw_unlisted_channels: maintenance_sql.RECORDINGS_AFTER_WITHDRAWAL,
    maintenance.repair_corpus_store: maintenance_sql.REPAIRED_CLIPS,
    streams.stream_download_queue: streams_sql.DOWNLOAD_QUEUE,
    streams.stream_decoded_clips: decoding_sql.PACKED_CLIPS,
    streams.stream_decoding_throughput: streams_sql.DECODING_THROUGHPUT,
    streams.stream_language_hours: streams_sql.LANGUAGE_HOURS,
    streams.stream_good_clips: dataset_sql.UNIQUE_AUDIO,
}


def write_tables(folder, rows_by_table: dict[str, list]) -> str:
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def any_tables(request, tables, tmp_path_factory):
    if request.param == "sample":
        return tables
    model_tables = {
        name: EDGE_CASE_TABLES[name] for name in ("model_tokens", "lm_ngrams")
    }
    return write_tables(
        tmp_path_factory.mktemp(request.param),
        EDGE_CASE_TABLES if request.param == "odd" else model_tables,
    )


@pytest.fixture(scope="module")
def results(request, spark, any_tables):
    """Map each selected query to a future of its rows. Small queries mostly wait, so they run concurrently."""
    test_items = [
        item
        for item in request.session.items
        if item.function is test_query_equals_its_statement
    ]
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in test_items
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: records(query_fn(spark, any_tables)), query
            )
            for query in selected_queries
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_equals_its_statement(results, any_tables, query):
    assert_same_rows(results[query].result(), run_sql(SQL_BY_QUERY[query], any_tables))


def test_register_downloads_upserts_into_catalog(spark, any_tables):
    merged_rows = records(ingest.register_downloads(spark, any_tables))
    insert_timestamps = {
        row["date_added"] for row in merged_rows if row["action"] == "inserted"
    }
    assert len(insert_timestamps) <= 1 and None not in insert_timestamps
    normalized_rows = [
        row | {"date_added": None} if row["action"] == "inserted" else row
        for row in merged_rows
    ]
    assert_same_rows(normalized_rows, run_sql(ingest_sql.MERGED_CATALOG, any_tables))


def test_stream_register_downloads_upserts_into_catalog(spark, any_tables):
    expected_sql = f"""
        SELECT if(action = 'inserted', NULL, audio_id) AS stored_id, * EXCLUDE (action, date_added)
        FROM ({ingest_sql.MERGED_CATALOG})
    """
    merged_df = streams.stream_register_downloads(spark, any_tables)
    assert_same_rows(merged_df.drop("date_added"), run_sql(expected_sql, any_tables))
