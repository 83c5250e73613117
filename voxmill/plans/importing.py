"""Import an externally built corpus from its manifests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.operators.catalog import NATURAL_KEY, assign_new_ids
from voxmill.operators.clips import filter_by_model
from voxmill.operators.rows import first_per_key
from voxmill.plans.publishing import quarantine_invalid_lines
from voxmill.scratch import materialize
from voxmill.sources.corpus import Corpus
from voxmill.sources.manifests import scan_manifests

_CLIP_KEY = ["clip_id", "start_time", "end_time"]
_READ_ORDER = ["file_path", "line_no"]


def _read_complete_records(
    corpus: Corpus, patterns: Sequence[str], by_line: bool
) -> DataFrame:
    missing_fields = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in (*_CLIP_KEY, *NATURAL_KEY))
    )
    is_incomplete = F.col("is_record") & (missing_fields != "")
    error_cols = {
        "problem": F.when(is_incomplete, "incomplete").otherwise(F.col("problem")),
        "detail": F.when(
            is_incomplete, F.concat(F.lit("the record has no "), missing_fields)
        ).otherwise(F.col("detail")),
    }
    lines = scan_manifests(corpus.spark, patterns, by_line).withColumns(error_cols)
    records = quarantine_invalid_lines(lines, corpus.quarantine).filter(
        F.col("is_record") & ~is_incomplete
    )
    return records.select(*_READ_ORDER, *schemas.MANIFEST.names)


def _register_new_recordings(corpus: Corpus, records: DataFrame) -> None:
    catalog = corpus.catalog.read()
    sources = records.select(*_READ_ORDER, *schemas.MANIFEST_SOURCE_COLUMNS)
    new_recordings = first_per_key(sources, NATURAL_KEY, _READ_ORDER).join(
        catalog, NATURAL_KEY, "left_anti"
    )
    default_cols = {
        "source_file_path": F.lit(None).cast("string"),
        "date_added": F.current_timestamp(),
    }
    new_recordings = materialize(new_recordings.withColumns(default_cols), "unknown")
    if not new_recordings.isEmpty():
        corpus.catalog.replace(
            catalog.unionByName(assign_new_ids(new_recordings, catalog))
        )


def import_manifests(
    corpus: Corpus, patterns: Sequence[str], model_name: str, by_line: bool = False
) -> DataFrame:
    """Import manifest records unchanged as a model's clips, and return the newly inserted rows.

    Records are deduplicated by recording, clip ID and times, keeping the first in file and line order. New
    recordings are added to the catalog first, with no file path, so an interrupted import can be completed by
    rerunning it. Invalid lines and records with missing key fields are quarantined.
    """
    records = _read_complete_records(corpus, patterns, by_line)
    _register_new_recordings(corpus, records)
    recording_ids = (
        corpus.catalog.read()
        .groupBy(*NATURAL_KEY)
        .agg(F.min("audio_id").alias("audio_source_id"))
    )
    deduplicated = first_per_key(records, [*NATURAL_KEY, *_CLIP_KEY], _READ_ORDER)
    clips = deduplicated.join(materialize(recording_ids, "recording-ids"), NATURAL_KEY)
    new_clips = clips.join(
        filter_by_model(corpus.clips.read(), model_name),
        ["audio_source_id", *_CLIP_KEY],
        "left_anti",
    )
    model_col = F.lit(model_name).alias("model_name")
    return corpus.clips.append(
        new_clips.select("audio_source_id", model_col, *schemas.MANIFEST_CLIP_COLUMNS)
    )
