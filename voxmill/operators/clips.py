"""Build a dataset from stored clips: filter by model, join the catalog, filter by quality and deduplicate.

The catalog grows with the corpus, so joins never use a broadcast hint. Spark broadcasts it while it is small,
and otherwise splits the skewed join partitions caused by very long recordings at run time.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill import schemas
from voxmill.functions.text import (
    equals_ignoring_ascii_case,
    has_text,
    like_ignoring_ascii_case,
)
from voxmill.operators.rows import first_per_key

# Deduplication keeps the manifest record that sorts first by these columns.
_LEADING_ORDER = ["source_type", "source_id", "start_time", "duration"]
MANIFEST_ORDER = _LEADING_ORDER + [
    name for name in schemas.MANIFEST.names if name not in _LEADING_ORDER
]


@dataclass(frozen=True)
class QualityBar:
    """Criteria a clip must meet to be used for training. Null values fail every check."""

    language: str = "cy"
    confidence_above: float = 0.5
    language_probability: float = 1.0

    def is_confident(self) -> Column:
        return F.col("confidence") > self.confidence_above

    def has_sure_language(self) -> Column:
        """Check that the detected language is flagged reliable, with a probability of at least ``language_probability``."""
        return F.col("language_isreliable") & F.col("language_probability").between(
            self.language_probability, 1.0
        )

    def passes_in_any_language(self) -> Column:
        return self.is_confident() & self.has_sure_language()

    def passes(self) -> Column:
        return (F.col("language") == self.language) & self.passes_in_any_language()


def filter_by_model(
    clips: DataFrame, model_name: str, pattern: bool = False
) -> DataFrame:
    """Filter clips by model name, ignoring ASCII case. If ``pattern`` is set, ``_`` and ``%`` are LIKE wildcards."""
    match_fn = like_ignoring_ascii_case if pattern else equals_ignoring_ascii_case
    return clips.filter(match_fn("model_name", model_name))


def filter_by_models(clips: DataFrame, model_names: Iterable[str]) -> DataFrame:
    """Keep clips from any of the given models, ignoring ASCII case."""
    conditions = (
        equals_ignoring_ascii_case("model_name", name) for name in model_names
    )
    return clips.filter(reduce(or_, conditions, F.lit(False)))


def join_recordings(
    clips: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to the catalog on ``audio_source_id``."""
    return clips.join(
        catalog.withColumnRenamed("audio_id", "audio_source_id"), "audio_source_id", how
    )


def drop_orphans(clips: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop rows whose recording is not in the catalog."""
    return join_recordings(clips, catalog, "left_semi")


def build_clip_manifest(clips: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build manifest records by joining clips to their recordings' source metadata."""
    return join_recordings(clips, catalog).select(*schemas.MANIFEST.names)


def filter_by_quality(
    clips: DataFrame, criteria: QualityBar = QualityBar()
) -> DataFrame:
    """Keep the clips or manifest records that meet the quality criteria."""
    return clips.filter(criteria.passes())


def deduplicate_audio(manifest: DataFrame) -> DataFrame:
    """Keep one record per ``clip_id``, so that jingles and re-uploads are counted once."""
    return first_per_key(
        manifest,
        ["clip_id"],
        [name for name in MANIFEST_ORDER if name in manifest.columns],
    )


def deduplicate_transcripts(manifest: DataFrame) -> DataFrame:
    """Keep one record per exact transcript, treating nulls as equal."""
    return first_per_key(manifest, ["transcript"], MANIFEST_ORDER)


def drop_blank_transcripts(clips: DataFrame) -> DataFrame:
    return clips.filter(has_text("transcript"))


def to_clip_records(transcribed: DataFrame, model_name: str) -> DataFrame:
    """Prepare new transcriptions for storage: drop blank transcripts and add the model name and duration."""
    new_columns = {
        "model_name": F.lit(model_name),
        "duration": F.col("end_time") - F.col("start_time"),
    }
    return drop_blank_transcripts(transcribed).withColumns(new_columns)
