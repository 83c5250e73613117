"""Schemas for stored tables and job input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


AUDIO_FILES = _struct(
    audio_id=LongType(),
    source_type=StringType(),
    source_id=StringType(),
    source_channel=StringType(),
    source_name=StringType(),
    source_url=StringType(),
    source_file_path=StringType(),
    date_added=TimestampType(),
)
# Recordings registered by a stream, with the micro-batch number (``arrival``) in place of ``audio_id``.
CATALOG_ARRIVALS = StructType([StructField("arrival", LongType()), *AUDIO_FILES[1:]])

CLIPS = _struct(
    audio_source_id=LongType(),
    clip_id=StringType(),
    transcript=StringType(),
    start_time=DoubleType(),
    end_time=DoubleType(),
    duration=DoubleType(),
    model_name=StringType(),
    confidence=DoubleType(),
    language=StringType(),
    language_isreliable=BooleanType(),
    language_probability=DoubleType(),
)

# A manifest record consists of the clip columns followed by the source recording columns.
MANIFEST_CLIP_COLUMNS = (
    "clip_id",
    "transcript",
    "start_time",
    "end_time",
    "duration",
    "language",
    "confidence",
    "language_isreliable",
    "language_probability",
)
MANIFEST_SOURCE_COLUMNS = (
    "source_type",
    "source_id",
    "source_channel",
    "source_name",
    "source_url",
)
MANIFEST = StructType(
    [CLIPS[name] for name in MANIFEST_CLIP_COLUMNS]
    + [AUDIO_FILES[name] for name in MANIFEST_SOURCE_COLUMNS]
)

CHANNEL_LINES = _struct(line_no=LongType(), line=StringType())
CHANNEL_VIDEOS = _struct(
    channel_name=StringType(),
    video_id=StringType(),
    title=StringType(),
    listed_at=TimestampType(),
)
ARCHIVE_LINES = _struct(folder=StringType(), line=StringType())
MEDIA_FILES = _struct(
    path=StringType(), modified_at=TimestampType(), content=BinaryType()
)
MANIFEST_LINES = _struct(file_path=StringType(), line_no=LongType(), line=StringType())

VOICE_FRAMES = _struct(
    audio_id=LongType(),
    frame_idx=LongType(),
    voiced_0=BooleanType(),
    voiced_1=BooleanType(),
    voiced_2=BooleanType(),
    voiced_3=BooleanType(),
)

_SEGMENT_FIELDS = dict(
    audio_id=LongType(), segment_idx=LongType(), start_ms=LongType(), end_ms=LongType()
)
EMISSIONS = _struct(**_SEGMENT_FIELDS, logits=ArrayType(ArrayType(FloatType())))
BEAM = _struct(
    score=DoubleType(),
    n_tokens=IntegerType(),
    tokens=ArrayType(IntegerType()),
    steps=ArrayType(IntegerType()),
)
DECODER_BEAMS = _struct(
    **_SEGMENT_FIELDS,
    n_steps=IntegerType(),
    beams=ArrayType(BEAM),
    decoded_at=TimestampType(),
)

MODEL_TOKENS = _struct(
    token_index=LongType(), token=StringType(), tone_hz=IntegerType()
)
LM_NGRAMS = _struct(
    ngram=StringType(),
    n_words=IntegerType(),
    log10_prob=DoubleType(),
    log10_backoff=DoubleType(),
)

DOWNLOAD_QUEUE = _struct(
    channel_name=StringType(),
    video_id=StringType(),
    folder=StringType(),
    url=StringType(),
)
DOWNLOAD_PLAN = StructType([*DOWNLOAD_QUEUE, CHANNEL_VIDEOS["title"]])

# ``source`` identifies a file path or recording; ``position`` is the line or segment number within it.
QUARANTINE = _struct(
    step=StringType(),
    source=StringType(),
    position=LongType(),
    problem=StringType(),
    detail=StringType(),
    quarantined_at=TimestampType(),
)

WORDLESS_FILES = _struct(
    model_name=StringType(), path=StringType(), modified_at=TimestampType()
)
LANGUAGE_FEATURES = _struct(
    language=StringType(), bucket=IntegerType(), count=LongType()
)

HOURS_REPORT = _struct(
    tier=StringType(),
    scope=StringType(),
    n_clips=LongType(),
    seconds=DoubleType(),
    hms=StringType(),
)
LANGUAGE_TOTALS = _struct(
    model_name=StringType(),
    language=StringType(),
    n_clips=LongType(),
    exact_seconds=DecimalType(38, 12),
    vast_seconds=DoubleType(),
)
CLIP_IDS = _struct(clip_id=StringType())
HOURLY_THROUGHPUT = _struct(
    hour_start=TimestampType(),
    n_segments=LongType(),
    n_failed=LongType(),
    audio_ms=LongType(),
)

_TIMING_FIELDS = dict(
    start_time=DoubleType(), end_time=DoubleType(), confidence=DoubleType()
)
FILE_CLIPS = _struct(
    path=StringType(), clip_no=LongType(), transcript=StringType(), **_TIMING_FIELDS
)
SEGMENT_CLIPS = _struct(
    audio_id=LongType(),
    segment_idx=LongType(),
    clip_idx=IntegerType(),
    transcript=StringType(),
    n_words=IntegerType(),
    **_TIMING_FIELDS,
)

VOICE_WORDS = _struct(
    audio_id=LongType(), word=LongType(), present=LongType(), voiced=LongType()
)
SEGMENT_CHANGES = _struct(
    audio_id=LongType(),
    start_frame=LongType(),
    end_frame=LongType(),
    n_frames=LongType(),
    change=LongType(),
)
# Each row is either a bit-packed word of voice flags or a segment. A recording's rows are complete from
# frame ``track_start`` onward.
RECENT_SPEECH = StructType(
    [
        *VOICE_WORDS,
        *SEGMENT_CHANGES[1:-1],
        *_struct(track_start=LongType(), last_batch=LongType()),
    ]
)

INPUT_TABLES = {
    "channel_lines": CHANNEL_LINES,
    "channel_videos": CHANNEL_VIDEOS,
    "archive_lines": ARCHIVE_LINES,
    "media_files": MEDIA_FILES,
    "audio_files": AUDIO_FILES,
    "clips": CLIPS,
    "manifest_lines": MANIFEST_LINES,
    "voice_frames": VOICE_FRAMES,
    "emissions": EMISSIONS,
    "decoder_beams": DECODER_BEAMS,
    "model_tokens": MODEL_TOKENS,
    "lm_ngrams": LM_NGRAMS,
}
