"""SQL fragments shared by the DuckDB queries."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
TRIMMED_LINE = (
    f"regexp_replace(line, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
)
IS_BLANK_TRANSCRIPT = (
    f"coalesce(regexp_full_match(transcript, '{WHITESPACE_PATTERN}*'), true)"
)

NORMALIZED_MODEL_NAME = (
    "translate(model_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
BASE_CLIPS = f"(SELECT * FROM clips WHERE {NORMALIZED_MODEL_NAME} = 'lab/asr-base')"
LARGE_CLIPS = f"(SELECT * FROM clips WHERE {NORMALIZED_MODEL_NAME} = 'lab/asr-large')"
CATALOGUED_CLIPS = (
    f"(SELECT * FROM {BASE_CLIPS} JOIN audio_files ON audio_source_id = audio_id)"
)

IS_RELIABLE_LANGUAGE = "language_isreliable AND language_probability = 1"
IS_GOOD_CLIP = f"confidence > 0.5 AND {IS_RELIABLE_LANGUAGE}"
IS_GOOD_WELSH_CLIP = f"language = 'cy' AND {IS_GOOD_CLIP}"

MANIFEST_COLUMNS = """clip_id, transcript, start_time, end_time, duration, language, confidence,
    language_isreliable, language_probability, source_type, source_id, source_channel, source_name, source_url"""
MANIFEST_ORDER = """source_type, source_id, start_time, duration, clip_id, transcript, end_time, language,
    confidence, language_isreliable, language_probability, source_channel, source_name, source_url"""

HMS = """printf('%d:%02d:%02d',
    floor(seconds)::BIGINT // 3600, floor(seconds)::BIGINT // 60 % 60, floor(seconds)::BIGINT % 60)"""
SCOPES = "(VALUES ('total'), ('cy'), ('en')) AS scopes(scope)"
