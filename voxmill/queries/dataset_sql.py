"""DuckDB SQL equivalents of the dataset and manifest queries."""

from voxmill.queries.common_sql import (
    CATALOGUED_CLIPS,
    IS_GOOD_CLIP,
    IS_GOOD_WELSH_CLIP,
    HMS,
    MANIFEST_COLUMNS,
    MANIFEST_ORDER,
    NORMALIZED_MODEL_NAME,
    SCOPES,
)

GOOD_ENGLISH_CLIPS = f"SELECT {MANIFEST_COLUMNS} FROM {CATALOGUED_CLIPS} WHERE language = 'en' AND {IS_GOOD_CLIP}"

CLIPS_BY_MODEL_PATTERN = f"""
SELECT model_name, {MANIFEST_COLUMNS}
FROM clips JOIN audio_files ON audio_source_id = audio_id
WHERE {NORMALIZED_MODEL_NAME} LIKE 'lab/asr_b%'
"""

UNIQUE_AUDIO = f"""
SELECT {MANIFEST_COLUMNS} FROM {CATALOGUED_CLIPS} WHERE {IS_GOOD_WELSH_CLIP}
QUALIFY row_number() OVER (PARTITION BY clip_id ORDER BY {MANIFEST_ORDER}) = 1
"""

UNIQUE_AUDIO_AND_TRANSCRIPTS = f"""
SELECT * FROM ({UNIQUE_AUDIO}) QUALIFY row_number() OVER (PARTITION BY transcript ORDER BY {MANIFEST_ORDER}) = 1
"""

DATASET_TIERS = f"""
SELECT 'all' AS tier, {MANIFEST_COLUMNS} FROM {CATALOGUED_CLIPS}
UNION ALL SELECT 'good', {MANIFEST_COLUMNS} FROM {CATALOGUED_CLIPS} WHERE {IS_GOOD_WELSH_CLIP}
UNION ALL SELECT 'deduplicated', * FROM ({UNIQUE_AUDIO})
"""

EXPORTED_MANIFESTS = f"""
SELECT * REPLACE (
    nullif(clip_id, '') AS clip_id, nullif(transcript, '') AS transcript, nullif(language, '') AS language,
    nullif(source_type, '') AS source_type, nullif(source_id, '') AS source_id,
    nullif(source_channel, '') AS source_channel, nullif(source_name, '') AS source_name,
    nullif(source_url, '') AS source_url)
FROM ({DATASET_TIERS})
"""

CUSTOM_MANIFEST = f"""
SELECT 'clips/' || clip_id AS clip_path, nullif(transcript, '') AS transcript, duration,
       nullif(source_channel, '') AS source_channel, nullif(source_url, '') AS source_url
FROM {CATALOGUED_CLIPS}
WHERE language = 'en' AND confidence > 0.7 AND duration BETWEEN 1 AND 15
  AND date_added >= TIMESTAMPTZ '2023-07-01 00:00:00+00'
"""

_FIELD_PATTERN = r'("([^"]|"")*"|[^"\t][^\t]*|)\t'
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

MANIFEST_RECORDS = f"""
WITH split AS (
    SELECT file_path, line_no, [
        nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || chr(9), '{_FIELD_PATTERN}', 1)] AS f
    FROM manifest_lines WHERE regexp_full_match(line || chr(9), '({_FIELD_PATTERN}){{14}}'))
SELECT file_path, line_no, f[1] AS clip_id, f[2] AS transcript, try_cast(f[3] AS DOUBLE) AS start_time,
       try_cast(f[4] AS DOUBLE) AS end_time, try_cast(f[5] AS DOUBLE) AS duration, f[6] AS language,
       try_cast(f[7] AS DOUBLE) AS confidence, f[8] IN ('1', '1.0') AS language_isreliable,
       try_cast(f[9] AS DOUBLE) AS language_probability, f[10] AS source_type, f[11] AS source_id,
       f[12] AS source_channel, f[13] AS source_name, f[14] AS source_url
FROM split
WHERE coalesce(f[8], '0') IN ('1', '0', '1.0', '0.0')
  AND list_bool_and([regexp_full_match(coalesce(n, '0'), '{_NUMBER_PATTERN}') FOR n IN [f[3], f[4], f[5], f[7], f[9]]])
"""

MANIFEST_SUMMARIES = f"""
SELECT *, {HMS} AS hms FROM (
    SELECT files.file_path, scope, count(line_no) AS n_clips, coalesce(sum(duration), 0) AS seconds
    FROM (SELECT DISTINCT file_path, scope FROM manifest_lines, {SCOPES}) AS files
    LEFT JOIN ({MANIFEST_RECORDS}) AS records
        ON records.file_path = files.file_path AND (scope = 'total' OR scope = language)
    GROUP BY files.file_path, scope)
"""

DEDUPLICATED_MANIFESTS = f"""
SELECT file_path[:-5] || '_deduplicated_inprogress.tsv' AS output_path, {MANIFEST_COLUMNS}
FROM ({MANIFEST_RECORDS})
QUALIFY row_number() OVER (PARTITION BY file_path, clip_id ORDER BY line_no) = 1
"""

IMPORTED_CLIPS = f"""
WITH records AS (
    FROM ({MANIFEST_RECORDS})
    WHERE COLUMNS(['clip_id', 'start_time', 'end_time', 'source_type', 'source_id']) IS NOT NULL),
unknown AS (
    FROM records ANTI JOIN audio_files USING (source_type, source_id)
    QUALIFY row_number() OVER (PARTITION BY source_type, source_id ORDER BY file_path, line_no) = 1),
catalog AS (
    SELECT audio_id, source_type, source_id, source_channel, source_name, source_url FROM audio_files
    QUALIFY audio_id = min(audio_id) OVER (PARTITION BY source_type, source_id)
    UNION ALL
    SELECT (SELECT coalesce(max(audio_id), 0) FROM audio_files) + row_number() OVER (ORDER BY source_type, source_id),
           source_type, source_id, source_channel, source_name, source_url
    FROM unknown),
firsts AS (
    SELECT audio_id AS audio_source_id, 'lab/asr-old' AS model_name, {MANIFEST_COLUMNS}
    FROM (SELECT * EXCLUDE (source_channel, source_name, source_url) FROM records)
    JOIN catalog USING (source_type, source_id)
    QUALIFY row_number() OVER (PARTITION BY audio_id, clip_id, start_time, end_time ORDER BY file_path, line_no) = 1)
FROM firsts ANTI JOIN (FROM clips WHERE lower(model_name) = 'lab/asr-old')
    USING (audio_source_id, clip_id, start_time, end_time)
"""
