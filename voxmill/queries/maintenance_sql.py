"""DuckDB SQL equivalents of the maintenance queries."""

from voxmill.queries.common_sql import IS_BLANK_TRANSCRIPT, NORMALIZED_MODEL_NAME
from voxmill.queries.ingest_sql import CHANNEL_LIST

RECORDINGS_AFTER_WITHDRAWAL = f"""
WITH unlisted AS (
    SELECT folder, '/corpus/downloads/' || folder || '/' AS prefix
    FROM (SELECT folder FROM archive_lines EXCEPT SELECT folder FROM ({CHANNEL_LIST}))
), recordings AS (
    SELECT *, EXISTS (
        SELECT 1 FROM unlisted WHERE folder = source_channel OR starts_with(source_file_path, prefix)) AS withdrawn
    FROM audio_files
), remaining_ids AS (
    SELECT clip_id FROM clips WHERE audio_source_id NOT IN (SELECT audio_id FROM recordings WHERE withdrawn)
), remaining_paths AS (
    SELECT path FROM media_files WHERE NOT EXISTS (SELECT 1 FROM unlisted WHERE starts_with(path, prefix))
)
SELECT audio_id, source_channel, NOT withdrawn AS catalogued, path IS NOT NULL AS has_download,
       count(clip_id) FILTER (NOT withdrawn) AS kept_clips,
       count(clip_id) FILTER (withdrawn) AS removed_clips,
       count(DISTINCT clip_id) FILTER (clip_id NOT IN (FROM remaining_ids)) AS freed_ids
FROM recordings
LEFT JOIN remaining_paths ON path = source_file_path
LEFT JOIN clips ON audio_source_id = audio_id
GROUP BY audio_id, source_channel, withdrawn, path
"""

REPAIRED_CLIPS = f"""
WITH recordings AS (
    SELECT *, min(audio_id) OVER (PARTITION BY source_type, source_id) AS kept_id FROM audio_files
), chosen AS (
    SELECT * FROM clips JOIN recordings ON audio_source_id = audio_id
    WHERE NOT {IS_BLANK_TRANSCRIPT} AND end_time > start_time
    QUALIFY audio_id = min(audio_id) OVER (PARTITION BY kept_id, {NORMALIZED_MODEL_NAME})
)
SELECT DISTINCT kept_id AS audio_source_id, clip_id, transcript, start_time, end_time,
       if(abs(duration - (end_time - start_time)) <= 0.001, duration, end_time - start_time) AS duration,
       model_name, confidence, language, language_isreliable, language_probability, source_type, source_id
FROM chosen
"""
