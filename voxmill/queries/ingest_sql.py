"""DuckDB SQL equivalents of the ingest queries."""

from voxmill.queries.common_sql import BASE_CLIPS, NORMALIZED_MODEL_NAME, TRIMMED_LINE

CHANNEL_LIST = f"""
SELECT channel_name, replace(channel_name, '/', '_') AS folder,
       'https://video.example/@' || channel_name AS url, min(line_no) AS first_line
FROM (SELECT {TRIMMED_LINE} AS channel_name, line_no FROM channel_lines)
WHERE channel_name <> '' AND NOT starts_with(channel_name, '#')
GROUP BY channel_name
"""

DOWNLOAD_PLAN = f"""
SELECT channel_name, video_id, folder, 'https://video.example/' || video_id AS url,
       first(title ORDER BY listed_at DESC, title DESC) FILTER (title IS NOT NULL) AS title
FROM channel_videos JOIN ({CHANNEL_LIST}) AS channels USING (channel_name)
WHERE video_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM archive_lines
    WHERE archive_lines.folder = channels.folder AND {TRIMMED_LINE} = 'video ' || video_id)
GROUP BY channel_name, video_id, folder
"""

MEDIA_TREE = """
SELECT path, string_split(path, '/')[-2] AS folder, octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM media_files WHERE ends_with(path, '.wav')
"""

MEDIA_PATHS = """
WITH names AS (
    SELECT path, string_split(string_split(path, '/')[-1], '__') AS pieces
    FROM media_files WHERE ends_with(path, '.wav'))
SELECT path, false AS malformed, 'video' AS source_type, pieces[1] AS source_id,
       string_split(path, '/')[-2] AS source_channel, replace(pieces[2], '.wav', '') AS source_name,
       'https://video.example/' || pieces[1] AS source_url
FROM names WHERE len(pieces) > 1
UNION ALL
SELECT path, true, NULL, NULL, NULL, NULL, NULL FROM names WHERE len(pieces) = 1
"""

# For inserted rows, date_added is the run timestamp. This query cannot reproduce it, so it is null here.
MERGED_CATALOG = f"""
WITH files AS (
    SELECT * FROM ({MEDIA_PATHS}) WHERE NOT malformed
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY path DESC) = 1),
updated AS (
    SELECT audio_id, source_type, source_id, files.source_channel, files.source_name, files.source_url,
           path AS source_file_path, date_added, 'updated' AS action
    FROM audio_files JOIN files USING (source_type, source_id)
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY audio_id) = 1)
SELECT * FROM updated
UNION ALL
SELECT *, 'kept' FROM audio_files ANTI JOIN updated USING (audio_id)
UNION ALL
SELECT (SELECT coalesce(max(audio_id), 0) FROM audio_files) + row_number() OVER (ORDER BY source_id),
       source_type, source_id, source_channel, source_name, source_url, path, NULL, 'inserted'
FROM files ANTI JOIN audio_files USING (source_type, source_id)
"""

RECORDING_IDS = """
SELECT video_id, coalesce(min(audio_id), 0) AS audio_id
FROM channel_videos LEFT JOIN audio_files ON source_type = 'video' AND source_id = video_id
WHERE video_id IS NOT NULL
GROUP BY video_id
"""

PENDING_RECORDINGS = f"SELECT * FROM audio_files WHERE audio_id NOT IN (SELECT audio_source_id FROM {BASE_CLIPS})"

TRANSCRIPTION_BACKLOG = f"""
SELECT wanted AS model_name, source_channel, count(*) AS n_recordings,
       count(*) FILTER (pending) AS n_pending, min(date_added) FILTER (pending) AS oldest_pending
FROM (
    SELECT *, NOT EXISTS (SELECT 1 FROM clips WHERE audio_source_id = audio_id AND {NORMALIZED_MODEL_NAME} = wanted) AS pending
    FROM (SELECT *, unnest(['lab/asr-base', 'lab/asr-large']) AS wanted FROM audio_files))
GROUP BY wanted, source_channel
"""

RECONCILED_DOWNLOADS = f"""
WITH archive AS (
    SELECT DISTINCT substr({TRIMMED_LINE}, 7) AS source_id, true AS archived
    FROM archive_lines WHERE starts_with({TRIMMED_LINE}, 'video ')),
disk AS (SELECT source_id, count(*) AS n_files FROM ({MEDIA_PATHS}) WHERE NOT malformed GROUP BY source_id),
stored AS (
    SELECT source_id, count(*) AS n_catalog_rows, min(audio_id) AS audio_id
    FROM audio_files WHERE source_type = 'video' GROUP BY source_id)
SELECT source_id, coalesce(archived, false) AS archived, coalesce(n_files, 0) AS n_files,
       coalesce(n_catalog_rows, 0) AS n_catalog_rows, audio_id
FROM archive FULL JOIN disk USING (source_id) FULL JOIN stored USING (source_id)
"""
