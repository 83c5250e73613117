"""DuckDB SQL batch queries that compute the streaming jobs' final results over the full input."""

from voxmill.queries.common_sql import HMS, NORMALIZED_MODEL_NAME
from voxmill.queries.ingest_sql import DOWNLOAD_PLAN

DOWNLOAD_QUEUE = f"SELECT channel_name, video_id, folder, url FROM ({DOWNLOAD_PLAN})"

DECODING_THROUGHPUT = """
SELECT to_timestamp(floor(epoch(decoded_at) / 3600) * 3600) AS hour_start, count(*) AS n_segments,
       count(*) FILTER (coalesce(len(beams), 0) = 0) AS n_failed,
       coalesce(sum(end_ms - start_ms) FILTER (len(beams) > 0), 0)::BIGINT AS audio_ms
FROM (SELECT DISTINCT ON (audio_id, segment_idx) * FROM decoder_beams)
GROUP BY hour_start
"""

LANGUAGE_HOURS = f"""
SELECT {NORMALIZED_MODEL_NAME} AS model_name, language, count(*) AS n_clips, coalesce(sum(duration), 0) AS seconds, {HMS} AS hms
FROM clips JOIN audio_files ON audio_source_id = audio_id
GROUP BY 1, language
"""
