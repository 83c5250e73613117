"""DuckDB SQL equivalents of the report queries."""

from voxmill.queries.common_sql import (
    BASE_CLIPS,
    IS_BLANK_TRANSCRIPT,
    CATALOGUED_CLIPS,
    IS_GOOD_CLIP,
    IS_GOOD_WELSH_CLIP,
    HMS,
    LARGE_CLIPS,
    SCOPES,
    IS_RELIABLE_LANGUAGE,
)
from voxmill.queries.dataset_sql import DATASET_TIERS

CORPUS_HOURS = f"""
SELECT *, {HMS} AS hms FROM (
    SELECT lines.tier, scope, count(clip_id) AS n_clips, coalesce(sum(duration), 0) AS seconds
    FROM (SELECT unnest(['all', 'good', 'deduplicated']) AS tier, scope FROM {SCOPES}) AS lines
    LEFT JOIN ({DATASET_TIERS}) AS tiers ON tiers.tier = lines.tier AND (scope = 'total' OR scope = language)
    GROUP BY lines.tier, scope)
"""

CORPUS_PROGRESS = f"""
WITH marked AS (
    SELECT audio_id, clip_id, duration, coalesce({IS_GOOD_WELSH_CLIP}, false) AS good,
           good AND row_number() OVER (PARTITION BY clip_id, good ORDER BY audio_id, start_time, duration) = 1 AS kept
    FROM {CATALOGUED_CLIPS})
SELECT DISTINCT audio_id,
       count(clip_id) OVER so_far AS all_clips, coalesce(sum(duration) OVER so_far, 0) AS all_seconds,
       count(clip_id) FILTER (good) OVER so_far AS good_clips,
       coalesce(sum(duration) FILTER (good) OVER so_far, 0) AS good_seconds,
       count(clip_id) FILTER (kept) OVER so_far AS unique_clips,
       coalesce(sum(duration) FILTER (kept) OVER so_far, 0) AS unique_seconds
FROM audio_files LEFT JOIN marked USING (audio_id)
WINDOW so_far AS (ORDER BY audio_id)
"""

CHANNEL_HOURS = f"""
SELECT source_channel, language, count(DISTINCT audio_id) AS n_recordings, count(*) AS n_clips,
       coalesce(sum(duration), 0) AS seconds, {HMS} AS hms,
       count(*) FILTER ({IS_GOOD_CLIP}) AS good_clips, coalesce(sum(duration) FILTER ({IS_GOOD_CLIP}), 0) AS good_seconds
FROM {CATALOGUED_CLIPS}
GROUP BY source_channel, language
"""

QUALITY_FUNNEL = f"""
SELECT language, count(*) AS n_clips, count(audio_id) AS n_catalogued,
       count(audio_id) FILTER (confidence > 0.5) AS n_confident,
       count(audio_id) FILTER (confidence > 0.5 AND language_isreliable) AS n_reliable,
       count(audio_id) FILTER ({IS_GOOD_CLIP}) AS n_certain,
       count(DISTINCT clip_id) FILTER (audio_id IS NOT NULL AND {IS_GOOD_CLIP}) AS n_unique
FROM {BASE_CLIPS} LEFT JOIN audio_files ON audio_source_id = audio_id
GROUP BY language
"""

CONFIDENCE_SWEEP = f"""
SELECT wanted AS language, bar_percent::INTEGER AS bar_percent, count(clip_id) AS n_clips,
       count(DISTINCT clip_id) AS n_unique, coalesce(sum(duration), 0) AS seconds
FROM (SELECT unnest(['cy', 'en']) AS wanted, bar_percent FROM range(0, 100, 5) AS bars(bar_percent))
LEFT JOIN (SELECT * FROM {CATALOGUED_CLIPS} WHERE {IS_RELIABLE_LANGUAGE})
    ON language = wanted AND confidence > bar_percent::DOUBLE / 100
GROUP BY wanted, bar_percent
"""

REPEATED_AUDIO = f"""
SELECT clip_id, count(*) AS n_rows, count(DISTINCT audio_id) AS n_recordings,
       count(DISTINCT source_channel) AS n_channels, count(DISTINCT transcript) AS n_transcripts,
       first(transcript ORDER BY frequency DESC, transcript) FILTER (transcript IS NOT NULL) AS transcript,
       coalesce(sum(duration), 0) AS seconds
FROM (SELECT *, count(*) OVER (PARTITION BY clip_id, transcript) AS frequency FROM {CATALOGUED_CLIPS})
GROUP BY clip_id HAVING count(*) > 1
"""

STORE_AUDIT = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY clips) AS copy_no FROM clips),
verdicts AS (
    SELECT audio_source_id AS recording, unnest(map_entries(MAP {{
        'orphan': audio_source_id NOT IN (SELECT audio_id FROM audio_files),
        'repeated_row': copy_no > 1,
        'blank_transcript': {IS_BLANK_TRANSCRIPT},
        'too_long': duration > 15,
        'empty_span': end_time <= start_time,
        'wrong_duration': duration IS NULL OR abs(duration - (end_time - start_time)) > 0.001,
        'unscored': confidence IS NULL OR language IS NULL
            OR language_isreliable IS NULL OR language_probability IS NULL}})) AS verdict
    FROM numbered)
SELECT problem, count(recording) AS n_rows, count(DISTINCT recording) AS n_recordings
FROM unnest(['orphan', 'repeated_row', 'blank_transcript', 'too_long', 'empty_span', 'wrong_duration', 'unscored'])
    AS problems(problem)
LEFT JOIN (SELECT * FROM verdicts WHERE verdict.value) ON verdict.key = problem
GROUP BY problem
UNION ALL
SELECT 'repeated_source', count(*), count(DISTINCT audio_id) FROM (
    SELECT audio_id FROM audio_files
    QUALIFY row_number() OVER (PARTITION BY source_type, source_id ORDER BY audio_id) > 1)
"""

_YIELD_COLUMNS = f"""audio_source_id, count(*) AS n_clips, avg(confidence) AS mean_confidence,
    coalesce(sum(duration) FILTER ({IS_GOOD_WELSH_CLIP}), 0) AS good_seconds"""

MODEL_YIELD = f"""
SELECT audio_source_id, base.n_clips AS base_clips, large.n_clips AS large_clips,
       base.mean_confidence AS base_confidence, large.mean_confidence AS large_confidence,
       base.good_seconds AS base_good_seconds, large.good_seconds AS large_good_seconds
FROM (SELECT {_YIELD_COLUMNS} FROM {BASE_CLIPS} GROUP BY audio_source_id) AS base
JOIN (SELECT {_YIELD_COLUMNS} FROM {LARGE_CLIPS} GROUP BY audio_source_id) AS large USING (audio_source_id)
"""

MODEL_TRANSCRIPTS = f"""
WITH base AS (
    SELECT DISTINCT audio_source_id, start_time, end_time, transcript FROM {BASE_CLIPS}
    WHERE audio_source_id IN (SELECT audio_source_id FROM {LARGE_CLIPS}))
SELECT base.*, large.start_time AS partner_start, large.transcript AS partner_transcript,
       CASE WHEN large.start_time IS NOT NULL
           THEN least(base.end_time, large.end_time) - greatest(base.start_time, large.start_time)
       END AS overlap_seconds,
       base.transcript = large.transcript AS same_text
FROM base LEFT JOIN {LARGE_CLIPS} AS large ON base.audio_source_id = large.audio_source_id
    AND least(base.end_time, large.end_time) > greatest(base.start_time, large.start_time)
QUALIFY row_number() OVER (
    PARTITION BY base ORDER BY overlap_seconds DESC, large.start_time, large.end_time, large.transcript) = 1
"""

SPEECH_COVERAGE = f"""
WITH spans AS (SELECT DISTINCT audio_source_id, start_time, end_time FROM {BASE_CLIPS} WHERE end_time > start_time),
marked AS (
    SELECT *, start_time > max(end_time) OVER (
        PARTITION BY audio_source_id ORDER BY start_time, end_time
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM spans),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY audio_source_id ORDER BY start_time, end_time) AS stretch
    FROM marked),
stretches AS (
    SELECT audio_source_id, min(start_time) AS starts, max(end_time) AS ends,
           starts - lag(ends) OVER (PARTITION BY audio_source_id ORDER BY stretch) AS gap
    FROM numbered GROUP BY audio_source_id, stretch)
SELECT audio_source_id, count(*) AS n_stretches, sum(ends - starts) AS covered_seconds,
       min(starts) AS first_start, max(ends) AS last_end, max(gap) AS longest_gap
FROM stretches GROUP BY audio_source_id
"""

LANGUAGE_RUNS = f"""
WITH tagged AS (
    SELECT DISTINCT audio_source_id, start_time, end_time, language FROM {BASE_CLIPS}
    WHERE language IS NOT NULL AND language_isreliable),
marked AS (
    SELECT *, language <> lag(language) OVER (
        PARTITION BY audio_source_id ORDER BY start_time, end_time, language) AS switches
    FROM tagged),
numbered AS (
    SELECT *, count(*) FILTER (switches) OVER (
        PARTITION BY audio_source_id ORDER BY start_time, end_time, language) AS run_idx
    FROM marked)
SELECT audio_source_id, run_idx, language, count(*) AS n_clips,
       min(start_time) AS start_time, max(end_time) AS end_time
FROM numbered GROUP BY audio_source_id, run_idx, language
"""
