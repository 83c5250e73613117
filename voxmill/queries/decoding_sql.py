"""DuckDB SQL equivalents of the decoding queries that can be expressed in SQL."""

_SYMBOLS_CTE = """symbols AS (
    SELECT list(CASE token WHEN '|' THEN ' ' ELSE token END ORDER BY token_index) AS texts,
           min(token_index) FILTER (token = '[PAD]') AS blank
    FROM model_tokens)"""
_SEGMENTS = "(SELECT DISTINCT ON (audio_id, segment_idx) * FROM decoder_beams)"

GREEDY_TRANSCRIPTS = f"""
WITH {_SYMBOLS_CTE},
paths AS (
    SELECT DISTINCT audio_id, segment_idx, [list_position(step, list_max(step)) - 1 FOR step IN logits] AS path
    FROM emissions),
spelled AS (
    SELECT *, list_filter(path, lambda token, i: token <> blank AND (i = 1 OR token <> path[i - 1])) AS tokens
    FROM paths, symbols)
SELECT audio_id, segment_idx,
       CASE WHEN path IS NOT NULL THEN trim(coalesce(array_to_string([texts[t + 1] FOR t IN tokens], ''), ''), ' ')
       END AS transcript,
       len(tokens)::INTEGER AS n_tokens
FROM spelled
"""

BEAM_TEXTS = f"""
WITH {_SYMBOLS_CTE},
ranked AS (
    SELECT audio_id, segment_idx, generate_subscripts(beams, 1) - 1 AS beam_rank, unnest(beams) AS beam
    FROM {_SEGMENTS})
SELECT audio_id, segment_idx, beam_rank::INTEGER AS beam_rank, beam.score AS score,
       coalesce(array_to_string([texts[t + 1] FOR t IN beam.tokens[1:beam.n_tokens]], ''), '') AS transcript
FROM ranked, symbols
"""

BEAM_CONFIDENCE = f"""
SELECT audio_id, segment_idx, coalesce(len(sizes), 0)::INTEGER AS n_beams,
       round_even(1000 * (exp(sizes[1] - list_max(sizes)) / list_sum([exp(s - list_max(sizes)) FOR s IN sizes])), 0)
           / 1000 AS confidence
FROM (SELECT audio_id, segment_idx, [abs(beam.score) FOR beam IN beams] AS sizes FROM {_SEGMENTS})
"""

_TIMED_TOKENS = f"""
WITH {_SYMBOLS_CTE},
tokens AS (
    SELECT audio_id, segment_idx, start_ms, (end_ms - start_ms) / 1000 / n_steps AS step_seconds,
           unnest(range(beams[1].n_tokens)) AS pos, unnest(beams[1].tokens[1:beams[1].n_tokens]) AS token,
           unnest(beams[1].steps[1:beams[1].n_tokens]) AS step
    FROM {_SEGMENTS})
SELECT audio_id, segment_idx, pos::INTEGER AS pos, texts[token + 1] AS symbol,
       start_ms / 1000 + step * step_seconds AS start_time, step_seconds
FROM tokens, symbols
"""

TIMED_CHARACTERS = f"SELECT * EXCLUDE (step_seconds) FROM ({_TIMED_TOKENS})"

TIMED_WORDS = f"""
WITH grouped AS (
    SELECT *, count(*) FILTER (symbol = ' ') OVER (
        PARTITION BY audio_id, segment_idx ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM ({_TIMED_TOKENS}))
SELECT audio_id, segment_idx,
       (row_number() OVER (PARTITION BY audio_id, segment_idx ORDER BY run) - 1)::INTEGER AS word_idx,
       string_agg(symbol, '' ORDER BY pos) FILTER (symbol <> ' ') AS word, min(start_time) AS start_time,
       max(start_time) + CASE count(*) WHEN 1 THEN max(step_seconds) ELSE 0 END AS end_time
FROM grouped GROUP BY audio_id, segment_idx, run HAVING bool_or(symbol <> ' ')
"""

PACKED_CLIPS = f"""
WITH RECURSIVE words AS MATERIALIZED ({TIMED_WORDS}),
placed AS (
    SELECT *, 0 AS clip_idx, word_idx AS opener, start_time AS clip_start FROM words WHERE word_idx = 0
    UNION ALL
    SELECT * EXCLUDE (clip_idx, opener, clip_start, opens), clip_idx + opens::INTEGER,
           if(opens, word_idx, opener), if(opens, start_time, clip_start)
    FROM (
        SELECT words.*, clip_idx, opener, clip_start,
               words.word_idx - opener = 15 OR words.start_time > clip_start + 15 AS opens
        FROM placed JOIN words ON words.audio_id = placed.audio_id AND words.segment_idx = placed.segment_idx
            AND words.word_idx = placed.word_idx + 1))
SELECT audio_id, segment_idx, clip_idx, string_agg(word, ' ' ORDER BY word_idx) AS transcript,
       count(*)::INTEGER AS n_words, min(start_time) AS start_time, arg_max(end_time, word_idx) AS end_time, confidence
FROM placed JOIN ({BEAM_CONFIDENCE}) USING (audio_id, segment_idx)
GROUP BY audio_id, segment_idx, clip_idx, confidence
"""

RESCORED_BEAMS = f"""
WITH spelled AS (
    SELECT * EXCLUDE (transcript), [w FOR w IN string_split(transcript, ' ') IF w <> ''] AS words FROM ({BEAM_TEXTS})),
listed AS (
    SELECT audio_id, segment_idx, beam_rank, position, coalesce(ngram, '<unk>') AS word
    FROM (SELECT *, generate_subscripts(words, 1) AS position, unnest(words) AS spoken FROM spelled)
    LEFT JOIN lm_ngrams ON ngram = spoken),
contexts AS (
    SELECT *, lag(word, 1, '<s>') OVER beam AS previous, if(position = 2, '<s>', lag(word, 2) OVER beam) AS earlier
    FROM listed WINDOW beam AS (PARTITION BY audio_id, segment_idx, beam_rank ORDER BY position)),
sums AS (
    SELECT audio_id, segment_idx, beam_rank, sum(coalesce(
        trigram.log10_prob,
        coalesce(two_words.log10_backoff, 0)
            + coalesce(bigram.log10_prob, coalesce(one_word.log10_backoff, 0) + unigram.log10_prob))) AS total
    FROM contexts
    JOIN lm_ngrams AS unigram ON unigram.ngram = word
    LEFT JOIN lm_ngrams AS one_word ON one_word.ngram = previous
    LEFT JOIN lm_ngrams AS bigram ON bigram.ngram = previous || ' ' || word
    LEFT JOIN lm_ngrams AS two_words ON two_words.ngram = earlier || ' ' || previous
    LEFT JOIN lm_ngrams AS trigram ON trigram.ngram = earlier || ' ' || previous || ' ' || word
    GROUP BY audio_id, segment_idx, beam_rank),
contenders AS (
    SELECT audio_id, segment_idx, beam_rank, coalesce(array_to_string(words, ' '), '') AS transcript,
           coalesce(total, 0) AS lm_log10, score - 0.5 * ln(10) * lm_log10 - len(words) AS new_score
    FROM spelled LEFT JOIN sums USING (audio_id, segment_idx, beam_rank)
    QUALIFY new_score <= min(new_score) OVER (PARTITION BY audio_id, segment_idx) + 0.000001)
SELECT * FROM contenders QUALIFY row_number() OVER (PARTITION BY audio_id, segment_idx ORDER BY beam_rank) = 1
"""
