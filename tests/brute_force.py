"""Brute-force reference implementations of audio processing and decoding that share no code with the library."""

import math
import multiprocessing
import struct
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from functools import partial

import numpy as np

TIE_TOLERANCE = 1e-9


def parse_wav(content: bytes):
    """Return (rate, channels, width, PCM bytes trimmed to complete samples), or None if the file is unreadable."""
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        return None
    remaining, header = memoryview(content)[12:], None
    while len(remaining) >= 8:
        chunk_id = bytes(remaining[:4])
        size = int.from_bytes(remaining[4:8], "little")
        body = bytes(remaining[8 : 8 + size])
        remaining = remaining[8 + size + size % 2 :]
        if chunk_id == b"fmt " and len(body) >= 16:
            header = struct.unpack("<HHIIHH", body[:16])
        if chunk_id == b"data" and header and header[0] == 1:
            _, channels, rate, _, _, bits = header
            return (
                rate,
                channels,
                bits // 8,
                body[: len(body) - len(body) % (channels * bits // 8)],
            )
    return None


def read_native_samples(content: bytes):
    parsed = parse_wav(content)
    return (
        np.frombuffer(parsed[3], "<i2")
        if parsed and parsed[:3] == (16000, 1, 2)
        else None
    )


def resample_with_fft(content: bytes):
    """Resample to 16 kHz mono by truncating or zero-padding the spectrum. Return None if the file is unreadable."""
    if not (parsed := parse_wav(content)):
        return None
    rate, channels, width, data = parsed
    sample_bytes = np.frombuffer(data, np.uint8).reshape(-1, width).astype(float)
    sample_bytes[:, -1] = (
        sample_bytes[:, -1] - 128
        if width == 1
        else (sample_bytes[:, -1] + 128) % 256 - 128
    )
    mono = (
        (sample_bytes @ 256.0 ** (np.arange(width) - width + 2))
        .reshape(-1, channels)
        .mean(axis=1)
    )
    if rate != 16000:
        seconds = len(mono) // rate + 2
        resampled = (
            np.fft.irfft(np.fft.rfft(mono, seconds * rate), seconds * 16000)
            * 16000
            / rate
        )
        mono = resampled[: len(mono) * 16000 // rate]
    return np.clip(np.rint(mono), -32768, 32767).astype("<i2")


def segments(
    frames: list[tuple[int, bool]], window: int = 10, threshold: int = 6
) -> list[tuple[int, int, int, bool]]:
    """Return (start_ms, end_ms, n_frames, closed) for each speech segment in ordered (frame index, voiced) pairs."""
    results, open_start, last_transition = [], None, 0
    for i in range(len(frames)):
        window_start = max(last_transition, i + 1 - window)
        n_opposite = sum(
            bool(voiced) == (open_start is None)
            for _, voiced in frames[window_start : i + 1]
        )
        if n_opposite >= threshold:
            if open_start is not None:
                results.append(
                    (
                        30 * frames[open_start][0],
                        30 * frames[i][0],
                        i + 1 - open_start,
                        True,
                    )
                )
            open_start, last_transition = (
                window_start if open_start is None else None
            ), i + 1
    if open_start is not None:
        results.append(
            (
                30 * frames[open_start][0],
                30 * frames[-1][0] + 30,
                len(frames) - open_start,
                False,
            )
        )
    return results


def refined(
    frames: list[tuple[int, list]], max_ms: int = 15000, level: int = 0
) -> list[dict]:
    """Segment ordered (frame index, flag per level) pairs, re-splitting overlong segments at the next level."""
    results = []
    for start, end, n_frames, _ in segments(
        [(index, flags[level]) for index, flags in frames]
    ):
        if end - start > max_ms and level < 3:
            results += refined(
                [frame for frame in frames if start <= 30 * frame[0] < end],
                max_ms,
                level + 1,
            )
        else:
            results.append(
                dict(
                    segment_idx=None,
                    start_ms=start,
                    end_ms=end,
                    n_frames=n_frames,
                    level=level,
                )
            )
    return [
        segment | {"segment_idx": segment_idx}
        for segment_idx, segment in enumerate(results)
    ]


def group_flags_by_recording(
    voice_frames: list[dict],
) -> dict[int, list[tuple[int, list]]]:
    recordings = defaultdict(dict)
    for row in voice_frames:
        recordings[row["audio_id"]][row["frame_idx"]] = [
            bool(row.get(f"voiced_{level}")) for level in range(4)
        ]
    return {audio_id: sorted(frames.items()) for audio_id, frames in recordings.items()}


def compute_frame_energies(samples: np.ndarray) -> list[int]:
    return [
        int((samples[i : i + 480].astype(np.int64) ** 2).sum())
        for i in range(0, len(samples) - 479, 480)
    ]


def compute_loudness_flags(energy: int) -> list[bool]:
    return [energy >= 480 * threshold * threshold for threshold in (100, 200, 400, 800)]


def split(samples: np.ndarray) -> list[dict]:
    return refined(
        [
            (index, compute_loudness_flags(energy))
            for index, energy in enumerate(compute_frame_energies(samples))
        ]
    )


def compute_tone_logits(
    samples: np.ndarray, segment: dict, model_tokens: list[dict]
) -> np.ndarray:
    audio = samples[16 * segment["start_ms"] :][: 480 * segment["n_frames"]]
    steps = audio[: len(audio) - len(audio) % 320].reshape(-1, 320)
    columns = []
    for token in model_tokens:
        if token["tone_hz"] is None:
            columns.append(
                np.full(len(steps), 10.0 if token["token"] == "[PAD]" else 0.0)
            )
        else:
            amplitude = (
                abs(
                    (
                        steps
                        * np.exp(
                            -2j * np.pi * token["tone_hz"] * np.arange(320) / 16000
                        )
                    ).sum(axis=1)
                )
                / 160
            )
            columns.append(np.log(10 + amplitude**2))
    return np.array(columns).T


def _log_add(a: float, b: float) -> float:
    low, high = sorted((a, b))
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


class WordRewardScorer:
    """Score a prefix by summing the n-gram language model rewards of its words."""

    def __init__(
        self,
        ngrams: list[dict],
        tokens: list[str],
        alpha: float = 0.5,
        beta: float = 1.0,
    ):
        self.table = {tuple(row["ngram"].split(" ")): row for row in ngrams}
        self.tokens = tokens
        self.alpha = alpha
        self.beta = beta

    def log10_probability(self, words: tuple) -> float:
        if words in self.table:
            return self.table[words]["log10_prob"]
        return (
            self.table.get(words[:-1], {}).get("log10_backoff") or 0.0
        ) + self.log10_probability(words[1:])

    def __call__(self, prefix: tuple) -> float:
        decoded_words = (
            "".join(self.tokens[token] for token in prefix).replace("|", " ").split()
        )
        words = (
            "<s>",
            *(word if (word,) in self.table else "<unk>" for word in decoded_words),
        )
        total = 0.0
        for end in range(2, len(words) + 1):
            total += (
                self.alpha
                * math.log(10)
                * self.log10_probability(words[max(end - 3, 0) : end])
                + self.beta
            )
        return total


def beam_search(
    logits, tokens: list[str], reward=lambda prefix: 0.0, width: int = 10
) -> list[tuple[float, tuple]]:
    """Run CTC prefix beam search and return the final (score, token indexes) pairs, best first."""
    blank = tokens.index("[PAD]")
    separator = tokens.index("|")
    beams = {(): [0.0, -math.inf, 0.0]}
    for step in np.asarray(logits).tolist():
        candidates = {}
        for prefix, (blank_score, token_score, lm_score) in beams.items():
            ctc_score = _log_add(blank_score, token_score)
            candidates[prefix] = [
                ctc_score + step[blank],
                token_score + step[prefix[-1]] if prefix else -math.inf,
                lm_score,
            ]
        for prefix, (blank_score, token_score, lm_score) in beams.items():
            ctc_score = _log_add(blank_score, token_score)
            for token, logit in enumerate(step):
                if token != blank:
                    scores = candidates.setdefault(
                        (*prefix, token), [-math.inf, -math.inf, lm_score]
                    )
                    scores[1] = _log_add(
                        scores[1],
                        (blank_score if prefix[-1:] == (token,) else ctc_score) + logit,
                    )
                    scores[2] = reward(prefix) if token == separator else lm_score
        ranked = sorted(
            (-(_log_add(*scores[:2]) + scores[2]), prefix)
            for prefix, scores in candidates.items()
        )
        beams = {
            prefix: candidates[prefix]
            for score, prefix in ranked[:width]
            if score < math.inf
        }
    return sorted(
        (-(_log_add(*scores[:2]) + reward(prefix)), prefix)
        for prefix, scores in beams.items()
    )


def find_peak_steps(logits, labels: tuple, blank: int) -> list[int]:
    """Return the peak time step of each label, using Viterbi forced alignment.

    Each (tokens emitted, on a token or not) state keeps its highest-scoring path, with ties going to the earliest
    peaks. Scores within ``TIE_TOLERANCE`` are equal. A path is (score, finalized peaks, steps of the current token).
    """
    logits = np.asarray(logits).tolist()

    def finalize_peaks(count: int, peaks: tuple, steps: tuple) -> tuple:
        token_logits = [logits[step][labels[count - 1]] for step in steps]
        return (
            peaks
            + tuple(
                step
                for step, logit in zip(steps, token_logits)
                if logit >= max(token_logits) - TIE_TOLERANCE
            )[:1]
        )

    def select_best_path(left: tuple, right: tuple) -> tuple:
        return (
            min(left, right, key=lambda path: path[1:])
            if abs(left[0] - right[0]) <= TIE_TOLERANCE
            else max(left, right)
        )

    paths = {(0, False): (0.0, (), ())}
    for step, row in enumerate(logits):
        next_paths = {}
        for (count, on_token), (score, peaks, steps) in paths.items():
            finalized = finalize_peaks(count, peaks, steps)
            transitions = {(count, False): (score + row[blank], finalized, ())}
            if on_token:
                transitions[count, True] = (
                    score + row[labels[count - 1]],
                    peaks,
                    (*steps, step),
                )
            if count < len(labels) and not (
                on_token and labels[count] == labels[count - 1]
            ):
                transitions[count + 1, True] = (
                    score + row[labels[count]],
                    finalized,
                    (step,),
                )
            for state, path in transitions.items():
                next_paths[state] = select_best_path(path, next_paths.get(state, path))
        paths = next_paths
    final_paths = [
        (path[0], finalize_peaks(count, *path[1:]))
        for (count, _), path in paths.items()
        if count == len(labels)
    ]
    return list(select_best_path(final_paths[0], final_paths[-1])[1])


def clips(logits, segment: dict, tokens: list[str], **search) -> list[dict]:
    """Decode one segment's logits into clips, each with timestamped ``words``."""
    beams = beam_search(logits, tokens, **search)
    abs_scores = [abs(score) for score, _ in beams]
    best = beams[0][1]
    confidence = (
        round(
            1000
            * math.exp(abs_scores[0] - max(abs_scores))
            / sum(math.exp(s - max(abs_scores)) for s in abs_scores)
        )
        / 1000
    )
    step_seconds = (segment["end_ms"] - segment["start_ms"]) / 1000 / len(logits)
    words, in_word = [], False
    for token, step in zip(best, find_peak_steps(logits, best, tokens.index("[PAD]"))):
        time = segment["start_ms"] / 1000 + step * step_seconds
        is_letter = tokens[token] != "|"
        if in_word:
            words[-1] = (words[-1][0] + tokens[token] * is_letter, words[-1][1], time)
        elif is_letter:
            words.append((tokens[token], time, time + step_seconds))
        in_word = is_letter
    results = []
    while words:
        clip_words = [word for word in words[:15] if word[1] <= words[0][1] + 15]
        results.append(
            dict(
                segment_idx=segment["segment_idx"],
                clip_idx=len(results),
                transcript=" ".join(w[0] for w in clip_words),
            )
            | dict(
                n_words=len(clip_words),
                start_time=clip_words[0][1],
                end_time=clip_words[-1][2],
            )
            | dict(confidence=confidence, words=clip_words)
        )
        words = words[len(clip_words) :]
    return results


def parallel_map(function, *iterables: list) -> list:
    """Run ``map`` in a process pool, because the brute-force search is slow."""
    with ProcessPoolExecutor(mp_context=multiprocessing.get_context("spawn")) as pool:
        return list(pool.map(function, *iterables, chunksize=8))


def transcribe(
    recordings: dict[str, np.ndarray], model_tokens: list[dict], **search
) -> dict[str, list[dict]]:
    """Return the transcribed clips of each recording, keyed by path."""
    path_segments = [
        (path, segment)
        for path, samples in recordings.items()
        for segment in split(samples)
    ]
    logits = [
        compute_tone_logits(recordings[path], segment, model_tokens)
        for path, segment in path_segments
    ]
    decode = partial(clips, tokens=[row["token"] for row in model_tokens], **search)
    decoded = parallel_map(decode, logits, [segment for _, segment in path_segments])
    clips_by_path = {path: [] for path in recordings}
    for (path, _), segment_clips in zip(path_segments, decoded):
        clips_by_path[path] += segment_clips
    return clips_by_path
