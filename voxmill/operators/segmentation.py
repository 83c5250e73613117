"""Speech segmentation from per-frame voice activity flags, parallelized even within a single recording.

The split rule is stateful, but a 24-hour stream must not end up in a single task, so it runs as a prefix scan:

1. Pack frames into bitmasks before the shuffle, and the bitmasks into blocks of bounded size.
2. Reduce each block to a small summary of its state transition for any initial state.
3. Scan each recording's summaries, one row per block, to compute each block's actual initial state.
4. Find each block's partial segments from that state, then merge them by segment index.

A *track* is a range of one recording's frames at one VAD level, segmented independently.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.functions.aggregates import total
from voxmill.kernels.hysteresis import (
    VAD_LEVELS,
    Carry,
    RunSummary,
    SplitRule,
    find_segments,
    find_short_segments,
    summarize_run,
)
from voxmill.operators.rows import with_row_number
from voxmill.scratch import materialize
from voxmill.tasks import Record, flat_map_records, map_records

WORD_FRAMES = 64
# 131,072 frames per block: just over an hour of audio, at 16 kB per bitmask.
BLOCK_WORDS = 2048
FIRST_FRAME, END_FRAME = -(2**63), 2**63 - 1

_TRACK_KEY = ["audio_id", "level", "track_start"]
_TRACK_FIELDS = "audio_id bigint, level int, track_start bigint"
_SEGMENT_FIELDS = (
    "start_frame bigint, end_frame bigint, n_frames bigint, closed boolean"
)
_CARRY_FIELDS = (
    "n_switches bigint, held_frames array<bigint>, held_voiced array<boolean>"
)
_SUMMARY_FIELDS = (
    "length int, head_voiced array<boolean>, tail_frames array<bigint>, tail_voiced array<boolean>, "
    "switch_counts array<int>, last_switches array<int>"
)


def frame_word_index(frame_idx: Column | str) -> Column:
    return F.shiftright(frame_idx, WORD_FRAMES.bit_length() - 1)


def _block_index(word_idx: Column, block_words: int) -> Column:
    return F.floor(word_idx / block_words)


def pack_frames(frames: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Pack frames into one row per 64-bit *word*, with ``present`` and ``voiced_<level>`` bitmasks.

    Duplicate frames set the same bit, and a null flag leaves its bit unset.
    """
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod("frame_idx", F.lit(WORD_FRAMES)).cast("int"),
    )
    flag_cols = [f"voiced_{level}" for level in levels]
    return frames.groupBy("audio_id", frame_word_index("frame_idx").alias("word")).agg(
        F.bit_or(bit).alias("present"),
        *(
            F.bit_or(F.when(F.col(flag), bit).otherwise(0)).alias(flag)
            for flag in flag_cols
        ),
    )


def pack_words(
    words: DataFrame,
    block_words: int = BLOCK_WORDS,
    keys: Sequence[str] = ("audio_id",),
) -> DataFrame:
    """Pack up to ``block_words`` words into one row per block, collecting non-key columns into arrays in word order."""
    array_cols = [
        "word",
        *(name for name in words.columns if name not in ("word", *keys)),
    ]
    return (
        words.groupBy(*keys, _block_index(F.col("word"), block_words).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(*array_cols))).alias("words"))
        .select(
            *keys, "block", *(F.col("words")[name].alias(name) for name in array_cols)
        )
    )


def _unpack_block(
    block: Record, mask_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's frame indices that fall within its track, and their flags with one column per bitmask."""

    def unpack_bits(name: str) -> np.ndarray:
        return np.unpackbits(
            block[name].astype("<i8").view(np.uint8), bitorder="little"
        ).view(bool)

    frames = (block["word"][:, None] * WORD_FRAMES + np.arange(WORD_FRAMES)).ravel()
    in_track = (
        unpack_bits("present")
        & (frames >= block["track_start"])
        & (frames < block["track_end"])
    )
    return frames[in_track], np.stack(
        [unpack_bits(name)[in_track] for name in mask_cols], axis=1
    )


def _compute_initial_states(blocks: DataFrame, rule: SplitRule) -> DataFrame:
    """Compute the initial state of every block except the first in each track."""

    def summarize_block(block: Record) -> list[Record]:
        frames, flags = _unpack_block(block, ["voiced"])
        return [summarize_run(frames, flags[:, 0], rule)._asdict()]

    def propagate_state(summaries: Iterator[Record]) -> Iterator[Record]:
        for _, track in groupby(summaries, itemgetter(*_TRACK_KEY)):
            state = Carry()
            for previous, current in pairwise(track):
                state = state.across(
                    RunSummary(*itemgetter(*RunSummary._fields)(previous)), rule
                )
                yield current | state._asdict()

    summaries = flat_map_records(
        blocks, summarize_block, f"{_TRACK_FIELDS}, block bigint, {_SUMMARY_FIELDS}"
    )
    sorted_summaries = summaries.repartition(*_TRACK_KEY).sortWithinPartitions(
        *_TRACK_KEY, "block"
    )
    return map_records(
        sorted_summaries,
        propagate_state,
        f"{_TRACK_FIELDS}, block bigint, {_CARRY_FIELDS}",
    )


def segment_tracks(blocks: DataFrame, rule: SplitRule) -> DataFrame:
    """Return each track's segments as frame ranges, indexed from 0.

    ``blocks`` is the output of ``pack_words`` plus ``level``, ``track_start``, ``track_end`` and that level's
    bitmasks as ``voiced``.
    """

    def find_partial_segments(block: Record) -> Iterator[Record]:
        frames, flags = _unpack_block(block, ["voiced"])
        if len(frames) == 0:
            return
        state = (
            Carry()
            if block["n_switches"] is None
            else Carry(*itemgetter(*Carry._fields)(block))
        )
        for segment_idx, segment in enumerate(
            find_segments(frames, flags[:, 0], rule, state), state.n_switches // 2
        ):
            yield segment._asdict() | {"segment_idx": segment_idx}

    blocks = blocks.select(
        *_TRACK_KEY, "track_end", "block", "word", "present", "voiced"
    )
    blocks_with_state = blocks.join(
        _compute_initial_states(blocks, rule), [*_TRACK_KEY, "block"], "left"
    )
    return (
        flat_map_records(
            blocks_with_state,
            find_partial_segments,
            f"{_TRACK_FIELDS}, segment_idx bigint, {_SEGMENT_FIELDS}",
        )
        .groupBy(*_TRACK_KEY, "segment_idx")
        .agg(
            F.min("start_frame").alias("start_frame"),
            F.max("end_frame").alias("end_frame"),
            F.sum("n_frames").alias("n_frames"),
            F.bool_or("closed").alias("closed"),
        )
    )


def _to_recording_tracks(blocks: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Explode the blocks into one track per recording and VAD level."""
    tracks = [
        F.struct(F.lit(level).alias("level"), F.col(f"voiced_{level}").alias("voiced"))
        for level in levels
    ]
    return blocks.select(
        "audio_id",
        "block",
        "word",
        "present",
        F.lit(FIRST_FRAME).alias("track_start"),
        F.lit(END_FRAME).alias("track_end"),
        F.inline(F.array(*tracks)),
    )


def segment_time_columns(rule: SplitRule) -> list[Column]:
    return [
        (F.col("start_frame") * rule.frame_ms).alias("start_ms"),
        (F.col("end_frame") * rule.frame_ms).alias("end_ms"),
        F.col("n_frames"),
    ]


def _length_ms(rule: SplitRule) -> Column:
    return (F.col("end_frame") - F.col("start_frame")) * rule.frame_ms


def find_speech_segments(
    frames: DataFrame, rule: SplitRule = SplitRule(), block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each recording's speech segments at the rule's VAD level, with no length limit.

    Frames are deduplicated and processed in index order. Missing frames are skipped, and a null flag is unvoiced.
    """
    blocks = pack_words(pack_frames(frames, [rule.level]), block_words)
    segments = segment_tracks(_to_recording_tracks(blocks, [rule.level]), rule)
    return segments.select("audio_id", "segment_idx", *segment_time_columns(rule))


def find_segments_from_offsets(
    words: DataFrame,
    offsets: DataFrame,
    rule: SplitRule,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return segments as frame ranges for the recordings in ``offsets``, resetting the state at each ``track_start``.

    ``words`` has ``present`` and ``voiced`` bitmasks, and one word may span multiple rows.
    """
    keys = ["audio_id", "track_start"]
    # The join may put a whole recording in one partition, so repartition by word before merging.
    merged_words = (
        words.join(offsets, "audio_id")
        .filter(F.col("word") >= frame_word_index("track_start"))
        .repartition(*keys, "word")
        .groupBy(*keys, "word")
        .agg(F.bit_or("present").alias("present"), F.bit_or("voiced").alias("voiced"))
    )
    track_cols = {"level": F.lit(rule.level), "track_end": F.lit(END_FRAME)}
    return segment_tracks(
        pack_words(merged_words, block_words, keys).withColumns(track_cols), rule
    )


def compare_levels(
    frames: DataFrame, rule: SplitRule = SplitRule(), block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return frame counts, detected speech and the number of over-length segments per recording and VAD level."""

    def count_bits(mask_col: str) -> Column:
        return F.aggregate(
            mask_col, F.lit(0), lambda acc, mask: acc + F.bit_count(mask)
        )

    tracks = _to_recording_tracks(
        pack_words(pack_frames(frames, VAD_LEVELS), block_words), VAD_LEVELS
    )
    counts = tracks.select(
        "audio_id",
        "level",
        count_bits("present").alias("n_frames"),
        count_bits("voiced").alias("voiced_frames"),
    )
    lengths = segment_tracks(tracks, rule).select(
        "audio_id", "level", _length_ms(rule).alias("length_ms")
    )
    return (
        counts.unionByName(lengths, allowMissingColumns=True)
        .groupBy("audio_id", "level")
        .agg(
            total("n_frames").alias("n_frames"),
            total("voiced_frames").alias("voiced_frames"),
            F.count("length_ms").alias("n_segments"),
            total("length_ms").alias("speech_ms"),
            F.count_if(F.col("length_ms") > rule.max_ms).alias("n_long"),
            F.max("length_ms").alias("longest_ms"),
        )
    )


def _build_child_tracks(
    parents: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    """Build a track at the next stricter VAD level per parent segment, from its blocks trimmed to its word range."""
    first_word = frame_word_index("track_start")
    last_word = frame_word_index(F.col("track_end") - 1)
    tracks = parents.select(
        "audio_id",
        (F.col("level") + 1).alias("level"),
        F.col("start_frame").alias("track_start"),
        F.col("end_frame").alias("track_end"),
    ).withColumn(
        "block",
        F.explode(
            F.sequence(
                _block_index(first_word, block_words),
                _block_index(last_word, block_words),
            )
        ),
    )
    return (
        tracks.join(blocks, ["audio_id", "block"])
        .withColumn(
            "n_before", F.size(F.filter("word", lambda word: word < first_word))
        )
        .withColumn(
            "n_within",
            F.size(F.filter("word", lambda word: word.between(first_word, last_word))),
        )
        .withColumns(
            {
                name: F.slice(name, F.col("n_before") + 1, "n_within")
                for name in blocks.columns[2:]
            }
        )
    )


def _split_recursively(tracks: DataFrame, rule: SplitRule) -> DataFrame:
    """Recursively split tracks into their final segments. Each track must be short enough to fit in one row."""
    mask_cols = [f"voiced_{level}" for level in VAD_LEVELS]
    array_cols = ["word", "present", *mask_cols]

    def split_track(track: Record) -> Iterator[Record]:
        for segment, level in find_short_segments(
            *_unpack_block(track, mask_cols), rule, track["level"]
        ):
            yield segment._asdict() | {"level": level}

    merged_tracks = (
        tracks.groupBy(*_TRACK_KEY, "track_end")
        .agg(
            F.sort_array(F.collect_list(F.struct("block", *array_cols))).alias("blocks")
        )
        .select(
            *_TRACK_KEY,
            "track_end",
            *(F.flatten(F.col("blocks")[name]).alias(name) for name in array_cols),
        )
    )
    return flat_map_records(
        merged_tracks, split_track, f"audio_id bigint, level int, {_SEGMENT_FIELDS}"
    )


def refine_segments(
    frames: DataFrame, rule: SplitRule = SplitRule(), block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return speech segments, re-splitting any longer than ``rule.max_ms`` at the next stricter VAD level.

    Segments at the strictest level are kept regardless of length. A segment no longer than a block is fully
    refined in a single task; longer ones go through another blockwise pass.
    """
    blocks = materialize(
        pack_words(pack_frames(frames, VAD_LEVELS), block_words), "voice-blocks"
    )
    needs_split = (_length_ms(rule) > rule.max_ms) & (F.col("level") < VAD_LEVELS[-1])
    exceeds_block = needs_split & (
        F.col("end_frame") - F.col("start_frame") > block_words * WORD_FRAMES
    )

    segment_dfs = []
    tracks = _to_recording_tracks(blocks, [rule.level])
    for level in VAD_LEVELS[rule.level :]:
        segments = materialize(
            segment_tracks(tracks, rule).drop("track_start", "segment_idx"), "segments"
        )
        segment_dfs.append(segments.filter(~exceeds_block))
        if segments.filter(exceeds_block).isEmpty():
            break
        tracks = _build_child_tracks(
            segments.filter(exceeds_block), blocks, block_words
        )
        tracks = tracks.withColumn("voiced", F.col(f"voiced_{level + 1}"))

    segments = reduce(DataFrame.unionByName, segment_dfs)
    children = _split_recursively(
        _build_child_tracks(segments.filter(needs_split), blocks, block_words), rule
    )
    numbered = with_row_number(
        segments.filter(~needs_split).unionByName(children),
        ["audio_id"],
        ["start_frame"],
        "number",
    )
    return numbered.select(
        "audio_id",
        (F.col("number") - 1).alias("segment_idx"),
        *segment_time_columns(rule),
        "level",
    )
