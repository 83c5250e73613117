"""Benchmark decontamination: find passages of training documents that also occur in a benchmark, using winnowing.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A *window* is a fixed number
of consecutive words of a benchmark item, or the whole item if it is shorter. Its *fingerprint* is the minimum hash of
its k-grams, where k is half the window length. The fingerprint depends only on the window, so equal windows always
have equal fingerprints. Adjacent windows usually share one, so a text has few fingerprints (Schleimer, Wilkerson and
Aiken, "Winnowing").

Documents and items are joined on fingerprint. Each hit is expanded to the surrounding windows, which are compared
word for word, so hash collisions do not affect the result. Both joins are against distinct keys, so a phrase shared by
many documents and many items does not cause row explosion. A size-bounded Bloom filter discards nearly all document
fingerprints before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.llm.batches import (
    sizes_to_offsets,
    map_text_batches,
    concat_ranges,
    slice_texts_by_bytes,
    valid_utf8_text,
)
from voxmill.llm.bloom import join_decisions
from voxmill.llm.documents import document_id, document_key
from voxmill.llm.lattice import from_raw_bytes, to_raw_bytes
from voxmill.llm.spans import merge_spans
from voxmill.scratch import materialize
from voxmill.tasks import Batches

# Byte translation table that lowercases A to Z and maps word separators to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_LEADING_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# Constants from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)
# Offsets of the fingerprint's 6-bit fields that select which bits to set in its Bloom filter word.
_PROBE_SHIFTS = (40, 46, 52, 58)
_MIN_FILTER_WORDS = 1 << 14
_SLICE_BYTES = 256 << 10
_PASSAGE_WINDOWS = 64
_PASSAGE_SCHEMA = "fingerprint long, length int, start long, passage string"


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 31) * _SCRAMBLER
    return hashes ^ hashes >> 29


class _TokenizedTexts:
    """The concatenated words of a batch of texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        content, bounds = to_raw_bytes(texts)
        normalized = (
            np.insert(content, bounds, 0).tobytes().translate(_NORMALIZATION_TABLE)
            + b" " * 8
        )
        self._content = np.frombuffer(normalized, np.uint8)
        is_word_byte = self._content != ord(" ")
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts, self._ends = edges[::2], edges[1::2]
        self.bounds = np.searchsorted(self._starts, bounds + np.arange(len(bounds)))
        self.counts = np.diff(self.bounds)

        # Hash each word from its length and its first and last eight bytes.
        uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
        sizes = self._ends - self._starts
        n_bytes = np.minimum(sizes, 8)
        head, tail = (
            uint64_view[offsets] & _LEADING_BYTE_MASKS[n_bytes]
            for offsets in (self._starts, self._ends - n_bytes)
        )
        self._hashes = _mix_hashes(
            _mix_hashes(head + sizes.view(np.uint64) * _GOLDEN) + tail
        )

    def winnow(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint, first word index and window count of each run of windows that share a fingerprint."""
        k = (length + 1) // 2
        n_windows = max(len(self._hashes) - length + 1, 0)
        kgram_hashes = np.zeros(n_windows and n_windows + length - k, np.uint64)
        for offset in range(k):
            kgram_hashes = (
                kgram_hashes + self._hashes[offset : offset + len(kgram_hashes)]
            ) * _GOLDEN
        min_hashes = reduce(
            np.minimum,
            (
                kgram_hashes[offset : offset + n_windows]
                for offset in range(length - k + 1)
            ),
        )

        is_full_window = np.ones(len(self._hashes), bool)
        n_partial = np.minimum(self.counts, length - 1)
        is_full_window[concat_ranges(self.bounds[1:] - n_partial, n_partial)] = False
        is_run_start = np.ones(len(self._hashes) + 1, bool)
        is_run_start[1:n_windows] = min_hashes[1:] != min_hashes[:-1]
        is_run_start[self.bounds] = is_run_start[self.bounds[1:] - n_partial] = (
            is_run_start[::_PASSAGE_WINDOWS]
        ) = True
        run_bounds = np.flatnonzero(is_run_start)
        is_valid = is_full_window[run_bounds[:-1]]
        run_starts = run_bounds[:-1][is_valid]
        return (
            _mix_hashes(min_hashes[run_starts] + np.uint64(length)).view(np.int64),
            run_starts,
            np.diff(run_bounds)[is_valid],
        )

    def passages(
        self,
        length: int,
        fingerprints: np.ndarray,
        run_starts: np.ndarray,
        n_windows: np.ndarray,
    ) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return the text index and the passage columns for each run of windows."""
        text_indices = np.searchsorted(self.bounds, run_starts, "right") - 1
        sizes = (
            self._ends[run_starts + n_windows + length - 2] - self._starts[run_starts]
        )
        passages = from_raw_bytes(
            self._content[concat_ranges(self._starts[run_starts], sizes)],
            sizes_to_offsets(sizes),
        )
        return text_indices, {
            "fingerprint": pa.array(fingerprints),
            "length": pa.array(np.full(len(run_starts), length, np.int32)),
            "start": pa.array(run_starts - self.bounds[text_indices]),
            "passage": passages.cast(pa.string()),
        }


def _iter_tokenized_slices(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, _TokenizedTexts]]:
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], _SLICE_BYTES):
            yield batch[row_slice].drop_columns("text"), _TokenizedTexts(
                batch["text"][row_slice]
            )


def _explode_windows(passages: DataFrame, id_col: str) -> DataFrame:
    """Explode passages into one row per window, with its text and its ``start`` and ``end`` word offsets."""
    words = passages.withColumn("words", F.split("passage", " +"))
    offset = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    start = F.col("start") + F.col("offset")
    window = F.slice("words", F.col("offset") + 1, "length")
    span = F.struct(start.alias("start"), (start + F.col("length")).alias("end")).alias(
        "span"
    )
    return words.withColumn("offset", offset).select(
        id_col, F.array_join(window, " ").alias("window"), span
    )


def _sha256_digest(values: Column | str) -> Column:
    return F.unhex(F.sha2(F.to_json(values), 256))


def _build_bloom_filter(fingerprints: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter with one 64-bit word per fingerprint, capped at ``max_bytes``.

    Reaching the cap only raises the false positive rate.
    """
    words = np.zeros(
        max(min(max(fingerprints.count(), _MIN_FILTER_WORDS), max_bytes // 8), 1),
        np.int64,
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _PROBE_SHIFTS
    )
    word_masks = (
        fingerprints.groupBy(F.pmod("fingerprint", F.lit(len(words))))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
    )
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return words


def _probe_bloom_filter(
    bloom_filter: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Return the indices of the fingerprints that may be in the Bloom filter."""
    words = bloom_filter[fingerprints % len(bloom_filter)]
    indices = np.flatnonzero(words)
    for shift in _PROBE_SHIFTS:
        indices = indices[
            words[indices] >> (fingerprints[indices] >> shift & 63) & 1 == 1
        ]
    return indices


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index of a benchmark's distinct ``fingerprints`` and ``windows``. ``holders`` lists the items containing each window."""

    fingerprints: DataFrame
    windows: DataFrame
    holders: DataFrame
    lengths: list[int]
    bloom_filter: np.ndarray

    @classmethod
    def of(
        cls, items: DataFrame, window_words: int = 10, max_filter_bytes: int = 32 << 20
    ) -> "BenchmarkIndex":
        """Build the index from the ``item_id`` and ``text`` columns. Other columns are ignored.

        IDs are cast to strings, with null treated as empty, and rows that share an ID count as one item. A null text
        has no words, and an item without words produces no windows.
        """
        if window_words < 1:
            raise ValueError("a window needs at least one word")

        def winnow_batches(batches: Batches) -> Batches:
            for rows, words in _iter_tokenized_slices(batches):
                lengths = np.minimum(words.counts, window_words)
                for length in np.unique(lengths[lengths > 0]).tolist():
                    text_indices, columns = words.passages(
                        length, *words.winnow(length)
                    )
                    passages = pa.record_batch(
                        {"item_id": rows["item_id"].take(text_indices), **columns}
                    )
                    yield passages.filter(lengths[text_indices] == length)

        texts = items.select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
            valid_utf8_text(),
        )
        passages = materialize(
            map_text_batches(
                texts, winnow_batches, f"item_id string, {_PASSAGE_SCHEMA}"
            ),
            "benchmark-passages",
        )
        fingerprints = materialize(
            passages.select("fingerprint", "length").distinct(),
            "benchmark-fingerprints",
        )
        item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
        windows = _explode_windows(passages, "item_id").groupBy("window").agg(item_ids)
        windows = materialize(
            windows.withColumn("holders", _sha256_digest("item_ids")),
            "benchmark-windows",
        )
        holders = (
            windows.select("holders", "item_ids")
            .distinct()
            .select("holders", F.explode("item_ids").alias("id"))
        )
        lengths = [
            row.length for row in fingerprints.select("length").distinct().collect()
        ]
        bloom_filter = _build_bloom_filter(fingerprints, max_filter_bytes)
        return cls(
            fingerprints, windows.drop("item_ids"), holders, lengths, bloom_filter
        )

    def _winnowed(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``doc_id``, ``n_words`` and ``suspects`` (passages that pass the Bloom filter)."""
        lengths = self.lengths or [1]
        bloom_filter = self.bloom_filter

        def find_candidates(
            words: _TokenizedTexts, length: int
        ) -> tuple[np.ndarray, pa.StructArray]:
            runs = words.winnow(length)
            candidate_indices = _probe_bloom_filter(bloom_filter, runs[0])
            text_indices, columns = words.passages(
                length, *(column[candidate_indices] for column in runs)
            )
            return text_indices, pa.record_batch(columns).to_struct_array()

        def winnow_batches(batches: Batches) -> Batches:
            for rows, words in _iter_tokenized_slices(batches):
                text_indices, passages = zip(
                    *(find_candidates(words, length) for length in lengths)
                )
                text_indices = np.concatenate(text_indices)
                sorted_passages = pa.concat_arrays(passages).take(
                    np.argsort(text_indices)
                )
                candidates = pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(text_indices, minlength=len(rows))),
                    sorted_passages,
                )
                yield rows.append_column(
                    "n_words", pa.array(words.counts)
                ).append_column("suspects", candidates)

        schema = f"key struct<id: long, content: long>, doc_id long, n_words long, suspects array<struct<{_PASSAGE_SCHEMA}>>"
        return map_text_batches(
            docs.select(document_key(), document_id(), valid_utf8_text()),
            winnow_batches,
            schema,
        )

    def _matches(self, winnowed: DataFrame) -> DataFrame:
        """Return the merged ``spans`` and the ``holders`` of the matching windows for each contaminated ``key``."""
        candidates = winnowed.select("key", F.inline("suspects"))
        hits = candidates.join(
            self.fingerprints, ["fingerprint", "length"], "left_semi"
        )
        matched = _explode_windows(hits, "key").join(self.windows, "window")
        holders = F.sort_array(F.collect_set("holders")).alias("holders")
        return materialize(
            matched.groupBy("key").agg(
                merge_spans(F.collect_set("span")).alias("spans"), holders
            ),
            "matches",
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words`` and overlap with the benchmark. The texts are read once.

        ``spans`` are the zero-based, end-exclusive word ranges covered by matching windows, and ``n_hit`` is the number
        of words in them. ``item_ids`` are the items containing those windows, sorted as strings. A null text has no
        words. Processing a text takes linear time and about twenty times its size in memory.
        """
        winnowed = materialize(self._winnowed(docs), "winnowed")
        matches = self._matches(winnowed).withColumn("mix", _sha256_digest("holders"))
        # Build the item list once for all documents that match the same items, such as duplicates.
        match_groups = (
            matches.select("mix", "holders")
            .distinct()
            .withColumn("holders", F.explode("holders"))
        )
        item_ids = F.sort_array(F.collect_set("id")).alias("item_ids")
        items = materialize(
            match_groups.join(self.holders, "holders").groupBy("mix").agg(item_ids),
            "quoted-items",
        )
        joined = winnowed.join(matches.join(items, "mix"), "key", "left")
        spans, item_ids = (
            F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
        )
        n_hit = F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )
        return joined.select("doc_id", "n_words", n_hit.alias("n_hit"), spans, item_ids)

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the rows that contain no benchmark window, unchanged."""
        candidates, unmatched = join_decisions(
            docs, self._matches(self._winnowed(docs)).select("key", "spans")
        )
        return unmatched.union(candidates.filter(F.isnull("spans")).select("row.*"))
