"""PII detection with a character-level BiLSTM-CRF.

Each text is split into overlapping windows. Each window is decoded and supplies the tags for its core, which has
context on both sides. Unless two adjacent windows both tag their shared boundary as background, they are decoded
again as one sequence from their cores' emission scores, so a span is never split or duplicated at a boundary.

Regex matches from ``pii_patterns`` are always kept. The network adds what they miss, such as phone numbers without
a country code, mistyped card numbers and obfuscated email addresses.
"""

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxmill.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    valid_utf8_text,
)
from voxmill.llm.documents import wrap_in_struct, document_id, is_sampled
from voxmill.llm.lstm_crf import Network
from voxmill.llm.pii_patterns import Span, find_pattern_spans, find_candidate_spans
from voxmill.llm.spans import redact
from voxmill.scratch import materialize
from voxmill.tasks import Record, flat_map_records

_CORE, _MARGIN = 192, 32
# Training and inference share a window size because the recurrent state can drift past the training length.
_WINDOW_SIZE = _CORE + 2 * _MARGIN
_WINDOWS_PER_BATCH = 512
# Number of windows per stratum in each training batch.
_BATCH_COMPOSITION = {"span": 18, "number": 5, "unusual": 5, "plain": 4}
# Log-odds penalty for starting a span, since spans are far rarer in a corpus than in the training batches.
_SPAN_START_PENALTY = 8.0
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
_SPAN_ARRAY_DDL = (
    "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)

# Network input is lowercased ASCII with all digits mapped to "0". All non-ASCII characters share one extra symbol.
_OUTSIDE, _N_SYMBOLS = 0, 129
_SYMBOL_TABLE = np.frombuffer(
    b" " + re.sub(rb"\d", b"0", bytes(range(1, _N_SYMBOLS)).lower()), np.uint8
)

# Data augmentation templates: common alternative PII formats and non-PII numbers. "0" stands for any digit.
_PII_FORMATS = {
    "card": ("0000 0000 0000 0000", "0000-0000-0000-0000", "0000 000000 00000"),
    "phone": (
        "(000) 000-0000",
        "000-000-0000",
        "000.000.0000",
        "+00 00 00000000",
        "+00000000000",
    ),
}
_OBFUSCATED_AT_SIGNS = (" [at] ", "[at]", "(at)", " (at) ")
_NON_PII_NUMBER_FORMATS = (
    "0",
    "00",
    "000",
    "0000",
    "000000",
    "00000000",
    "0.00",
    "0.00.0",
    "00%",
    "$000.00",
    "0,000,000",
    "0000-0000",
    "0000-00-00",
    "00.00.0000",
    "00/00/0000",
    "00:00:00",
    "(0000)",
    "[00]",
    "00 + 00",
)
_PII_HINT_PATTERN = re.compile(r"[0-9@+\[(]+")


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def label_by_patterns(docs_df: DataFrame, max_documents: int = 50_000) -> DataFrame:
    """Weakly label up to about ``max_documents`` unlabelled documents, returning ``text`` and ``spans`` for training.

    The network cannot compute a checksum, so card numbers are labelled even if they fail the Luhn check.
    """

    def label_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [(*span, True) for span in find_candidate_spans(text)]
                for text in texts.to_pylist()
            ],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    sample_df = docs_df.filter(is_sampled(max_documents / max(docs_df.count(), 1)))
    return sample_df.select(
        valid_utf8_text(),
        apply_text_udf(docs_df.sparkSession, label_texts, _SPAN_ARRAY_DDL).alias(
            "spans"
        ),
    )


def _reformat_value(kind: str, value: str, rng: random.Random) -> str:
    if kind in _PII_FORMATS:
        return rng.choice(_PII_FORMATS[kind])
    if kind != "email":
        return value
    local_part, _, domain = re.sub(r"\.?\d+", "", value).rpartition("@")
    return (
        local_part
        + rng.choice(_OBFUSCATED_AT_SIGNS)
        + ".".join(domain.split(".")[rng.choice((0, -2)) :])
    )


def _generate_training_windows(row: Record) -> Iterator[Record]:
    """Yield positive and negative training windows for one document.

    Each span yields three windows: the original, a reformatted variant, and one with a non-PII number substituted.
    Further negatives come from unlabelled digits or PII-like symbols, and from plain text. ``marks`` holds each
    character's 1-based index into ``kinds``, or 0 for background.
    """
    text = row["text"]
    rng = random.Random(row["seed"])
    spans = [
        Span(span["kind"], span["start"], span["end"])
        for span in row["spans"] or ()
        if span
    ]
    spans = [
        span
        for span in spans
        if None not in span and 0 <= span.start < span.end <= len(text)
    ]
    kinds = sorted({span.kind for span in spans})
    labelled_chars = np.stack([_encode_symbols(text), np.zeros(len(text), np.uint8)])
    for span in spans:
        labelled_chars[1, span.start : span.end] = kinds.index(span.kind) + 1
    padded = np.pad(labelled_chars, ((0, 0), (_WINDOW_SIZE, _WINDOW_SIZE)))

    def make_window(
        stratum: str,
        start: int,
        end: int,
        replacement: str | None = None,
        label: int = 0,
    ) -> Record:
        target = (
            labelled_chars[:, start:end]
            if replacement is None
            else [
                _encode_symbols(replacement),
                np.full(len(replacement), label, np.uint8),
            ]
        )
        left_context = padded[:, start:][:, :_WINDOW_SIZE]
        right_context = padded[:, end + _WINDOW_SIZE :][:, :_WINDOW_SIZE]
        segment = np.hstack([left_context, target, right_context])
        window_start = rng.randint(
            *sorted((_WINDOW_SIZE, segment.shape[1] - 2 * _WINDOW_SIZE))
        )
        symbols, labels = segment[:, window_start : window_start + _WINDOW_SIZE]
        return {
            "stratum": stratum,
            "symbols": symbols.tobytes(),
            "marks": labels.tobytes(),
            "kinds": kinds,
        }

    for kind, start, end in spans:
        yield make_window("span", start, end)
        yield make_window(
            "span",
            start,
            end,
            _reformat_value(kind, text[start:end], rng),
            kinds.index(kind) + 1,
        )
        yield make_window("number", start, end, rng.choice(_NON_PII_NUMBER_FORMATS))
    hard_negatives = [
        match.span()
        for match in _PII_HINT_PATTERN.finditer(text)
        if not labelled_chars[1, match.start()]
    ]
    yield from (
        make_window("unusual", *bounds)
        for bounds in rng.sample(hard_negatives, min(len(hard_negatives), 4))
    )
    yield make_window("plain", *[rng.randint(0, len(text))] * 2)


@dataclass(frozen=True)
class PiiTagger:
    """Detects PII. Network tag ``i + 1`` maps to ``kinds[i]``; ``network`` is None if training saw no spans."""

    kinds: list[str]
    network: Network | None

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        max_windows: int = 20_000,
        n_steps: int = 400,
        n_hidden: int = 12,
        seed: int = 0,
    ) -> "PiiTagger":
        """Train on ``text`` and ``spans`` (``kind, start, end``), ignoring null or out-of-range spans.

        Spark splits the texts into short windows, and the network is fitted on at most ``max_windows`` distinct ones.
        """
        texts_df = labelled_df.select(valid_utf8_text(), "spans").withColumn(
            "seed", F.xxhash64("text", F.lit(seed))
        )
        schema = "stratum string, symbols binary, marks binary, kinds array<string>"
        windows_df = materialize(
            flat_map_records(texts_df, _generate_training_windows, schema).distinct(),
            "training-windows",
        )
        shuffled_df = windows_df.orderBy(F.xxhash64("symbols", "marks", "kinds"))
        strata = {
            name: shuffled_df.filter(F.col("stratum") == name).take(
                max_windows // len(_BATCH_COMPOSITION)
            )
            for name in _BATCH_COMPOSITION
        }
        kinds = sorted(
            {kind for rows in strata.values() for row in rows for kind in row.kinds}
        )
        if not strata["span"]:
            return cls([], None)

        def to_example(row) -> np.ndarray:
            tags = np.array(
                [0, *(kinds.index(kind) + 1 for kind in row.kinds)], np.uint8
            )
            return np.stack(
                [
                    np.frombuffer(row.symbols, np.uint8),
                    tags[np.frombuffer(row.marks, np.uint8)],
                ]
            )

        examples = {
            name: np.stack(list(map(to_example, rows)), 2)
            for name, rows in strata.items()
            if rows
        }
        choice = np.random.default_rng(seed).choice
        batches = (
            np.dstack(
                [
                    choice(stratum_examples, _BATCH_COMPOSITION[name], axis=2)
                    for name, stratum_examples in examples.items()
                ]
            )
            for _ in count()
        )
        network = Network.random(_N_SYMBOLS, len(kinds) + 1, 7, n_hidden, seed)
        network = network.fitted(batches, np.linspace(0.03, 0.001, n_steps))
        network.transitions[0, 1:] -= _SPAN_START_PENALTY
        return cls(kinds, network)

    def _emissions(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            yield self.network.emissions(
                np.ascontiguousarray(
                    windows[start : start + _WINDOWS_PER_BATCH].T, np.intp
                )
            )

    def _tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tags of all texts, each padded to a multiple of ``_CORE``, and the text offsets."""
        n_windows = np.array([-(-len(text) // _CORE) for text in texts])
        first_windows = sizes_to_offsets(n_windows)
        text_starts = sizes_to_offsets(n_windows * _CORE + _MARGIN)
        symbols = np.full(text_starts[-1] + _WINDOW_SIZE, _OUTSIDE, np.uint8)
        for start, text in zip(text_starts + _MARGIN, texts):
            symbols[start : start + len(text)] = _encode_symbols(text)
        window_starts = (
            np.repeat(text_starts[:-1], n_windows) + concat_ranges(0, n_windows) * _CORE
        )
        windows = np.lib.stride_tricks.sliding_window_view(symbols, _WINDOW_SIZE)[
            window_starts
        ]

        tags = np.zeros(windows.shape, np.int8)
        core = slice(_MARGIN, _MARGIN + _CORE)
        for first_window, emissions in zip(
            count(0, _WINDOWS_PER_BATCH), self._emissions(windows)
        ):
            tags[first_window : first_window + _WINDOWS_PER_BATCH] = (
                self.network.decode(emissions).T
            )

        def has_span_at(boundary: int) -> np.ndarray:
            return tags[:, boundary - 1 : boundary + 1].any(1)

        needs_merge = np.append(False, has_span_at(core.stop)) | np.append(
            has_span_at(core.start), False
        )
        needs_merge[first_windows] = False
        # Few windows need merging, so recomputing their emissions is cheaper than caching those of every window.
        recomputed_emissions = self._emissions(
            windows[needs_merge[:-1] | needs_merge[1:]]
        )
        core_emissions = (
            scores
            for emissions in recomputed_emissions
            for scores in np.moveaxis(emissions[core], 2, 0)
        )
        for first_window, stop_window in pairwise(
            np.flatnonzero(~needs_merge).tolist()
        ):
            if stop_window - first_window > 1:
                merged_emissions = np.concatenate(
                    list(islice(core_emissions, stop_window - first_window))
                )
                # Add the transition scores from the background tag at the start and back to it at the end.
                merged_emissions[[0, -1]] += (
                    self.network.transitions[0],
                    self.network.transitions[:, 0],
                )
                tags[first_window:stop_window, core] = self.network.decode(
                    merged_emissions[:, :, None]
                ).reshape(-1, _CORE)
        return (
            tags[:, core] * (windows[:, core] != _OUTSIDE)
        ).ravel(), first_windows * _CORE

    def network_spans(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans predicted for each text by the network alone, without regex matches."""
        spans_by_text = [[] for _ in texts]
        if self.network is None:
            return spans_by_text
        tags, text_starts = self._tag(texts)
        for start, end in pairwise(
            np.union1d(np.flatnonzero(tags[1:] != tags[:-1]) + 1, text_starts).tolist()
        ):
            if tags[start]:
                text_index = np.searchsorted(text_starts, start, "right") - 1
                text_start = int(text_starts[text_index])
                spans_by_text[text_index].append(
                    Span(
                        self.kinds[tags[start] - 1],
                        start - text_start,
                        end - text_start,
                    )
                )
        return spans_by_text

    def _find(self, texts: pa.Array) -> pa.Array:
        def merge_spans(text: str, predicted_spans: list[Span]) -> list[tuple]:
            pattern_spans = find_pattern_spans(text)
            is_covered = np.zeros(len(text), bool)
            for span in pattern_spans:
                is_covered[span.start : span.end] = True
            added_spans = [
                (*span, False)
                for span in predicted_spans
                if not is_covered[span.start : span.end].any()
            ]
            return sorted(
                [(*span, True) for span in pattern_spans] + added_spans,
                key=lambda span: span[1],
            )

        texts = texts.to_pylist()
        return pa.array(
            map(merge_spans, texts, self.network_spans(texts)),
            pa.list_(_SPAN_ARROW_TYPE),
        )

    def _spans(self, spark: SparkSession) -> Column:
        return apply_text_udf(spark, self._find, _SPAN_ARRAY_DDL).alias("spans")

    def find(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and sorted ``spans`` (``kind, start, end, by_pattern``) per row. Requires no shuffle.

        Network predictions that overlap a regex match are dropped. A null or empty text has no spans.
        """
        return docs_df.select(document_id(), self._spans(docs_df.sparkSession))

    def redact(self, docs_df: DataFrame, marker: str = "[PERSONAL]") -> DataFrame:
        """Return all rows with the PII in ``text`` replaced by ``marker``. A null text stays null."""
        row = F.col("row").withField(
            "text", redact(F.col("row.text"), F.col("spans"), marker)
        )
        return (
            wrap_in_struct(docs_df, self._spans(docs_df.sparkSession))
            .select(row.alias("row"))
            .select("row.*")
        )
