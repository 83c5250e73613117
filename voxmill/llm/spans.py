"""Column expressions for span arrays. A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated only once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Each step doubles the range that an element covers (Hillis-Steele scan). This takes O(n log n) work, whereas
    a fold that appends to an array takes O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - offset)))
        )

    def step_indices(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(
        values.cast("array<int>"),
        lambda array: F.aggregate(step_indices(array), array, scan_step),
    )


def count_spans_of_kind(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def format_spans(spans: Column | str, kinds: list[str]) -> Column:
    """Format distinct spans as comma-separated ``kind:start:end``, sorted by start and then by order in ``kinds``."""

    def to_sort_key(span: Column) -> Column:
        label = F.concat_ws(":", span.kind, span.start, span.end).alias("label")
        return F.struct(
            span.start, F.array_position(F.lit(kinds), span.kind), span.end, label
        )

    return F.array_join(
        F.array_distinct(F.sort_array(F.transform(spans, to_sort_key))["label"]), ","
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted intervals with a ``start`` and ``end``."""

    def build_intervals(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(max_ends, i - 1))
        )
        merged_ends = F.filter(
            max_ends,
            lambda end, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) > end),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            sorted_spans["start"].cast("array<int>"),
            lambda starts: let(max_ends, lambda ends: build_intervals(starts, ends)),
        )

    intervals = F.transform(
        spans, lambda span: F.struct(span.start.alias("start"), span.end.alias("end"))
    )
    return let(F.sort_array(intervals), merge_sorted)


def redact(text: Column, spans: Column, marker: str) -> Column:
    """Replace each merged span in the text with one ``marker``. Text without spans is returned unchanged.

    ``substring`` scans from the start of the string, so the text is first split into short blocks. This keeps the
    work linear in the text length, regardless of the number of spans.
    """

    def slice_text(blocks: Column, start: Column, end: Column) -> Column:
        block_indices = F.sequence(
            *((offset / _BLOCK_CHARS).cast("int") for offset in (start, end))
        )
        joined_blocks = F.array_join(
            F.transform(block_indices, lambda i: F.get(blocks, i)), ""
        )
        return F.substring(
            joined_blocks, start % _BLOCK_CHARS + 1, F.greatest(end - start, F.lit(0))
        )

    def replace_spans(blocks: Column, merged_spans: Column) -> Column:
        starts = F.array_prepend(merged_spans["end"], 0)
        ends = F.array_append(merged_spans["start"], F.length(text))
        return F.array_join(
            F.zip_with(starts, ends, lambda start, end: slice_text(blocks, start, end)),
            marker,
        )

    def split_and_redact(merged_spans: Column) -> Column:
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
        return let(blocks, lambda bound: replace_spans(bound, merged_spans))

    return F.when(
        F.size(spans) > 0, let(merge_spans(spans), split_and_redact)
    ).otherwise(text)
