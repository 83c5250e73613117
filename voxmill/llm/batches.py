"""Helpers for processing text inside Spark tasks in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxmill.llm.documents import document_text
from voxmill.tasks import Batches, map_batches, ship_package

SLICE_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000
_MAX_CACHE_CHUNKS = 1000


def valid_utf8_text() -> Column:
    """Return the text column with invalid UTF-8 converted to replacement characters, so Python can decode it."""
    return F.make_valid_utf8(document_text()).alias("text")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by ``offsets``. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total cost is at most ``budget``. An oversized item gets its own slice."""
    cumulative_costs = sizes_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    return slice_by_budget(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless the user set a size, since each is buffered several times en route to Python."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_text_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size suited to text data."""
    _configure_arrow_batch_size(df.sparkSession)
    return map_batches(df, transform, schema)


def apply_text_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute`` to slices of the text column as an Arrow UDF. Only the text is sent to Python."""
    _configure_arrow_batch_size(spark)

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[span]) for span in slice_texts_by_bytes(texts, max_bytes)]
        )

    return F.arrow_udf(compute_in_slices, result_type)(valid_utf8_text())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. ``distinct`` may contain an empty string that no code refers to."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


class WordCache:
    """Memoizes an expensive per-word function in Arrow arrays, which use far less memory than a dict."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: pa.Table | None = None

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        cache = self._known
        hit_indices = np.zeros(0, np.int64)
        hit_values = []
        if cache is not None:
            matches = pc.index_in(cache["word"], value_set=distinct_words)
            hit_indices = matches.drop_null().to_numpy()
            hit_values = cache["value"].filter(matches.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        computed = self._compute(new_words)

        new_entries = pa.table({"word": new_words, "value": computed})
        cache = new_entries if cache is None else pa.concat_tables([cache, new_entries])
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        is_full = (
            cache.nbytes > self._max_bytes
            or cache["word"].num_chunks > _MAX_CACHE_CHUNKS
        )
        self._known = cache[: len(cache) // 2] if is_full else cache
        return pa.concat_arrays([*hit_values, computed]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
