"""Helpers for Arrow UDFs that process their input in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from tilewise.runtime import register_pickle_by_value

# Sanitized document text for the operators: nulls become empty strings and invalid UTF-8 bytes become U+FFFD.
TEXT_SQL = "coalesce(make_valid_utf8(CAST(text AS STRING)), '')"

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20

register_pickle_by_value(__name__)


def apply_sliced_udf(
    function: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    result_type: str,
    input_expr: str = TEXT_SQL,
    slice_size: int = SLICE_BYTES,
) -> Column:
    """Return a UDF column in which ``function`` yields one result array per input slice (see :func:`iter_slices`).

    Only the value of the SQL expression ``input_expr`` is sent to Python, and only the result is returned. The UDF
    is marked nondeterministic solely to stop Spark from evaluating it twice, as it would when filtering on it.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from function(
            batch_slice
            for batch in batches
            for batch_slice in iter_slices(batch, slice_size)
        )
        release_memory()

    return arrow_udf(process_batches, result_type).asNondeterministic()(
        expr(input_expr)
    )


def iter_slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Yield slices of about ``slice_size`` text bytes or list elements. Individual values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(end_offsets // slice_size, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values[start:stop]


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, and each would retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize on whitespace and return each word's row index, its vocabulary index, and the vocabulary."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    encoded = words.filter(non_empty).dictionary_encode()
    return (
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def count_pairs(
    rows: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, ID) pairs in ascending order, with their counts."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
