"""SimHash near-duplicate detection, using a range join on a grid of per-segment bit counts.

Each fingerprint is split into segments, whose popcounts form a grid point. Flipping a bit changes one count by one,
so the Manhattan distance between two points is a lower bound on the Hamming distance of their fingerprints. Only
points that are close on the grid are compared exactly, and there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tilewise.llm.batches import apply_sliced_udf
from tilewise.llm.rows import ROW_KEY, select_one_row_per_key, drop_rows_by_key
from tilewise.operators.balanced_join import left_join_lookup, balanced_join
from tilewise.operators.components import connected_components
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    register_pickle_by_value,
    spread,
)

HASH_SEED = 42

# With 32 segments of two bits, about one in 50 billion pairs of unrelated fingerprints is within distance 2.
SEGMENTS = 32

# Number of hashes unpacked into bits per batch, small enough for the per-bit counts to fit in uint16.
_HASH_BATCH_SIZE = 50_000

register_pickle_by_value(__name__)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint``: the bits that are set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words forms a single shingle, and null or blank text has fingerprint 0. All rows are
    kept, and an existing ``fingerprint`` column is overwritten.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return docs.withColumn(
        "fingerprint",
        apply_sliced_udf(
            partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
        ),
    )


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, num_segments: int = SEGMENTS
) -> DataFrame:
    """Return the distinct ``(a, b, distance)`` rows with ``a < b`` and Hamming distance at most ``max_distance``.

    Each side of the join is expanded by half the distance, so two points are in range exactly when they share a cell.
    At distance 2 this produces about 1.5 rows per fingerprint per segment. The row count multiplies with each further
    step, so lower ``num_segments`` for larger distances: it gives the same pairs but needs more exact comparisons.
    """
    return _find_close_pairs(fingerprints, max_distance, num_segments).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = SEGMENTS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for each row.

    Near-duplicates form connected components, each identified by its smallest id. Fingerprints are deduplicated
    before the search, so any number of exact duplicates costs the same as one document. Null and blank texts are
    duplicates of each other. Rows with a null id are matched normally, and ``component_id`` is null only if all ids
    in the component are. Duplicate rows are kept, texts are never truncated, other columns are ignored, and empty
    input gives empty output.
    """
    return _assign_components(
        docs, shingle_words, max_distance, num_segments
    ).selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = SEGMENTS,
) -> DataFrame:
    """Keep exactly one row per component of :func:`near_duplicates`, preserving the input columns.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same id and text.
    """
    duplicates = _assign_components(
        docs, shingle_words, max_distance, num_segments
    ).filter("component_size > 1")
    key_stats = aggregate(
        duplicates.groupBy("row_key"),
        "bool_or(row_key = keeper) AS stays",
        "count(*) AS repeats",
    )
    duplicate_keys, metrics = checkpoint_with_metrics(
        key_stats.filter("NOT stays OR repeats > 1"), repeated="count_if(stays)"
    )
    deduplicated = drop_rows_by_key(docs, duplicate_keys)
    return (
        deduplicated.union(select_one_row_per_key(docs, duplicate_keys.filter("stays")))
        if metrics.repeated
        else deduplicated
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's smallest key (``keeper``) and size."""
    fingerprinted = with_fingerprints(
        spread(docs.select("doc_id", "text")), shingle_words
    )
    keyed_rows = checkpoint(
        fingerprinted.selectExpr(f"{ROW_KEY} AS row_key", "fingerprint")
    )
    unique_fingerprints = checkpoint(
        aggregate(
            keyed_rows.groupBy("fingerprint"),
            "min(row_key) AS lowest",
            "count(*) AS copies",
        )
    )
    # Edges are contracted in the tasks that find them, so the edges of a dense component are never shuffled.
    components = connected_components(
        _find_close_pairs(unique_fingerprints, max_distance, num_segments)
    )
    # Most documents are singleton components and need no entry in the lookup table that is joined back.
    members = checkpoint(
        unique_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint",
            "coalesce(component, fingerprint) AS component",
            "lowest",
            "copies",
        )
    )
    component_stats = aggregate(
        members.groupBy("component"),
        "min(lowest) AS keeper",
        "sum(copies) AS component_size",
    )
    component_lookup = left_join_lookup(
        members.select("fingerprint", "component"), component_stats, ["component"]
    ).drop("component")
    return left_join_lookup(keyed_rows, component_lookup, ["fingerprint"]).selectExpr(
        "row_key",
        "fingerprint",
        "coalesce(keeper, row_key) AS keeper",
        "coalesce(component_size, 1) AS component_size",
    )


def _find_close_pairs(
    fingerprints: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Return the fingerprint pairs within ``max_distance``, repeated for each grid cell that they share."""
    if max_distance < 0 or num_segments not in (2, 4, 8, 16, 32):
        raise ValueError(
            "the distance must not be negative, and there must be 2, 4, 8, 16 or 32 segments"
        )
    left = _expand_to_neighbor_cells(
        fingerprints, (max_distance + 1) // 2, num_segments
    ).withColumnRenamed("fingerprint", "a")
    right = _expand_to_neighbor_cells(
        fingerprints, max_distance // 2, num_segments
    ).withColumnRenamed("fingerprint", "b")
    # Many near-duplicates of one text can make a cell a hot key, which the balanced join splits into blocks.
    verified = balanced_join(
        left, right, ["cell"], math.inf, f"a < b AND bit_count(a ^ b) <= {max_distance}"
    )
    return verified.selectExpr("a", "b", "bit_count(a ^ b) AS distance")


def _expand_to_neighbor_cells(
    fingerprints: DataFrame, radius: int, num_segments: int
) -> DataFrame:
    """Return ``(fingerprint, cell)`` for the grid cells within Manhattan distance ``radius`` of each fingerprint."""
    segment_bits = 64 // num_segments
    cells = fingerprints.selectExpr(
        "fingerprint", f"{_segment_counts(segment_bits)} AS cell", "-1 AS move"
    )
    # Move -1 is a no-op, 2s decrements the count of segment s, and 2s + 1 increments it. Moves apply in ascending order.
    shift = f"int(move DIV 2 * {segment_bits})"
    count = f"(shiftright(cell, {shift}) & {(1 << segment_bits) - 1}L)"
    new_count = f"({count} + IF(move < 0, 0, move % 2 * 2 - 1))"
    for _ in range(radius):
        cells = (
            cells.selectExpr(
                "fingerprint",
                "cell",
                f"explode(sequence(move, {2 * num_segments - 1})) AS move",
            )
            .filter(f"{new_count} >= 0 AND {new_count} <= {segment_bits}")
            .selectExpr(
                "fingerprint",
                f"cell ^ shiftleft({count} ^ {new_count}, {shift}) AS cell",
                "move",
            )
        )
    return cells.drop("move")


def _segment_counts(segment_bits: int) -> str:
    """Return SQL for a fingerprint's grid cell: a packed integer in which each segment holds its own popcount.

    All segments are counted in parallel by adding adjacent fields of doubling width. The first addition is written
    as a half adder, because its carry may overflow into the sign bit.
    """

    def split_fields(expr: str, width: int) -> tuple[str, str]:
        alternating_mask = (2**64 - 1) // (2**width + 1)
        return (
            f"({expr} & {alternating_mask}L)",
            f"(shiftright({expr}, {width}) & {alternating_mask}L)",
        )

    low, high = split_fields("fingerprint", 1)
    counts = f"(({low} ^ {high}) | shiftleft({low} & {high}, 1))"
    for width in (2, 4, 8, 16):
        if width < segment_bits:
            counts = f"({' + '.join(split_fields(counts, width))})"
    return counts


def _compute_fingerprints(
    slices: Iterator[pa.Array], shingle_words: int
) -> Iterator[pa.Array]:
    for texts in slices:
        yield pa.array(
            [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
