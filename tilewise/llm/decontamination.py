"""Detect short benchmark items in long documents using MinHash containment search over size partitions.

Containment is the fraction of an item's shingles that appear in a document. Jaccard similarity, which fixed-length
MinHash signatures estimate, tends to zero as the document grows. Following LSH Ensemble (Zhu et al., 2016), items
are therefore partitioned by size, and each partition's bounds determine its parameters:

- A match is missing at most ``(1 - threshold) * upper size`` of an item's shingles. Signatures hold one more
  minimum hash than that, so every matching document contains at least one and there are no false negatives.
- A document's sketch holds all of its hashes up to the largest signature hash, so it grows with the document.
- A document with fewer than ``threshold * lower size`` shingles is not a candidate for that partition.
- Items shorter than a shingle get one partition per distinct length, and documents are also shingled at those lengths.

Candidates are then verified against the actual shingles. The whole search uses built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get

from tilewise.llm.batches import TEXT_SQL
from tilewise.llm.rows import ROW_KEY, drop_rows_by_key
from tilewise.operators.balanced_join import left_join_lookup, balanced_join
from tilewise.runtime import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    fits_broadcast,
    spread,
)

# Tokenize into lowercase runs of letters and digits, so matching ignores case, spacing and punctuation.
_WORDS_SQL = rf"regexp_extract_all(lower({TEXT_SQL}), r'[\p{{L}}\p{{M}}\p{{N}}]++', 0)"

# Size cap for the Bloom filter (32 bits per hash) used when the signatures are too large to broadcast.
_MAX_FILTER_BYTES = 16 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each pair of document and benchmark item ``(item_id, text)`` with containment of at least ``threshold``.

    Output columns are ``doc_id``, ``item_id``, ``item_copies``, ``item_shingles``, ``shared_shingles`` and
    ``containment``; other input columns are ignored. Items with the same words are deduplicated, keeping the smallest
    id. An item shorter than a shingle is treated as a single shingle and matches wherever its words are consecutive.
    Null text and text without words never match. Rows with the same id and text are reported once, and null ids are
    preserved. Text is searched in full regardless of length. If either input is empty, the result is empty.
    """
    return _find_matches(docs, benchmark, shingle_words, threshold).selectExpr(
        "row_key.doc_id",
        "item_id",
        "item_copies",
        "item_shingles",
        "shared_shingles",
        "shared_shingles / item_shingles AS containment",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return drop_rows_by_key(
        docs, _find_matches(docs, benchmark, shingle_words, threshold)
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    # Use a decimal literal so that 4 of 5 shingles meets a threshold of 0.8 exactly.
    threshold_sql = f"{threshold:.12f}BD"

    items = aggregate(
        benchmark.selectExpr("item_id", f"{_WORDS_SQL} AS words").groupBy("words"),
        "sha2(array_join(words, ' '), 256) AS item",
        "min(item_id) AS item_id",
        "count(*) AS item_copies",
    )
    items_with_width = items.filter("size(words) > 0").selectExpr(
        "*", f"least(size(words), {shingle_words}) AS width"
    )
    item_shingles, shingle_metrics = checkpoint_with_metrics(
        _explode_shingles(items_with_width, range(1, shingle_words + 1))
        .select("item", "item_id", "item_copies", "width", "shingle", "hash")
        .distinct()
        .selectExpr("*", "count(*) OVER (PARTITION BY item) AS item_shingles"),
        text_bytes="coalesce(sum(24 + octet_length(shingle)), 0)",
        widths="collect_set(width)",
    )
    signatures, signature_metrics = checkpoint_with_metrics(
        _build_minhash_signatures(item_shingles, threshold_sql),
        ceiling="coalesce(max(hash), 0)",
    )
    widths = shingle_metrics.widths or [shingle_words]

    def shingle_documents(df: DataFrame) -> DataFrame:
        tokenized = df.selectExpr("row_key", f"{_WORDS_SQL} AS words")
        return _explode_shingles(
            tokenized.selectExpr(
                "*", f"explode(array({', '.join(map(str, widths))})) AS width"
            ),
            widths,
        )

    keyed_docs = spread(docs.select("doc_id", "text")).selectExpr(
        f"{ROW_KEY} AS row_key", "text"
    )
    sketches = (
        shingle_documents(keyed_docs)
        .selectExpr("row_key", "size(words) - width + 1 AS doc_shingles", "hash")
        .filter(f"hash <= {signature_metrics.ceiling}L")
    )
    if not fits_broadcast(docs.sparkSession, signature_metrics.bytes):
        sketches = _apply_bloom_filter(sketches, signatures, signature_metrics.rows)
    collisions = balanced_join(
        sketches,
        signatures,
        ["hash"],
        signature_metrics.bytes,
        "doc_shingles >= fewest_shingles",
    )
    candidates, _ = checkpoint_with_metrics(
        collisions.select("row_key", "item").distinct()
    )

    # Re-shingle only the candidate documents, and shuffle only shingles that appear in a benchmark item.
    candidate_keys, candidate_metrics = checkpoint_with_metrics(
        candidates.select("row_key").distinct()
    )
    doc_shingles = balanced_join(
        shingle_documents(
            balanced_join(
                keyed_docs, candidate_keys, ["row_key"], candidate_metrics.bytes
            )
        ).select("row_key", "shingle"),
        item_shingles.select("shingle").distinct(),
        ["shingle"],
        shingle_metrics.text_bytes,
    ).distinct()
    expected_shingles = balanced_join(
        candidates, item_shingles, ["item"], shingle_metrics.bytes
    )
    shared_shingles = expected_shingles.join(
        doc_shingles.hint("merge"), ["row_key", "shingle"], "left_semi"
    )
    overlap_counts = aggregate(
        shared_shingles.groupBy(
            "row_key", "item", "item_id", "item_copies", "item_shingles"
        ),
        "count(*) AS shared_shingles",
    )
    return overlap_counts.filter(f"shared_shingles >= {threshold_sql} * item_shingles")


def _build_minhash_signatures(item_shingles: DataFrame, share: str) -> DataFrame:
    """Return each item's bottom-k MinHash as ``(item, hash, fewest_shingles)``, with k set by its size partition.

    Each power-of-two size range is split into four partitions. Shingles shared by several items, such as question
    template text, rank last so that a common phrase does not fan out into candidate pairs with all of those items.
    """
    shared_hashes = aggregate(
        item_shingles.groupBy("hash"), "count(*) AS sharers"
    ).filter("sharers > 1")
    ranked = left_join_lookup(
        item_shingles.select("item", "hash", "item_shingles"), shared_hashes, ["hash"]
    ).selectExpr(
        "item",
        "hash",
        "row_number() OVER (PARTITION BY item ORDER BY sharers NULLS FIRST, hash) AS place",
        "shiftleft(1L, greatest(length(bin(item_shingles)) - 3, 0)) AS width",
        "item_shingles",
    )
    with_bounds = ranked.selectExpr(
        "*", "item_shingles DIV width * width AS lower_size"
    )
    return with_bounds.filter(
        f"place <= (1 - {share}) * (lower_size + width - 1) + 1"
    ).selectExpr(
        "item", "hash", f"bigint(ceil({share} * lower_size)) AS fewest_shingles"
    )


def _apply_bloom_filter(
    sketches: DataFrame, signatures: DataFrame, num_entries: int
) -> DataFrame:
    """Filter out most hashes that match no signature before the sketches are shuffled, with no false negatives."""
    num_slots = min(num_entries // 2 + 1, _MAX_FILTER_BYTES // 8)
    slot_sql = f"int(pmod(shiftright(hash, 6), {num_slots}))"
    mask_sql = "shiftleft(1L, int(hash & 63))"
    empty_slots = signatures.sparkSession.range(num_slots).selectExpr(
        "int(id) AS slot", "0L AS bits"
    )
    slots = aggregate(
        empty_slots.union(signatures.selectExpr(slot_sql, mask_sql)).groupBy("slot"),
        "bit_or(bits) AS bits",
    )
    bitmap = checkpoint(
        slots.selectExpr("sort_array(collect_list(struct(slot, bits))).bits")
    ).scalar()
    return sketches.filter(get(bitmap, expr(slot_sql)).bitwiseAND(expr(mask_sql)) != 0)


def _explode_shingles(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per ``shingle`` of ``width`` words, with its ``hash``. The codegen loop copies no arrays."""
    window_sql = ", ".join(
        (
            f"words[start + {offset}]"
            if offset < min(widths)
            else f"IF(width > {offset}, words[start + {offset}], NULL)"
        )
        for offset in range(max(widths))
    )
    exploded = df.selectExpr(
        "*",
        "explode(IF(size(words) < width, array(), sequence(0, size(words) - width))) start",
    )
    return exploded.selectExpr(
        "*",
        f"concat_ws(' ', {window_sql}) AS shingle",
        f"xxhash64({window_sql}) AS hash",
    )
