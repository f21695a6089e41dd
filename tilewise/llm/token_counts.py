"""Count SentencePiece BPE tokens without generating token ids, using a heap and a linked list for the merges."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor

from tilewise.llm.batches import TEXT_SQL, get_bytes_and_offsets, apply_sliced_udf
from tilewise.runtime import register_pickle_by_value, spread

# Maximum number of words in each task's LRU cache of token counts.
CACHED_WORDS = 500_000

# SentencePiece represents a space with this character.
_SPACE_MARK = "▁"

register_pickle_by_value(__name__)


def with_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_bytes``, the UTF-8 size of the text, and ``n_tokens``, its token count.

    No BOS or EOS tokens are added, and strings such as ``<s>`` are treated as plain text. Both counts are 0 for null
    and empty texts, and no text is truncated. All rows, including duplicates, and all other columns are preserved;
    existing columns with these two names are overwritten. Empty input gives empty output. The model file is only
    needed on the driver.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_piece_ranks(model_file))
    token_count = apply_sliced_udf(
        partial(_count_tokens, ranks=ranks, cached_words=CACHED_WORDS), "bigint"
    )
    return spread(docs).withColumns(
        {"n_bytes": expr(f"bigint(octet_length({TEXT_SQL}))"), "n_tokens": token_count}
    )


def read_piece_ranks(model_file: str) -> dict[str, int]:
    """Read each piece's merge rank from a BPE model with byte fallback and no normalisation except a prefix space."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    scores = {
        model.id_to_piece(id_): model.get_score(id_)
        for id_ in ids
        if not any(check(id_) for check in special_checks)
    }
    sample_text = " A  ﬁ\t"
    if (
        model.normalize(sample_text) != f" {sample_text}".replace(" ", _SPACE_MARK)
        or not any(map(model.is_byte, ids))
        or not all(score.is_integer() for score in scores.values())
        or sum(score == 0 for score in scores.values()) > 1
    ):
        raise ValueError(
            f"{model_file} is not a BPE model with byte fallback, no normalisation and no added symbols"
        )
    return {
        piece.replace(_SPACE_MARK, " "): int(-score) for piece, score in scores.items()
    }


def count_pieces(word: str, ranks: dict[str, int]) -> int:
    """Return the word's token count: the number of initial symbols minus the number of merges.

    Merges are applied lowest rank first, with ties broken from left to right. An out-of-vocabulary character is never
    merged and counts as one symbol per byte.
    """
    length = len(word)
    n_symbols = sum(
        [1 if character in ranks else len(character.encode()) for character in word]
    )
    # Doubly linked list of symbols, indexed by start offset. A next pointer of 0 marks a symbol removed by a merge.
    next_start = list(range(1, length + 2))
    prev_start = list(range(-1, length))
    heap = [
        (ranks[pair], start, start + 2)
        for start in range(length - 1)
        if (pair := word[start : start + 2]) in ranks
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if not middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        n_merges += 1
        if start and (rank := ranks.get(word[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < length
            and (rank := ranks.get(word[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    return n_symbols - n_merges


def _count_tokens(
    slices: Iterator[pa.Array], ranks: Broadcast, cached_words: int
) -> Iterator[pa.Array]:
    """Count tokens per text by splitting at boundaries no piece can span and running BPE once per distinct word."""
    cached_count = lru_cache(cached_words)(partial(count_pieces, ranks=ranks.value))
    can_split = _build_safe_split_table(ranks.value)
    for texts in slices:
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        data, offsets = get_bytes_and_offsets(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = can_split[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        counts = np.fromiter(
            map(cached_count, words.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(counts[words.indices.to_numpy()])]
        )
        yield pa.array(np.diff(cumulative_counts[np.searchsorted(boundaries, offsets)]))


def _build_safe_split_table(ranks: dict[str, int]) -> np.ndarray:
    """Build a byte-pair lookup table that is true where the second byte starts a character and no piece has the pair."""
    data, offsets = get_bytes_and_offsets(pa.array(list(ranks)))
    inner_positions = np.delete(np.arange(len(data)), offsets[:-1])
    can_split = np.ones((256, 256), bool)
    can_split[data[inner_positions - 1], data[inner_positions]] = False
    can_split[:, 0x80:0xC0] = False
    return can_split
