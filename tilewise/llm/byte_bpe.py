"""Vectorized byte-level BPE encoding and decoding over batches of documents.

Each task pre-tokenizes its partition into words and deduplicates them. An inverted index maps each merge rank to
the positions of its token pairs. Merges run in rank order: each is applied at all of its positions at once, and
only the adjacent pairs are re-indexed. The algorithm does not shuffle text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tilewise.llm.batches import (
    get_bytes_and_offsets,
    release_memory,
    apply_sliced_udf,
    iter_slices,
)
from tilewise.llm.rows import DOCUMENT_STRUCT, unpack_document
from tilewise.runtime import register_pickle_by_value, spread

# Pre-tokenization pattern used by GPT-2 and related tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of the letters, then the numbers, added after Unicode 16. The regex package recognizes them, but
# tiktoken treats them as unassigned, so this encoder must do the same to produce matching token ids.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
_TOO_NEW = (
    "["
    + regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16)
    + "]"
)
_NEVER_ASSIGNED = "\uffff"

# Bytes of text per merge pass. Larger blocks deduplicate more words but need more memory per task.
REPLAY_BYTES = 16 << 20

# Slice sizes: bytes of text materialized as Python strings at a time, and token ids decoded at a time.
_SPLIT_BYTES = 256 << 10
_DECODED_IDS = 500_000

# Sentinel for an empty token slot, and for the rank of an unmergeable pair.
_NONE = np.iinfo(np.int32).max

register_pickle_by_value(__name__)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line holds a Base64 token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids``, the encoding of the full text without special tokens. Null or empty text has no tokens.

    Each match of ``pattern`` is encoded independently, using Unicode 16 letter and number classes. Pairs of equal
    rank merge left to right. All rows, including duplicates, and all other columns are preserved; an existing
    ``token_ids`` column is overwritten. Empty input returns an empty DataFrame.
    """
    encode_fn = partial(
        _encode, tables=_broadcast_merge_tables(docs, ranks), pattern=pattern
    )
    return spread(docs).withColumn(
        "token_ids", apply_sliced_udf(encode_fn, "array<int>", slice_size=REPLAY_BYTES)
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null if the list is null or has an unknown or null id.

    All rows are preserved, including duplicates, and an existing ``decoded`` column is overwritten. Empty input
    returns an empty DataFrame.
    """
    vocab_broadcast = encoded.sparkSession.sparkContext.broadcast(_tokens_by_id(ranks))

    def decode_batches(batches: Iterator[pa.ListArray]) -> Iterator[pa.Array]:
        return (
            _decode_token_ids(id_lists, vocab_broadcast.value) for id_lists in batches
        )

    return encoded.withColumn(
        "decoded", apply_sliced_udf(decode_batches, "binary", "token_ids", _DECODED_IDS)
    )


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in a single UDF, using one Python worker per task instead of two."""
    tables = _broadcast_merge_tables(docs, ranks)

    def encode_and_decode(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode(blocks, tables, pattern):
            yield pa.StructArray.from_arrays(
                [id_lists, _decode_token_ids(id_lists, tables.value[0])],
                ["token_ids", "decoded"],
            )

    result_col = apply_sliced_udf(
        encode_and_decode,
        "struct<token_ids: array<int>, decoded: binary>",
        slice_size=REPLAY_BYTES,
    )
    packed = spread(docs).select(expr(DOCUMENT_STRUCT), result_col.alias("result"))
    return unpack_document(
        packed, token_ids="result.token_ids", decoded="result.decoded"
    )


class _MergeState:
    """A doubly linked list of the tokens in all distinct words, with an index from merge rank to positions.

    Sentinel slots delimit each word, so no pair crosses a word boundary. Pairs that merge into the same token
    share its rank and therefore its index entry. Stale entries are not removed: ``pending`` holds the current
    merge rank at each position and is used to filter them out.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        pairs: np.ndarray,
        pair_ranks: np.ndarray,
    ):
        self.pairs, self.pair_ranks = pairs, pair_ranks
        self.tokens = np.insert(tokens, offsets, _NONE)
        self.gaps = offsets + np.arange(len(offsets))
        slots = np.arange(len(self.tokens), dtype=np.int32)
        self.following = slots + 1
        self.preceding = slots - 1
        self.pending = np.full_like(slots, _NONE)
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        for positions in np.array_split(slots[:-1], len(slots) // 500_000 + 1):
            self._look_up(positions)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the resulting token ids for each word."""
        while self.queue:
            rank = heappop(self.queue)
            positions = np.concatenate(self.index.pop(rank))
            positions = np.sort(positions[self.pending[positions] == rank])
            if len(positions):
                self._merge(self._due_now(positions, rank), rank)
        occupied_slots = np.flatnonzero(self.tokens != _NONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(occupied_slots, self.gaps), self.tokens[occupied_slots]
        )

    def _due_now(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions where a batched merge is equivalent to merging sequentially from left to right."""
        indices = np.arange(len(positions))
        overlaps = np.concatenate(
            [[False], self.following[positions[:-1]] == positions[1:]]
        )
        candidates = positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]
        word_indices = np.searchsorted(self.gaps, candidates)
        if not (word_indices[1:] == word_indices[:-1]).any():
            return candidates
        # In some vocabularies a merge can create a lower-rank pair, so later merges in that word must be deferred.
        next_positions = self.following[self.following[candidates]]
        prev_tokens = np.where(
            np.concatenate([[False], next_positions[:-1] == candidates[1:]]),
            rank,
            self.tokens[self.preceding[candidates]],
        )
        preempting = candidates[
            np.minimum(
                self._rank(prev_tokens, rank),
                self._rank(rank, self.tokens[next_positions]),
            )
            < rank
        ]
        if not len(preempting):
            return candidates
        word_starts = self.gaps[np.searchsorted(self.gaps, positions) - 1]
        deferred = positions[
            np.searchsorted(preempting, positions)
            > np.searchsorted(preempting, word_starts)
        ]
        self._post(rank, deferred)
        return np.setdiff1d(candidates, deferred)

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.following[positions]
        next_positions = self.following[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.pending[right_positions] = _NONE
        self.following[positions], self.preceding[next_positions] = (
            next_positions,
            positions,
        )
        is_nonadjacent = np.concatenate([[True], next_positions[:-1] != positions[1:]])
        self._look_up(
            np.concatenate([self.preceding[positions[is_nonadjacent]], positions])
        )

    def _look_up(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions``."""
        ranks = self.pending[positions] = self._rank(
            self.tokens[positions], self.tokens[self.following[positions]]
        )
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NONE)]
        if len(order):
            ranks, positions = ranks[order], positions[order]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            for rank, start, stop in zip(
                ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
            ):
                self._post(rank, positions[start:stop])

    def _post(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self.index:
            heappush(self.queue, rank)
        self.index.setdefault(rank, []).append(positions)

    def _rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], _NONE
        )


def _broadcast_merge_tables(docs: DataFrame, ranks: dict[bytes, int]) -> Broadcast:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return docs.sparkSession.sparkContext.broadcast(
        (_tokens_by_id(ranks), *_pair_ranks(ranks))
    )


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())


def _pair_ranks(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return all mergeable token pairs as sorted, packed int64 keys, along with the rank of each merged token."""
    merges = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    merges[_NONE << 32 | _NONE] = _NONE
    pairs = sorted(merges)
    return np.array(pairs, np.int64), np.array(
        [merges[pair] for pair in pairs], np.int32
    )


def _encode(
    blocks: Iterator[pa.Array], tables: Broadcast, pattern: str
) -> Iterator[pa.ListArray]:
    for block in blocks:
        yield from _encode_block(block, pattern, *tables.value)
        release_memory()


def _encode_block(
    block: pa.Array,
    pattern: str,
    vocab: pa.Array,
    pairs: np.ndarray,
    pair_ranks: np.ndarray,
) -> Iterator[pa.ListArray]:
    words, word_offsets = _pretokenize_block(block, pattern)
    release_memory()
    word_bytes, byte_offsets = get_bytes_and_offsets(words.dictionary)
    byte_ids = pc.index_in(
        pa.array([bytes([byte]) for byte in range(256)]), vocab
    ).to_numpy()
    word_token_ids = _apply_whole_word_tokens(
        _MergeState(byte_ids[word_bytes], byte_offsets, pairs, pair_ranks).run(),
        words.dictionary,
        vocab,
    )
    start = 0
    for slice_offsets in word_offsets:
        ids = word_token_ids.take(words.indices.slice(start, slice_offsets[-1].as_py()))
        start += len(ids)
        yield pa.ListArray.from_arrays(ids.offsets.take(slice_offsets), ids.values)


def _pretokenize_block(
    block: pa.Array, pattern: str
) -> tuple[pa.DictionaryArray, list[pa.Array]]:
    """Return the block's dictionary-encoded words and, for each slice, the word offsets of its texts."""
    splitter = regex.compile(pattern)
    chunks = [
        pa.array(list(_iter_words(texts, splitter)), pa.list_(pa.binary()))
        for texts in iter_slices(block, _SPLIT_BYTES)
    ]
    words = (
        pa.chunked_array([chunk.values for chunk in chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    return words, [chunk.offsets for chunk in chunks]


def _iter_words(texts: pa.Array, splitter: regex.Pattern) -> Iterator[list[str]]:
    """Yield the regex matches for each text, using Unicode 16 character classes."""
    for text, needs_masking in zip(
        texts.to_pylist(), pc.match_substring_regex(texts, _TOO_NEW).to_pylist()
    ):
        if needs_masking:
            masked = regex.sub(_TOO_NEW, _NEVER_ASSIGNED, text)
            yield [
                text[match.start() : match.end()] for match in splitter.finditer(masked)
            ]
        else:
            yield splitter.findall(text)


def _apply_whole_word_tokens(
    merged_ids: pa.ListArray, words: pa.Array, vocab: pa.Array
) -> pa.ListArray:
    """Encode in-vocabulary words as a single token, even if no sequence of merges produces it."""
    whole_word_ids = pc.index_in(words, vocab)
    return pc.if_else(
        whole_word_ids.is_valid(),
        pa.ListArray.from_arrays(np.arange(len(words) + 1), whole_word_ids),
        merged_ids,
    )


def _decode_token_ids(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    offsets = np.concatenate(
        [[0], np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())]
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )
