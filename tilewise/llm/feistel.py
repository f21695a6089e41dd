"""A keyed permutation of short symbol sequences, implemented as a Spark SQL expression.

Uses an alternating Feistel network with symbol-wise addition, as in FFX (Bellare, Rogaway and Spies, 2010). The two
halves are the even and odd positions. Each round adds values derived from the HMAC-SHA-256 of one half to the other,
modulo each position's radix, so the mapping is format-preserving and bijective.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from tilewise.runtime import create_small_dataframe

ROUNDS = 10

_SHA256_BLOCK_BYTES = 64


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_key(df: DataFrame, key: bytes) -> DataFrame:
    """Add the ``key_pads`` column for :func:`permute`. Passing the key as data keeps it out of plans and event logs."""
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    pads = [bytes(byte ^ pad for byte in padded_key) for pad in (0x36, 0x5C)]
    return df.withColumn(
        "key_pads",
        create_small_dataframe(
            df.sparkSession, [(pads,)], "pads array<binary>"
        ).scalar(),
    )


def permute(tweak: str, symbols: str, radices: str) -> str:
    """Return SQL that encrypts the integer array ``symbols``. Each symbol must be less than its entry in ``radices``.

    Each combination of the ``tweak`` string and the radices selects an independent permutation.
    """
    other_half_sql = (
        "array_join(filter(state, (symbol, place) -> place % 2 != step % 2), ',')"
    )
    seed_sql = _hmac(
        f"concat_ws(';', {tweak}, array_join(bases, ','), step, {other_half_sql})"
    )
    offset_sql = "bigint(conv(left(sha2(concat(seed, place), 256), 15), 16, 10))"
    new_symbol_sql = (
        f"IF(place % 2 = step % 2, int((symbol + {offset_sql}) % bases[place]), symbol)"
    )
    round_sql = let(
        "seed", seed_sql, f"transform(state, (symbol, place) -> {new_symbol_sql})"
    )
    all_rounds_sql = f"aggregate(sequence(0, {ROUNDS - 1}), CAST({symbols} AS array<int>), (state, step) -> {round_sql})"
    return let("bases", radices, all_rounds_sql)


def _hmac(message: str) -> str:
    """Return SQL for the hex-encoded HMAC-SHA-256 of a string (RFC 2104)."""
    return f"sha2(concat(key_pads[1], unhex(sha2(concat(key_pads[0], binary({message})), 256))), 256)"
