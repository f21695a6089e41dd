"""Statistical formulas."""

from __future__ import annotations

import math

from tilewise.functions.geometry import double

# The critical z-score for an upper-tail probability of 2.5%.
CRITICAL_SCORE = 1.96


def to_exact_decimal(count: str) -> str:
    """Cast an integer to a decimal so that its products neither overflow nor lose precision."""
    return f"CAST({count} AS DECIMAL(19, 0))"


def mean_and_stddev(count: str, size: str) -> list[str]:
    """Build the ``mean`` and population ``stddev`` aggregates of ``size`` counts, treating missing rows as 0.

    The variance uses exact integer arithmetic, so equal counts give exactly 0.
    """
    total = f"coalesce(sum({count}), 0)"
    sum_squares = f"coalesce(sum({to_exact_decimal(count)} * {count}), 0)"
    return [
        f"{total} / {size} AS mean",
        f"sqrt({sum_squares} * {size} - {to_exact_decimal(total)} * {total}) / {size} AS stddev",
    ]


def getis_ord(
    neighborhood_sum: str, neighborhood_size: str, size: str, mean: str, stddev: str
) -> str:
    """Compute Gi* with binary weights (Ord and Getis, 1995), or null where it is undefined.

    Gi* is the z-score of the sum over a neighborhood of ``neighborhood_size`` units, relative to the
    expected sum of that many units drawn at random from all ``size`` units.
    """
    n = f"CAST({size} AS DOUBLE)"
    w = f"CAST({neighborhood_size} AS DOUBLE)"
    std_error = f"{stddev} * sqrt(try_divide({n} * {w} - {w} * {w}, {n} - 1))"
    return f"try_divide({neighborhood_sum} - {mean} * {w}, {std_error})"


def normal_survival_function(z: str) -> str:
    """Compute the probability that a standard normal value exceeds ``z``, to about twelve digits.

    Spark has no error function, so this sums the Taylor series of the integral near zero and
    evaluates Laplace's continued fraction in the tails.
    """
    abs_z = f"abs({z})"
    density = f"(exp(-{abs_z} * {abs_z} / 2) / {double(math.sqrt(2 * math.pi))})"
    series = f"aggregate(sequence(81, 3, -2), 1D, (rest, odd) -> 1 + rest * {abs_z} * {abs_z} / odd)"
    fraction = f"aggregate(sequence(60, 1, -1), {abs_z}, (rest, term) -> {abs_z} + term / rest)"
    tail = f"IF({abs_z} < 3, 0.5D - {density} * {abs_z} * {series}, {density} / {fraction})"
    return f"abs(IF({z} < 0, 1, 0) - {tail})"


def uniform(*values: str) -> str:
    """Hash the values to a deterministic pseudorandom number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({', '.join(values)}), 11) / {double(2**53)})"
