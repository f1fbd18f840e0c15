"""Repeatable random draws.

A draw is a hash of (seed, purpose, row identity), so the same seed and input
give the same values whatever the partitioning, executor count or retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform_index(seed: int, purpose: str, n, *identity) -> Column:
    """Uniform integer in 0..n-1 (``n`` an int or a column)."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_col(c) for c in identity]),
                  n_col.cast("long"))


def pick(values, seed: int, purpose: str, *identity) -> Column:
    """A uniform, independent pick from a fixed list of strings."""
    values = list(values)
    if not values:
        raise ValueError("cannot pick from an empty list")
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (uniform_index(seed, purpose, len(values), *identity) + 1).cast("int"))


def random_letters(seed: int, purpose: str, length: int, *identity) -> Column:
    """``length`` independent uniform letters a-z from one 64-bit draw.

    The draw is reduced modulo 26**length and read as base-26 digits; the
    bias is below 26**length / 2**63, negligible for up to 10 letters.
    """
    if not 1 <= length <= 10:
        raise ValueError("length must be in 1..10")
    v = uniform_index(seed, purpose, 26 ** length, *identity)
    letters = [F.char(F.lit(97) + F.floor(v / F.lit(26 ** i)) % 26) for i in range(length)]
    return F.concat(*letters)
