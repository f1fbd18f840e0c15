"""Column helpers for the domain-lookup workload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored in place of an address when a name does not resolve.
NO_ADDRESS = "No IP found"

# Characters removed from both ends of raw resolver output.
_OUTER_WS = r"^[ \t\n\r]+|[ \t\n\r]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def answer_normalize(answer) -> Column:
    """Raw resolver output -> stored answer.

    Leading and trailing spaces, tabs, newlines and carriage returns are
    removed; inner newlines stay. Empty or NULL output becomes ``No IP found``.
    """
    trimmed = F.regexp_replace(_col(answer), _OUTER_WS, "")
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(NO_ADDRESS))


def is_resolved(ip_address) -> Column:
    """True for a real answer, false for the sentinel, NULL for NULL."""
    return _col(ip_address) != F.lit(NO_ADDRESS)


def codepoint_sum(key) -> Column:
    """Sum of the Unicode code points of ``key`` (0 for the empty string)."""
    return F.aggregate(F.split(_col(key), ""), F.lit(0).cast("long"),
                       lambda acc, ch: acc + F.ascii(ch))


def shard_by_codepoint(key, n: int) -> Column:
    """Shard = code-point sum modulo ``n``; anagrams share a shard."""
    if not 1 <= int(n):
        raise ValueError(f"shard count must be positive, got {n}")
    return (codepoint_sum(key) % F.lit(int(n))).cast("int")


def stable_hash(key) -> Column:
    """A 32-bit hash of the UTF-8 bytes of ``key``: the first 8 hex digits of
    its MD5, so every engine and machine computes the same value."""
    return F.conv(F.substring(F.md5(F.encode(_col(key), "UTF-8")), 1, 8), 16, 10).cast("long")


def shard_by_hash(key, n: int) -> Column:
    """Shard = stable hash modulo ``n``."""
    if not 1 <= int(n):
        raise ValueError(f"shard count must be positive, got {n}")
    return (stable_hash(key) % F.lit(int(n))).cast("int")


def shard_by(key, n: int, mode: str) -> Column:
    """Shard a key by ``mode``: ``'range'`` (code-point sum) or ``'hash'``."""
    if mode == "range":
        return shard_by_codepoint(key, n)
    if mode == "hash":
        return shard_by_hash(key, n)
    raise ValueError(f"unknown sharding mode: {mode!r}")
