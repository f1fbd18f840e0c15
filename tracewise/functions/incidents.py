"""Column helpers for traffic-incident records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class-list words that mark an incident as a priority kind.
PRIORITY_KINDS = ("accident", "road-closed", "hazard")

# Pixel arguments of translate3d: x and y as optionally signed integers.
_TRANSLATE_INT = r"translate3d\((-?\d+)px,\s*(-?\d+)px"
_TRANSFORM_PREFIX = "transform: translate3d("


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinates_regex(position) -> tuple[Column, Column]:
    """(x, y) pixel integers of translate3d as doubles; both NULL without a
    match (fractional pixels, malformed numbers, no transform, NULL)."""
    p = _col(position)
    x = F.regexp_extract(p, _TRANSLATE_INT, 1)
    y = F.regexp_extract(p, _TRANSLATE_INT, 2)
    matched = p.rlike(_TRANSLATE_INT)
    return (F.when(matched, x.try_cast("double")), F.when(matched, y.try_cast("double")))


def coordinates_split(position) -> tuple[Column, Column]:
    """(x, y) as text cut from the translate3d arguments, fractions kept.

    Takes the text after the first ``transform: translate3d(`` up to the
    next ``)``, splits it on commas and strips outer spaces and a trailing
    ``px`` from the first two pieces. NULL without the prefix or a piece.
    """
    p = _col(position)
    has = F.instr(p, _TRANSFORM_PREFIX) > 0
    after = F.substring(p, F.instr(p, _TRANSFORM_PREFIX) + len(_TRANSFORM_PREFIX), 1 << 30)
    inner = F.substring_index(after, ")", 1)
    pieces = F.split(inner, ",")

    def piece(i):
        return F.when(has, F.regexp_replace(F.trim(F.get(pieces, i)), r"px\z", ""))

    return piece(0), piece(1)


def type_keywords(type_) -> Column:
    """Class list split on each single space, empty pieces kept."""
    return F.split(_col(type_), " ")


def alert_kind(type_) -> Column:
    """Text after the first class token starting with ``alert-``; NULL if none."""
    t = _col(type_)
    pattern = r"(?:^| )alert-([^ ]*)"
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1))


def is_priority(type_, kinds=PRIORITY_KINDS) -> Column:
    """True when the class list contains a priority kind as a literal,
    case-sensitive substring; false for other text and for NULL."""
    t = _col(type_)
    cond = F.lit(False)
    for k in kinds:
        cond = cond | F.coalesce(F.contains(t, F.lit(k)), F.lit(False))
    return cond


def record_id(topic, partition, offset) -> Column:
    """UUID-form id that is a fixed function of the envelope identity.

    The MD5 of the length-prefixed topic, the partition and the offset,
    laid out as 8-4-4-4-12 lower-case hex groups. Replays of an envelope get
    the same id; distinct envelopes get distinct ids.
    """
    t = _col(topic)
    h = F.md5(F.concat_ws(":", F.length(t).cast("string"), t,
                          _col(partition).cast("string"), _col(offset).cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
