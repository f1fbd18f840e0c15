"""Traffic markers extracted from stored, rendered map pages.

A page is text; the extraction is a chain of regular-expression column
functions evaluated per page inside the JVM: drop comments, scripts and
styles, list the start tags in document order, keep those whose class
attribute has the wanted token, and read their class and style values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.functions.times import ISO_MICROS, utc_wall_clock

# Regions whose content is not part of the document tree.
_HIDDEN = (r"(?s)<!--.*?-->"
           r"|(?is)<script\b[^>]*>.*?</script\s*>"
           r"|(?is)<style\b[^>]*>.*?</style\s*>")
# An attribute with its value, if any. After a quoted value the next one may follow without a space.
_ATTRIBUTE = r"[^\s\"'>/=]+(?:\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?"
# Attributes once read are not given back, so a tag that never ends costs no more than one that does.
_START_TAG = r"<[A-Za-z][A-Za-z0-9-]*(?:(?:\s+|(?<=[\"']))" + _ATTRIBUTE + r")*+\s*/?>"


def attribute(tag: Column, name: str) -> Column:
    """Value of attribute ``name`` of a start tag, NULL when absent.

    The tag is first split into whole attributes, so text inside another
    attribute's value is never taken for one.
    """
    inner = F.regexp_replace(tag, r"^<[A-Za-z][A-Za-z0-9-]*", "")
    own = F.filter(F.regexp_extract_all(inner, F.lit(_ATTRIBUTE), 0), lambda a: a.rlike(rf"^(?i:{name})\s*="))
    return F.regexp_extract(F.get(own, F.lit(0)), r"(?s)^[^=]*=\s*([\"']?)(.*)\1\z", 2)


def extract_markers(pages: DataFrame, css_class: str = "leaflet-marker-icon") -> DataFrame:
    """One row per element whose class list has ``css_class`` as a whole,
    case-sensitive token, in document order (``seq`` from 0 per page):
    its class value as ``type``, its style value as ``position`` (NULL if
    absent) and the capture time as zone-less ISO text."""
    visible = F.regexp_replace(F.col("html"), _HIDDEN, "")
    tags = F.regexp_extract_all(visible, F.lit(_START_TAG), 0)

    def has_class(t: Column) -> Column:
        cls = attribute(t, "class")
        return F.contains(t, F.lit(css_class)) & F.coalesce(
            F.array_contains(F.split(cls, r"[ \t\n\r\f]+"), F.lit(css_class)), F.lit(False))

    markers = F.filter(tags, has_class)
    return (pages.select("snapshot_id", "captured_at", F.posexplode(markers).alias("seq", "tag"))
            .select("snapshot_id", F.col("seq").cast("int").alias("seq"),
                    attribute(F.col("tag"), "class").alias("type"),
                    attribute(F.col("tag"), "style").alias("position"),
                    F.date_format(utc_wall_clock("captured_at"), ISO_MICROS).alias("timestamp")))
