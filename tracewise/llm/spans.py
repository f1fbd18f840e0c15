"""Pattern matches with their places in a text, found by Spark's own string functions.

A span is a struct of ``kind``, ``start`` and ``end`` (characters, end
exclusive), the matched ``value`` and the ``before``: up to 60 characters of
text that lead up to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracewise.llm.text import in_blocks, let, running

SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"


def matches(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, less those whose value fails ``keep``.

    ``split`` and ``regexp_extract_all`` go through the same matches, so the
    lengths of gaps and values add up to the places. Texts without a match, by
    far the most, are scanned only once.
    """
    def span(step: Column, end: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (end - F.length(step["value"])).alias("start"), end.alias("end"),
                        step["value"].alias("value"), F.right(step["gap"], F.lit(60)).alias("before"))

    def place(gaps: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        steps = F.zip_with(values, F.slice(gaps, 1, F.size(gaps) - 1), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        return let(steps, lambda s: F.zip_with(s, running(
            F.transform(s, lambda x: (F.length(x["gap"]) + F.length(x["value"])).cast("long")), lambda a, b: a + b), span)).cast(SPANS)

    found = F.when(text.rlike(pattern), let(F.split(text, pattern), place)).otherwise(F.array().cast(SPANS))
    return F.filter(found, lambda s: keep(s["value"])) if keep else found


def in_order(spans: Column, kinds: list[str]) -> Column:
    """``spans`` by start, then by the order of ``kinds``."""
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def clear_of(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``. Whole blocks of these are ruled out by their bounds."""
    places = F.array_sort(F.transform(others, lambda o: F.struct(o["start"].alias("start"), o["end"].alias("end"))))
    bounded = let(places, lambda p: F.transform(in_blocks(p), lambda b: F.struct(
        F.get(b, F.lit(0))["start"].alias("start"), F.array_max(F.transform(b, lambda o: o["end"])).alias("end"), b.alias("places"))))

    def overlaps(s: Column, o: Column) -> Column:
        return (o["start"] < s["end"]) & (s["start"] < o["end"])

    free = let(bounded, lambda blocks: F.filter(spans, lambda s: ~F.exists(
        blocks, lambda b: overlaps(s, b) & F.exists(b["places"], lambda o: overlaps(s, o)))))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(free)


def merged(spans: Column) -> Column:
    """Sorted spans with overlapping ones joined under the first one's kind."""
    def join(s: Column, reach: Column) -> Column:
        # A span that starts behind all earlier ones begins a joined one, which ends where the next begins.
        firsts = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: F.coalesce(F.get(s, i)["start"] >= F.get(reach, i - 1), F.lit(True)))
        return let(firsts, lambda f: F.transform(f, lambda i, k: F.get(s, i).withField(
            "end", F.get(reach, F.coalesce(F.get(f, k + 1), F.size(s)) - 1))))

    joined = let(spans, lambda s: let(running(F.transform(s, lambda x: x["end"]), F.greatest), lambda reach: join(s, reach)))
    return F.when(F.size(spans) > 1, joined).otherwise(spans).cast(SPANS)
