"""Column expressions over whole texts, all evaluated by Spark itself.

Words are runs of characters other than ASCII white space. A null text has no
words, lines or symbols.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
# Low bits of a packed window hash that hold its position: texts of up to 268 million words.
POSITION_BITS = 28


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often the body uses it.

    Spark copies a column's expression to each place that uses it, which
    inside a lambda means once per array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(items: Column, size: int = 256) -> Column:
    """The array ``items`` cut into arrays of ``size``. Work on each block keeps that on long arrays from taking the square of their length."""
    cuts = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / F.lit(size)).cast("int"))
    return F.when(F.size(items) > 0, F.transform(cuts, lambda b: F.slice(items, b * size + 1, F.lit(size)))).otherwise(F.array())


def _running(items: Column, fold: Callable[[Column, Column], Column]) -> Column:
    return F.aggregate(items, F.array().cast("array<bigint>"), lambda done, x: F.concat(
        done, F.array(F.coalesce(fold(F.get(done, F.size(done) - 1), x), x))))


def running(items: Column, fold: Callable[[Column, Column], Column]) -> Column:
    """Running totals, or another ``fold``, over an array of longs."""
    def carried(blocks: Column) -> Column:
        ends = _running(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)), fold)
        return let(ends, lambda e: F.flatten(F.transform(blocks, lambda b, i: F.transform(
            b, lambda x: F.coalesce(fold(F.get(e, i - 1), x), x)))))

    return let(F.transform(in_blocks(items), lambda b: _running(b, fold)), carried)


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def _neighbours(items: Column, alike: Callable[[Column, Column], Column]) -> Column:
    """The elements of a sorted array that are like the one before or after."""
    return F.filter(items, lambda x, i: alike(x, F.get(items, i - 1)) | alike(x, F.get(items, i + 1)))


def words_in_repeated_windows(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    Windows are compared by 64-bit hashes. Sorting longs that pack the upper
    hash bits with the position finds the few candidates cheaply; only those
    are then compared by their full hash.
    """
    def window_hash(w: Column, i: Column) -> Column:
        return F.xxhash64(*[F.get(w, i + k) for k in range(width)])

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def count(w: Column) -> Column:
        packed = F.transform(F.slice(w, width, F.greatest(F.size(w) - (width - 1), F.lit(0))), lambda _, i: F.shiftleft(
            window_hash(w, i), POSITION_BITS).bitwiseOR(i.cast("long")))
        near = let(F.sort_array(packed), lambda s: _neighbours(s, lambda x, y: x.bitwiseXOR(y) < (1 << POSITION_BITS)))
        exact = F.transform(near, lambda x: let(x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int"), lambda i: F.struct(
            window_hash(w, i).alias("hash"), i.alias("at"))))
        same = let(F.sort_array(exact), lambda s: _neighbours(s, lambda x, y: x["hash"] == y["hash"]))
        return let(F.sort_array(F.transform(same, lambda x: x["at"])), covered)

    return let(tokens, count)


def statistics(text: Column) -> Column:
    """A struct of counts that describe a text's make-up.

    ``n_lines`` counts lines that hold a word and ``n_dup_lines`` those equal
    to an earlier line; ``n_repeat_words`` counts words in repeated windows.
    """
    text = F.coalesce(text, F.lit(""))
    return let(words(text), lambda w: let(lines_with_words(text), lambda lines: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        words_in_repeated_windows(w).alias("n_repeat_words"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.size(lines).cast("long").alias("n_lines"))))


def replace_spans(text: Column, spans: Column, put: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by ``put(span)``.

    ``spans`` are structs with ``start`` and ``end`` in characters, end
    exclusive, sorted and without overlap. The text is cut once per block of
    spans, and each block's part once per span.
    """
    def part(of: Column, start: Column, end: Column) -> Column:
        return F.substring(of, (start + 1).cast("int"), (end - start).cast("int"))

    def rewritten(blocks: Column) -> Column:
        def block(b: Column, k: Column) -> Column:
            start = F.coalesce(F.get(F.get(blocks, k - 1), F.size(F.get(blocks, k - 1)) - 1)["end"], F.lit(0).cast("long"))
            return let(F.struct(start.alias("start"), part(text, start, F.get(b, F.size(b) - 1)["end"]).alias("text")), lambda own: F.array_join(
                F.transform(b, lambda s, i: F.concat(part(
                    own["text"], F.coalesce(F.get(b, i - 1)["end"], own["start"]) - own["start"], s["start"] - own["start"]), put(s))), ""))

        return F.array_join(F.transform(blocks, block), "")

    rest = F.coalesce(F.get(spans, F.size(spans) - 1)["end"], F.lit(0).cast("long"))
    return F.concat(let(in_blocks(spans), rewritten), F.substring(text, (rest + 1).cast("int"), F.length(text)))
