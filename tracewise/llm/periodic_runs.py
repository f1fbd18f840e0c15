"""Periodic runs: stretches of a text in which the same few words come again and again.

A run is a stretch of at least ``SHORTEST`` words and ``TIMES`` of its smallest
periods that no neighbouring word extends. Its first word and the one a period
later start equal sequences, which reach to the run's end and can't be extended
to either side: a maximal pair. The pairs come from the tree of LCP intervals
over a suffix array, whose nodes are the sequences that occur more than once.
Going up, each node joins its children's occurrences, and neighbours from two
children with different words to their left are a maximal pair. If its distance
is at most a ``TIMES - 1``-th of its length it is a run as it stands.

A node keeps its occurrences in one list by place and looks the left words up,
instead of one list for each left word: no occurrence lies between the two of a
run, so only neighbours matter, and a node's left words can be many.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.llm.fm_index import suffix_order

SHORTEST = 6
TIMES = 4
# The two sequences of a run share at least this many words, whatever its period.
LEAST = min(max(SHORTEST, TIMES * q) - q for q in range(1, SHORTEST + 1))
# Texts are searched together up to this size, longer ones alone.
BLOCK_BYTES = 4 << 20

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
RUNS_ARROW = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


def next_occurrences(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How far on the ``LEAST`` words from each place occur next in the same text; 0 if they don't.

    Hashes decide, so a few distances can be too small, never too large.
    """
    n = len(codes) - LEAST + 1
    distance = np.zeros(len(codes), np.int64)
    if n < 2:
        return distance
    h = text[:n].astype(np.uint64)
    for k in range(LEAST):
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[k:k + n].astype(np.uint64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    low = np.uint64((1 << n.bit_length()) - 1)
    # Upper bits of the hash, then the place: equal sequences sort next to each other, in order.
    packed = np.sort((h & ~low) | np.arange(n, dtype=np.uint64))
    same = np.flatnonzero((packed[1:] ^ packed[:-1]) <= low)
    at = (packed & low).astype(np.int64)
    distance[at[same]] = at[same + 1] - at[same]
    distance[:n][text[:n] != text[LEAST - 1:]] = 0
    return distance


def stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all stretches of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], marked.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def periodic_places(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches in which a run can start; the others hold none.

    From a run's start on, words recur within a period, and they do so for
    ``TIMES - 1`` periods. Places whose words recur too late for the stretch around
    them can't belong to it; leaving them out makes the stretches shorter in turn.
    """
    distance = next_occurrences(codes, text)
    marked = distance > 0
    for _ in range(4):
        starts, ends = stretches(marked)
        room = np.zeros(len(codes), np.int64)
        room[marked] = np.repeat(ends - starts, ends - starts)
        near = marked & ((TIMES - 1) * distance <= room + LEAST - 1)
        if near.sum() == marked.sum():
            break
        marked = near
    return stretches(marked)


def shared_lengths(symbols: list[int], order: list[int]) -> list[int]:
    """How many symbols each suffix shares with the one before it in ``order``."""
    place = [0] * len(order)
    for k, at in enumerate(order):
        place[at] = k
    shared, length = [0] * len(order), 0
    for at, k in enumerate(place):
        if k:
            other = order[k - 1]
            while symbols[at + length] == symbols[other + length]:
                length += 1
            shared[k] = length
        length = max(length - 1, 0) if k else 0
    return shared


def close_maximal_pairs(order: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Start, distance and length of the maximal pairs that are runs, from the LCP intervals, deepest first.

    ``left`` has the word before each place. The smaller child's occurrences are
    looked up in the larger one's and then added to it.
    """
    nodes, links = [], []
    for at, length in zip([*order, 0], [*shared, 0]):  # the last one closes all nodes
        while links and links[-1] > length:
            few, many, common = nodes.pop(), nodes.pop(), links.pop()
            if len(few) > len(many):
                few, many = many, few
            pairs = []
            for k, x in enumerate(few):
                i = bisect_left(many, x)
                # Neighbours in the joined list: no other occurrence of either child lies between.
                if i and (not k or few[k - 1] < many[i - 1]):
                    pairs.append((many[i - 1], x))
                if i < len(many) and (k + 1 == len(few) or many[i] < few[k + 1]):
                    pairs.append((x, many[i]))
            for x in few:
                insort(many, x)
            nodes.append(many)
            yield from ((a, b - a, common) for a, b in pairs if (TIMES - 1) * (b - a) <= common and left[a] != left[b])
        if length < LEAST:
            nodes.clear()
        else:
            links.append(length)
        nodes.append([at])


def find_runs(codes: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start and period.

    ``codes`` numbers the words of several texts, ``text`` says which text each belongs to.
    """
    starts, ends = periodic_places(codes, text)
    if not len(starts):
        return []
    # A run can go on for a period after its last marked place; one more word shows that it ends.
    reach = ends + LEAST + (ends - starts + LEAST) // (TIMES - 1)
    reach = np.minimum(reach, np.searchsorted(text, text[starts], "right"))
    sizes = reach - starts + 1
    firsts = np.cumsum(sizes) - sizes
    origin = np.arange(sizes.sum()) + np.repeat(starts - firsts, sizes)
    stretch = np.repeat(np.arange(len(starts)), sizes)
    words = np.append(codes, 0)[origin]
    # Stretches share no symbols, so that each has a tree of its own. A zero ends each.
    symbols = np.unique(stretch * (int(codes.max()) + 1) + words, return_inverse=True)[1].reshape(-1) + 1
    separators = firsts + sizes - 1
    symbols[separators] = 0
    order = suffix_order(symbols)
    symbols[separators] = -1 - np.arange(len(separators))
    before = np.where((origin > 0) & (text[np.maximum(origin, 1) - 1] == text[starts][stretch]), codes[np.maximum(origin, 1) - 1], -1)
    order_ = order.tolist()
    found = []
    for at, period, common in close_maximal_pairs(order_, shared_lengths(symbols.tolist(), order_), before.tolist()):
        # Later starts belong to the next stretch, which sees the whole run.
        if origin[at] < ends[stretch[at]]:
            found.append((int(origin[at]), common + period, period))
    return sorted((a, size, q) for a, size, q in found if size >= SHORTEST)


def _blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of about ``BLOCK_BYTES`` of text, of one row at least."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        limit = (total[at - 1] if at else 0) + BLOCK_BYTES
        end = max(at + 1, int(np.searchsorted(total, limit, "right")))
        yield batch.slice(at, end - at)
        at = end


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _blocks(batch, "text"):
            texts = [(t or b"").split() for t in part.column("text").cast(pa.binary()).to_pylist()]
            sizes = [len(t) for t in texts]
            codes = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode().indices.to_numpy()
            firsts = np.cumsum(sizes) - sizes
            text = np.repeat(np.arange(len(texts)), sizes)
            runs = defaultdict(list)
            for start, length, period in find_runs(codes, text):
                i = int(text[start])
                runs[i].append((start - int(firsts[i]), length, period))
            yield pa.RecordBatch.from_arrays([
                part.column("key"), pa.array(sizes, pa.int64()),
                pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs.get(i, ())] for i in range(len(texts))], RUNS_ARROW),
                pa.array([_collapsed(t, runs.get(i, [])) for i, t in enumerate(texts)], pa.binary()).cast(pa.string())],
                ["key", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``runs`` and the ``collapsed`` text of every row.

    Words are parted by ASCII white space and numbered from 0. ``runs`` lists
    ``start``, ``length`` and smallest ``period`` by start, then period. Of each run,
    ``collapsed`` keeps the first period; its words are joined by single spaces.
    A null text has no words, as an empty one. Rows are treated one by one, so repeated and
    null keys come back as they are.
    """
    columns = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    out = T.StructType([columns.schema["key"], *T._parse_datatype_string(f"n_words long, runs {RUNS}, collapsed string").fields])
    return columns.mapInArrow(_run_rows, out).withColumnRenamed("key", key)


def strongest(runs: Column) -> Column:
    """The run with the most periods, exactly compared; of equal ones the first. Null if there are none."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document, its number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("(1000 * best.length) div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
