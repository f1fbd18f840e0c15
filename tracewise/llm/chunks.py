"""Repeated passages of more than 50 words, found by content-defined chunks.

A gear hash is taken at the start of every word. A chunk of ``CHUNK`` words
starts wherever this hash is the smallest of some ``CHUNK`` neighbours, so the
places depend on the nearby text only, and any ``PASSAGE`` words hold a whole
chunk. Chunks that occur more than once are the seeds. Around them, every
window of ``PASSAGE`` words is compared; the windows that occur more than once
join to passages with their true ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.session import stored

# Shorter repeats are common phrases rather than copies.
PASSAGE = 51
CHUNK = 26
# Characters this far into a run without spaces, such as encoded data, count as words.
LONG_WORD = 100
# Thai to Tibetan, Burmese, Khmer, kana and ideographs are written without spaces: each character counts as a word.
UNSPACED = [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]

GEAR = np.random.default_rng(20240229).integers(0, 1 << 32, 256, dtype=np.uint32)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Rolling hash at each character: the sum of the last 16 ones' gear values, each shifted by its distance."""
    h = GEAR[(data ^ (data >> 8)) & 0xFF]
    for shift in (1, 2, 4, 8):
        h[shift:] = h[shift:] + (h[:-shift] << np.uint32(shift))
    return h


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    size, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:size], values[width - span:width - span + size])


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    after = np.concatenate(([True], space[:-1]))
    if len(data) and data.max() >= UNSPACED[0][0]:
        single = np.logical_or.reduce([(data >= a) & (data <= b) for a, b in UNSPACED])
        after |= single | np.concatenate(([False], single[:-1]))
    first = after & ~space
    at = np.arange(len(data))
    first |= ~space & (at - np.maximum.accumulate(np.where(first, at, 0)) >= LONG_WORD)
    starts = np.flatnonzero(first)
    stops = np.flatnonzero(first | space)
    return starts, np.append(stops, len(data))[np.searchsorted(stops, starts, "right")]


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of stretches of a text."""
    mixed = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(32)
    power, inverse = (np.cumprod(np.full(len(data), b, np.uint64)) for b in (BASE, INVERSE))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * power)))
    return ((total[ends] - total[starts]) * inverse[starts]).view(np.int64)


def _characters(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


NONE = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)


def chunks(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, start and end in characters of every chunk."""
    data = _characters(text)
    if len(data) < PASSAGE:
        return NONE
    starts, ends = words(data)
    if len(starts) < PASSAGE:
        return NONE
    h = gear_hash(data)[np.minimum(starts + 15, len(data) - 1)][:len(starts) - CHUNK + 1]
    least = np.pad(_sliding(np.minimum, h, CHUNK), CHUNK - 1)
    at = np.flatnonzero(h == _sliding(np.maximum, least, CHUNK))
    a, b = starts[at], ends[at + CHUNK - 1]
    return digests(data, a, b), a, b


def windows(text: str, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, start and end of every ``PASSAGE`` words that hold a chunk which starts at one of ``seeds``."""
    data = _characters(text)
    starts, ends = words(data)
    seed = np.searchsorted(starts, seeds)
    near = np.zeros(len(starts) + 1, np.int64)
    np.add.at(near, np.maximum(seed - (PASSAGE - CHUNK), 0), 1)
    np.add.at(near, seed + 1, -1)
    at = np.flatnonzero(np.cumsum(near)[:len(starts) - PASSAGE + 1])
    a, b = starts[at], ends[at + PASSAGE - 1]
    return digests(data, a, b), a, b


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found = [chunks(text.as_py()) for text in part.column("text")]
            rows = np.repeat(part.column("row").to_numpy(), [len(f[0]) for f in found])
            digest, start, _ = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(digest), pa.array(rows), pa.array(start.astype(np.int32))], ["digest", "row", "start"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``again`` marks windows that the same text holds earlier."""
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            found, again = [], []
            for text, seeds in zip(part.column("text"), part.column("seeds")):
                found.append(windows(text.as_py(), seeds.values.to_numpy()))
                again.append(np.ones(len(found[-1][0]), bool))
                again[-1][np.unique(found[-1][0], return_index=True)[1]] = False
            rows = np.repeat(part.column("row").to_numpy(), [len(f[0]) for f in found])
            digest, start, end = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([
                pa.array(digest), pa.array(rows), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                pa.array(np.concatenate(again))], ["digest", "row", "start", "end", "again"])


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def without(spans: list[tuple[int, int]], kept: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What joined ``spans`` cover and joined ``kept`` ones don't."""
    out, k = [], 0
    for a, b in spans:
        while k < len(kept) and kept[k][1] <= a:
            k += 1
        i = k
        while i < len(kept) and kept[i][0] < b:
            if a < kept[i][0]:
                out.append((a, kept[i][0]))
            a = max(a, kept[i][1])
            i += 1
        if a < b:
            out.append((a, b))
    return out


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def spans(found: list[list[tuple[int, int]]]) -> pa.Array:
        return pa.array([[{"start": a, "end": b} for a, b in f] for f in found], SPANS)

    for batch in batches:
        shared, removable = [], []
        for held in batch.column("windows"):
            start, end, kept = (held.values.field(c).to_numpy(zero_copy_only=False) for c in ("start", "end", "kept"))
            keep, drop = (joined(list(zip(start[m].tolist(), end[m].tolist()))) for m in (kept, ~kept))
            shared.append(joined(keep + drop))
            removable.append(without(drop, keep))
        yield pa.RecordBatch.from_arrays([batch.column("row"), spans(shared), spans(removable), batch.column("first_rows")],
                                         ["row", "shared", "removable", "first_rows"])


def repeated_passages(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` with a passage that occurs elsewhere, in another row or its own.

    ``docs`` is a stored table, whose rows keep their order each time it is read.
    ``shared`` has all such passages. Of each, the first copy (first row, then
    first place in it) is kept whole; ``removable`` has what only other copies
    cover, and ``first_in`` the keys of the rows that keep those, which can be
    the row itself. Null and empty texts share nothing. Rows with equal keys
    count as copies of each other.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), "text")
    texts, keys = numbered.select("row", "text"), numbered.select("row", "key")
    cut = stored(texts.mapInArrow(_chunk_rows, "digest long, row long, start int"), "chunks")
    repeated = stored(cut.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"), "shared_chunks")
    seeds = stored(cut.join(repeated, "digest").groupBy("row").agg(F.collect_list("start").alias("seeds")), "passage_seeds")
    held = stored(texts.join(seeds, "row").mapInArrow(_window_rows, "digest long, row long, start int, end int, again boolean"), "windows")
    first = stored(held.groupBy("digest").agg(F.min("row").alias("first"), F.max("row").alias("last"), F.max("again").alias("inside"))
                   .where("first != last or inside").select("digest", "first"), "shared_windows")
    kept = (F.col("row") == F.col("first")) & ~F.col("again")
    per_row = held.join(first, "digest").groupBy("row").agg(
        F.collect_list(F.struct("start", "end", kept.alias("kept"))).alias("windows"),
        F.collect_set(F.when(~kept, F.col("first"))).alias("first_rows"))
    spans = "array<struct<start:int,end:int>>"
    found = stored(per_row.mapInArrow(_passage_rows, f"row long, shared {spans}, removable {spans}, first_rows array<bigint>"), "shared_passages")
    named = (found.select("row", F.explode("first_rows").alias("first")).join(keys.withColumnRenamed("row", "first"), "first")
             .groupBy("row").agg(F.array_sort(F.collect_set("key")).alias("first_in")))
    return found.join(keys, "row").join(named, "row", "left").select(
        F.col("key").alias(key), "shared", "removable", F.coalesce("first_in", F.array().cast("array<bigint>")).alias("first_in"))


def repeated_passage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with long passages that occur more than once, and where."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
