"""Compression of vectors to a few bytes: each part of a vector becomes the number of a codebook entry.

The codebooks are fitted by Lloyd's rounds over all vectors, in exact integers.
In each task, one tree of boxes over the vectors' parts and one over the
codebook are walked down together. The least and greatest distance between two
boxes rules out most pairs of nodes. Where a single entry is left for a whole
node, the node's stored sum and count go to that entry; only in leaves that
stay open each part is compared with the entries that are left.

A codebook has a fixed size, so sending it to the tasks and its sums back costs
the same for any number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.session import stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Scaled components beyond this count as this, so that squared distances fit into 64 bits.
LIMIT = 1 << 27
LEAF = 32


class BoxTree:
    """A balanced tree over integer points; every node is a slice of ``points`` with its bounds, sum and count."""

    def __init__(self, points: np.ndarray, leaf: int):
        n = len(points)
        self.size, self.depth = n, max(0, (n // leaf).bit_length() - 1)
        order = np.arange(n)
        for level in range(self.depth):
            starts, ordered = self.starts(level), points[order]
            widest = (np.maximum.reduceat(ordered, starts) - np.minimum.reduceat(ordered, starts)).argmax(1)
            node = np.repeat(np.arange(1 << level), np.diff(starts, append=n))
            order = order[np.lexsort((ordered[np.arange(n), widest[node]], node))]
        self.order, self.points = order, points[order]
        starts = self.starts(self.depth)
        counted = np.column_stack((self.points, np.ones(n, np.int64)))
        self.levels = [(np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts), np.add.reduceat(counted, starts))]
        for _ in range(self.depth):
            low, high, total = self.levels[0]
            self.levels.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), total[::2] + total[1::2]))

    def starts(self, level: int) -> np.ndarray:
        return (np.arange(1 << level) * self.size) >> level


class Codebook:
    """Entries with a tree over them, each leaf of which is a single entry."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Repeats of the first entry fill the tree up; they share its number.
        self.number = np.append(np.arange(len(entries)), np.zeros((1 << (len(entries) - 1).bit_length()) - len(entries), np.int64))
        self.tree = BoxTree(entries[self.number], 1)
        self.number = self.number[self.tree.order]

    def search(self, parts: BoxTree) -> tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray]:
        """Nodes (level, number) with the only entry that can be nearest, then open leaves with each entry left for them."""
        node, other, settled = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        for level in range(max(parts.depth, self.tree.depth) + 1):
            if 0 < level <= parts.depth:
                node, other = np.concatenate((2 * node, 2 * node + 1)), np.tile(other, 2)
            if 0 < level <= self.tree.depth:
                node, other = np.tile(node, 2), np.concatenate((2 * other, 2 * other + 1))
            order = np.argsort(node, kind="stable")
            node, other = node[order], other[order]
            (low, high, _), (low_, high_, _) = parts.levels[min(level, parts.depth)], self.tree.levels[min(level, self.tree.depth)]
            over, under = low_[other] - high[node], low[node] - high_[other]
            near = (np.maximum(np.maximum(over, under), 0) ** 2).sum(1)
            far = (np.maximum(high_[other] - low[node], high[node] - low_[other]) ** 2).sum(1)
            first = np.flatnonzero(np.diff(node, prepend=-1))
            possible = near <= np.repeat(np.minimum.reduceat(far, first), np.diff(first, append=len(node)))
            node, other = node[possible], other[possible]
            if level >= self.tree.depth:
                alone = np.diff(node, prepend=-1).astype(bool) & np.diff(node, append=-1).astype(bool)
                settled += [(min(level, parts.depth), n, e) for n, e in zip(node[alone].tolist(), self.number[other[alone]].tolist())]
                node, other = node[~alone], other[~alone]
                if not len(node):
                    break
        return settled, node, self.number[other]

    def nearest(self, parts: BoxTree) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point (of equally near ones the first), and the points' sums and counts by entry."""
        settled, leaves, left = self.search(parts)
        choice = np.empty(parts.size, np.int64)
        sums = np.zeros((len(self.entries), parts.points.shape[1] + 1), np.int64)
        for level, node, entry in settled:
            choice[(node * parts.size) >> level:((node + 1) * parts.size) >> level] = entry
            sums[entry] += parts.levels[level][2][node]
        # Doubles hold integers below 2**53 exactly and multiply faster.
        most = max(np.abs(self.entries).max(initial=0), np.abs(parts.points).max(initial=0))
        kind = np.float64 if 4 * self.entries.shape[1] * int(most) ** 2 < 1 << 53 else np.int64
        entries, points = self.entries.astype(kind), parts.points.astype(kind)
        squares = (entries ** 2).sum(1)
        first = np.flatnonzero(np.diff(leaves, prepend=-1))
        open_ = np.zeros(parts.size, bool)
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(leaves)]):
            at = slice((int(leaves[a]) * parts.size) >> parts.depth, ((int(leaves[a]) + 1) * parts.size) >> parts.depth)
            near = np.sort(left[a:b])
            choice[at] = near[(squares[near] - 2 * (points[at] @ entries[near].T)).argmin(1)]
            open_[at] = True
        if len(leaves):
            order = np.argsort(choice[open_], kind="stable")
            entry = choice[open_][order]
            start = np.flatnonzero(np.diff(entry, prepend=-1))
            sums[entry[start], :-1] += np.add.reduceat(parts.points[open_][order], start)
            sums[entry[start], -1] += np.diff(start, append=len(entry))
        return choice, sums


def _parts(vectors: pa.Array, parts: int) -> list[np.ndarray]:
    """The scaled vectors' parts, a matrix for each."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.split(np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64), parts, axis=1)


def complete_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null nor holds null, infinite or undefined components, stored."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return stored(vectors.where(F.col(vector).isNotNull() & finite), "vectors")


def fit_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook for each part of the ``vectors``, which are complete and equally long.

    It starts from the vectors with the smallest keys. Entries become the rounded
    down mean of the parts nearest to them; unused ones stay.
    """
    first = vectors.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).toArrow()
    if not first.num_rows:
        return []
    books = _parts(first.column(0).combine_chunks(), parts)
    width = books[0].shape[1] + 1

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(b) for b in books]
        sums = np.zeros((len(books), len(books[0]), width), np.int64)
        for batch in batches:
            if batch.num_rows:
                for p, points in enumerate(_parts(batch.column(0), parts)):
                    sums[p] += codebooks[p].nearest(BoxTree(points, LEAF))[1]
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.reshape(-1)[slots])], ["slot", "total"])

    for _ in range(rounds):
        found = (vectors.select(vector).mapInArrow(totals, "slot long, total long")
                 .groupBy("slot").agg(F.sum("total").alias("total")).toArrow())
        sums = np.zeros(len(books) * len(books[0]) * width, np.int64)
        sums[found.column("slot").to_numpy()] = found.column("total").to_numpy()
        sums = sums.reshape(len(books), len(books[0]), width)
        books = [np.where(s[:, -1:] > 0, s[:, :-1] // np.maximum(s[:, -1:], 1), b) for s, b in zip(sums, books)]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], vector: str = "embedding") -> DataFrame:
    """Complete ``vectors`` with ``code`` (two hex digits for each part) and ``error`` (squared distance) instead of the vector.

    Columns of these names are replaced.
    """
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(b) for b in books]
        for batch in batches:
            codes, error = np.zeros((batch.num_rows, len(books)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for p, points in enumerate(_parts(batch.column(vector), len(books)) if batch.num_rows else []):
                tree = BoxTree(points, LEAF)
                choice = codebooks[p].nearest(tree)[0]
                codes[tree.order, p] = choice
                error[tree.order] += ((tree.points - books[p][choice]) ** 2).sum(1)
            digits = codes.tobytes().hex()
            width = 2 * len(books)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array([digits[i:i + width] for i in range(0, len(digits), width)], pa.string()), pa.array(error)],
                [*others, "code", "error"])

    schema = T.StructType([*(vectors.schema[c] for c in others), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return vectors.select(*others, vector).mapInArrow(run, schema)


def codebook_digest(books: list[np.ndarray]) -> str:
    return hashlib.sha256(",".join(str(x) for b in books for x in b.reshape(-1).tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label") -> DataFrame:
    """``key``, ``group``, ``code`` and ``error`` of every complete vector, the group's error, and a digest of the codebooks.

    All vectors have the length of the one with the smallest key, a multiple of
    ``PARTS``; others are left out, as incomplete ones are. Rows with equal keys are coded each; null groups are one group.
    Without any complete vector the result is empty.
    """
    complete = complete_vectors(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(group).alias("group")), "vector")
    first = complete.orderBy(F.col("key").asc_nulls_last(), "vector").select(F.size("vector")).first()
    length = first[0] if first else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    complete = complete.where(F.size("vector") == length)
    books = fit_codebooks(complete, "key", "vector")
    coded = stored(encode_vectors(complete, books, "vector"), "vector_codes")
    errors = coded.groupBy(F.col("group").alias("of")).agg(F.sum("error").alias("group_error"))
    return coded.join(errors, F.col("group").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), F.col("group").alias(group), "code", "error", "group_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, how far they are off, alone and by label, and a digest of the codebooks."""
    found = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select("vec_id", "code", "error", F.col("group_error").alias("label_error"), "codebooks_sha256")
