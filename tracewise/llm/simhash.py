"""SimHash near-duplicates: fingerprints of word shingles, linked at a few differing bits.

With at most ``max_bits`` differing bits, two fingerprints agree fully in at
least one of ``max_bits + 1`` blocks of bits. Distinct fingerprints are dealt
out once per block by the block's value, and each task links those it gets
with a Gray-order hierarchical index. Components over these links are found by
joins; neither links nor fingerprints reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.operators.components import connected_components
from tracewise.llm.gray_index import linked_sets
from tracewise.session import stored

# Fingerprints that one task compares with each other; larger buckets are cut up.
MAX_BUCKET = 50_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    Words are parted by ASCII white space, with A-Z lower-cased. A text of
    fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1).tolist()
    digest = xxhash.xxh64_intdigest
    starts = [0, *ends]
    hashes = np.fromiter((digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, shingle: int) -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    return docs.select(F.col(key).cast("long").alias("key"), "text").mapInArrow(run, "key long, fingerprint long")


def gray_rank(bits: Column) -> Column:
    """The place of a 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _blocks(bits: Column, count: int) -> Column:
    """``count`` blocks that cover all 64 bits, as structs of block number and value."""
    edges = [64 * i // count for i in range(count + 1)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(bits, a).bitwiseAND(
        F.lit((1 << (b - a)) - 1 if b - a < 64 else -1).cast("long")).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def _links_in_buckets(max_bits: int):
    """Over batches sorted by bucket and Gray rank: links from each fingerprint to its set's smallest."""
    def links(values: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
        label = linked_sets(values.view(np.uint64), bucket, max_bits)
        least = np.full(len(values), np.iinfo(np.int64).max)
        np.minimum.at(least, label, values)
        root = least[label]
        return pa.RecordBatch.from_arrays([pa.array(values[root != values]), pa.array(root[root != values])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, keys = np.empty(0, np.int64), np.empty((0, 3), np.int64)
        for batch in batches:
            values = np.concatenate((values, batch.column("fingerprint").to_numpy()))
            keys = np.concatenate((keys, np.stack([batch.column(c).to_numpy() for c in ("block", "value", "cell")], 1)))
            bucket = np.concatenate(([0], np.cumsum((keys[1:] != keys[:-1]).any(1))))
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole:  # the last bucket may go on in the next batch
                yield links(values[:whole], bucket[:whole])
                values, keys = values[whole:], keys[whole:]
        if len(values):
            yield links(values, np.concatenate(([0], np.cumsum((keys[1:] != keys[:-1]).any(1)))))

    return run


def near_links(distinct: DataFrame, max_bits: int = 3, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other.

    A bucket of more than ``max_bucket`` fingerprints is dealt into parts, and
    each pair of parts is a task of its own.
    """
    dealt = distinct.select("fingerprint", F.inline(_blocks(F.col("fingerprint"), max_bits + 1)))
    large = stored(dealt.groupBy("block", "value").count().where(F.col("count") > max_bucket)
                   .select("block", "value", F.ceil(F.col("count") / max_bucket).cast("long").alias("parts")), "large_buckets")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    dealt = (dealt.join(large, ["block", "value"], "left").select("fingerprint", "block", "value", parts.alias("parts"), own.alias("own"), other.alias("other"))
             .select("fingerprint", F.col("block").cast("long").alias("block"), "value",
                     (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("cell")))
    return (dealt.repartition("block", "value", "cell")
            .sortWithinPartitions("block", "value", "cell", gray_rank(F.col("fingerprint")))
            .mapInArrow(_links_in_buckets(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` (smallest key of the linked rows) of every row.

    Rows without words have fingerprint 0 and are linked like others. A null
    key stays null and never names a component that has other keys.
    """
    marked = stored(fingerprints(docs, key, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct_fingerprints")
    sets = connected_components(near_links(distinct, max_bits))
    placed = distinct.join(sets, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    placed = stored(placed, "placed_fingerprints")
    named = placed.where("component != fingerprint").groupBy("component").agg(F.min("least").alias("other"))
    heads = placed.where("component = fingerprint").join(named, "component", "left").select(
        "component", F.least("least", "other").alias("component_id"))
    final = stored(placed.select("fingerprint", "component").join(stored(heads, "components"), "component")
                   .select("fingerprint", "component_id"), "fingerprint_components")
    return marked.join(final, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, which must be a stored table.

    Rows are told apart by their place in the table, so repeated and null ids
    do no harm.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    copies = stored(near_duplicates(numbered.select("_row", "text"), "_row", shingle, max_bits)
                    .where("_row != component_id").select("_row"), "near_copies")
    return numbered.join(copies, "_row", "left_anti").select(*docs.columns)
