"""Benchmark decontamination: find and remove benchmark phrases in training texts.

Each task indexes its own shard of the corpus (an FM-index over words), looks
up every benchmark phrase by backward search and locates the occurrences.
Texts are never shuffled. The benchmark lies on each executor's disk in blocks of
bounded size, which a task loads one after the other for each of its shards.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with A-Z lower-cased. A phrase is a window of consecutive words of one item;
an item with fewer words is one phrase, an item without words none.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.llm.fm_index import FMIndex
from tracewise.llm.text import replace_spans
from tracewise.session import stored

# Benchmark text in memory at once, characters indexed at once, and phrases searched at once.
BLOCK_BYTES = 8 << 20
SHARD_CHARS = 6 << 20
PHRASES_AT_ONCE = 1 << 16

FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField(c, T.LongType()) for c in ("start_word", "end_word", "start", "end")]))),
    T.StructField("items", T.ArrayType(T.StringType()))])


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class Phrases:
    """The phrases of one block of benchmark items: word numbers of all texts, and where phrases start in them."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items: list[str] = []
        texts, places, size = [np.empty(0, np.int32)], defaultdict(list), 0
        for item, text in items:
            found = words(text)
            if found:
                texts.append(np.fromiter((self.numbers.setdefault(w, len(self.numbers) + 1) for w in found), np.int32, len(found)))
                places[min(window, len(found))].append((size, max(1, len(found) - window + 1), len(self.items)))
                self.items.append(item)
                size += len(found)
        self.symbols = np.concatenate(texts)
        self.groups = []
        for length, found in sorted(places.items()):
            first, count, owner = np.array(found, np.int32).T
            skipped = np.cumsum(count, dtype=np.int32) - count
            self.groups.append((length, np.arange(count.sum(), dtype=np.int32) + np.repeat(first - skipped, count), np.repeat(owner, count)))
        self.shortest = self.groups[0][0] if self.groups else 0

    def occurrences(self, symbols: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """Start, length and items of every phrase occurrence in a shard's word numbers."""
        # Words of no phrase end a run, and runs shorter than every phrase hold none: both stay out of the index.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (symbols > 0).astype(np.int8), [0]))))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= max(self.shortest, 1)
        starts, ends = starts[long_enough], ends[long_enough]
        if not len(starts):
            return
        sizes = ends - starts + 1
        origin = np.arange(sizes.sum()) + np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
        kept = np.append(symbols, 0)[origin]
        kept[np.cumsum(sizes) - 1] = 0
        index = FMIndex(kept, len(self.numbers) + 1)
        for length, places, owner in self.groups:
            low, high, items = self._search(index, length, places, owner)
            # Copies of a phrase have the same rows in the index.
            low, one, phrase = np.unique(low, return_index=True, return_inverse=True)
            owners: list[set[str]] = [set() for _ in low]
            for p, item in zip(phrase.tolist(), items.tolist(), strict=True):
                owners[p].add(self.items[item])
            counts = high[one] - low
            rows = np.repeat(low - np.concatenate(([0], np.cumsum(counts)))[:-1], counts) + np.arange(counts.sum())
            for at, p in zip(origin[index.locate(rows)].tolist(), np.repeat(np.arange(len(low)), counts).tolist(), strict=True):
                yield at, length, owners[p]

    def _search(self, index: FMIndex, length: int, places: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Row ranges and items of the phrases that occur, cut out of the texts a few at a time."""
        found = [np.empty((3, 0), np.int64)]
        for at in range(0, len(places), PHRASES_AT_ONCE):
            low, high = index.search(self.symbols[places[at:at + PHRASES_AT_ONCE, None] + np.arange(length)])
            hit = np.flatnonzero(high > low)
            found.append(np.stack((low[hit], high[hit], owner[at + hit])))
        return np.concatenate(found, axis=1)


def _merged(spans: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Overlapping or touching word spans joined."""
    out: list[tuple[int, ...]] = []
    for s in sorted(spans):
        if out and s[0] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s[1]), out[-1][2], max(out[-1][3], s[3]))
        else:
            out.append(s)
    return out


def _search_shard(texts: list[str | None], blocks: Iterable[Phrases]) -> list[dict]:
    """What the phrases of all blocks hit in each text."""
    sizes = np.array([len(words(t)) for t in texts], np.int64)
    ends = np.cumsum(sizes + 1)
    spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
    items: dict[int, set[str]] = defaultdict(set)
    for phrases in blocks:
        joined = np.zeros(ends[-1], np.int32)
        for text, size, end in zip(texts, sizes, ends, strict=True):
            joined[end - 1 - size:end - 1] = np.fromiter((phrases.numbers.get(w, 0) for w in words(text)), np.int32, size)
        for at, length, owners in phrases.occurrences(joined):
            doc = int(np.searchsorted(ends, at, side="right"))
            first = at - int(ends[doc] - 1 - sizes[doc])
            spans[doc].append((first, first + length))
            items[doc] |= owners
    out = []
    for i, size in enumerate(sizes.tolist()):
        found = []
        if i in spans:
            at = [m.span() for m in WORD.finditer(texts[i])]
            found = _merged([(a, b, at[a][0], at[b - 1][1]) for a, b in spans[i]])
        out.append({"n_words": size, "spans": found, "items": sorted(items[i]) if i in items else []})
    return out


def _search(files: list[str], window: int, into: str):
    """A function over Arrow batches that adds what the phrases in ``files`` hit as column ``into``."""
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct(
        [(c, pa.int64()) for c in ("start_word", "end_word", "start", "end")]))), ("items", pa.list_(pa.string()))])

    def block(file: str) -> Phrases:
        parts = pq.ParquetFile(SparkFiles.get(file)).iter_batches(columns=["item_id", "text"])
        return Phrases(((r["item_id"], r["text"]) for part in parts for r in part.to_pylist()), window)

    def shards(texts: pa.Array, blocks: Callable[[], Iterable[Phrases]]) -> Iterator[dict]:
        waiting, size = [], 0
        for value in texts:
            waiting.append(value.as_py())
            size += len(waiting[-1] or "")
            if size >= SHARD_CHARS:
                yield from _search_shard(waiting, blocks())
                waiting, size = [], 0
        if waiting:
            yield from _search_shard(waiting, blocks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A single block stays in memory; of several, only the one at work.
        only = [block(files[0])] if len(files) == 1 else None
        names = ("start_word", "end_word", "start", "end")
        for batch in batches:
            rows = shards(batch.column("text"), lambda: only or map(block, files))
            added = pa.array([r | {"spans": [dict(zip(names, s, strict=True)) for s in r["spans"]]} for r in rows], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, added], [*batch.schema.names, into])

    return run


def send_benchmark(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[str]:
    """Put the items on every executor's disk, in files of about ``block_bytes`` of text, and return the files' names."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = stored(items.repartition(total // block_bytes + 1, "item_id", "text"), "benchmark_blocks").inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return [file.rsplit("/", 1)[1] for file in files]


def find_phrases(docs: DataFrame, benchmark: DataFrame, window: int = 10, into: str = "contamination",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``into``: number of words, merged removal spans, and ids of the items hit.

    Spans give the first word and the one after the last, and the same in
    characters of the text. A null or empty text has no words. An item without
    an id counts under the empty id. A column that is named ``into`` already is
    replaced.
    """
    docs = docs.drop(into)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, FOUND)])
    return docs.mapInArrow(_search(send_benchmark(benchmark, block_bytes), window, into), schema)


def remove_phrases(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with all benchmark phrases cut out of the texts, and ``n_chars``, if there, counted anew.

    Texts without a phrase, null ones too, stay as they are.
    """
    found = find_phrases(docs, benchmark, window, "_contamination")
    hit = F.size("_contamination.spans") > 0
    text = F.when(hit, replace_spans(F.col("text"), F.col("_contamination.spans"), lambda s: F.lit(""))).otherwise(F.col("text"))
    changed = {"text": text} | ({"n_chars": F.when(hit, F.length(text)).otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {})
    return found.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark phrases and which items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_phrases(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    c = F.col("contamination")
    hit = F.aggregate(c["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["start_word"])
    return found.select(
        "doc_id", c["n_words"].alias("n_words"), hit.alias("n_hit"), F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.transform(c["spans"], lambda s: F.struct(s["start"], s["end"])).alias("removal_spans"))
