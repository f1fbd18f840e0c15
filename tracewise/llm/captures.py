"""Web archives (WARC) written and read by Spark, and their capture index.

Each archive file yields a run of index entries sorted by URL key and time.
The runs are stored and dealt out by key range. Each range merges its share of
them with a loser tree, which gives the capture history of every URL in one
global order. A range has about ``ENTRIES_PER_RANGE`` entries, however many there are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.session import run_dir, stored

LINE, END = "\r\n", "\r\n\r\n"
# Archives stay below this size, so that they can be read whole. Larger pages than LARGE_PAGE get archives of their own.
ARCHIVE_BYTES, LARGE_PAGE = 1 << 30, 512 << 10
ENTRIES_PER_RANGE = 100_000
# Entries that a merge holds as Python objects for each run.
READ_AHEAD = 64
# Index entries: where a capture lies in the archives, and what it holds.
ENTRY = ("run string, position long, url_key string, captured_at timestamp, page_id long, url string, record_type string, "
         "payload_digest string, payload_bytes long, refers_to long, record_offset long, record_bytes long")
FIELDS = pa.schema([
    ("run", pa.string()), ("position", pa.int64()), ("url_key", pa.string()), ("captured_at", pa.timestamp("us", "UTC")),
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("record_offset", pa.int64()), ("record_bytes", pa.int64())])


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text as 32 base32 characters, five bytes at a time."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(page: str, first: str) -> Column:
    """One archive record up to its closing blank lines, which the writer adds."""
    payload = F.col("payload")
    revisit = F.coalesce(F.col(first) != F.col(page), F.col(first).isNotNull())
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length(payload).cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(payload))
    refers = F.concat(F.lit(f"{LINE}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                            f"{LINE}WARC-Refers-To: <urn:page:"), F.col(first).cast("string"), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{LINE}WARC-Record-ID: <urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")),
        F.lit(f">{LINE}WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A"),
        F.lit(f"{LINE}WARC-Date: "), F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
        F.lit(f"{LINE}WARC-Payload-Digest: sha1:"), F.col("digest"), F.when(revisit, refers).otherwise(F.lit("")),
        F.lit(f"{LINE}Content-Type: application/http; msgtype=response{LINE}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``, ``captured_at``) below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest id keeps the payload and the others refer to it. A null
    payload is empty. Pages without a time are dated 1970-01-01. Of rows with the
    same id and payload, each keeps its payload.
    """
    epoch = F.timestamp_seconds(F.lit(0))
    pages = pages.select("page_id", "url", F.coalesce("captured_at", epoch).alias("captured_at"),
                         F.coalesce("html", F.lit("")).alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    repeated = stored(pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                      .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "repeated_payloads")
    size = F.octet_length("payload")
    largest = pages.agg(F.max(size)).first()[0] or 0
    parts = [(pages, LARGE_PAGE)] if largest <= LARGE_PAGE else [(pages.where(size <= LARGE_PAGE), LARGE_PAGE), (pages.where(size > LARGE_PAGE), largest)]
    for part, limit in parts:
        records = part.join(repeated, "digest", "left").select(_record("page_id", "first"))
        records.write.mode("append").option("lineSep", END).option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // limit)).text(path)


def url_key(url: str) -> str:
    """Host names reversed, so that a site's pages sort together: ``com,example)/path?query``."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode("utf-8", "replace").split(LINE)[1:] if ": " in line)


def _page(reference: str | None) -> int | None:
    number = (reference or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def records(run: str, data: bytes) -> Iterator[dict]:
    """The index entries of an archive, by the lengths that its headers state."""
    at = 0
    while at < len(data):
        body = data.index(END.encode(), at) + 4
        head = _headers(data[at:body])
        end = body + int(head["Content-Length"])
        content = data.index(END.encode(), body) + 4
        kept = head["WARC-Type"] == "response"
        payload = memoryview(data)[content:end]
        yield {
            "run": run, "url_key": url_key(head["WARC-Target-URI"]), "captured_at": head["WARC-Date"], "page_id": _page(head["WARC-Record-ID"]),
            "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"],
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if kept else head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": len(payload) if kept else int(_headers(data[body:content])["Content-Length"]),
            "refers_to": _page(head.get("WARC-Refers-To")), "record_offset": at, "record_bytes": end - at}
        at = end + len(END)


def _order(entry: dict) -> tuple:
    return entry["url_key"], entry["captured_at"], entry["page_id"] is not None, entry["page_id"] or 0


def _batch(entries: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(entries, FIELDS)


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from datetime import datetime

    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            found = [r | {"captured_at": datetime.fromisoformat(r["captured_at"])} for r in records(path.as_py(), content.as_py())]
            yield _batch([r | {"position": i} for i, r in enumerate(sorted(found, key=_order))])


class LoserTree:
    """Merges sorted runs; each entry costs one comparison per level of the tree.

    Inner places hold the loser of the match played there, place 0 the overall
    winner. Equal entries come out in the order of their runs.
    """

    def __init__(self, runs: list[Iterator[dict]]):
        self.runs, self.k = runs, len(runs)
        self.heads = [self._next(i) for i in range(self.k)]
        self.losers = [-1] * max(self.k, 1)
        for i in range(self.k):
            self._play(i)

    def _next(self, run: int) -> tuple:
        entry = next(self.runs[run], None)
        return (1, (), run, None) if entry is None else (0, _order(entry), run, entry)

    def _play(self, run: int) -> None:
        place = (run + self.k) // 2
        while place:
            other = self.losers[place]
            if other == -1:
                self.losers[place] = run
                return
            if self.heads[other][:3] < self.heads[run][:3]:
                self.losers[place], run = run, other
            place //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[dict]:
        while self.k and self.heads[self.losers[0]][3] is not None:
            run = self.losers[0]
            yield self.heads[run][3]
            self.heads[run] = self._next(run)
            self._play(run)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs arrive one after the other, each in order; entries leave in global order."""
    found = list(batches)
    if not found:
        return
    table = pa.Table.from_batches(found).combine_chunks()
    ends = pc.run_end_encode(table.column("run").combine_chunks()).run_ends.to_pylist()

    def entries(start: int, end: int) -> Iterator[dict]:
        for at in range(start, end, READ_AHEAD):
            yield from table.slice(at, min(READ_AHEAD, end - at)).to_pylist()

    ready: list[dict] = []
    for entry in LoserTree([entries(*r) for r in zip([0, *ends], ends)]):
        ready.append(entry)
        if len(ready) == 10_000:
            yield _batch(ready)
            ready = []
    if ready:
        yield _batch(ready)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives below ``path``, ordered by URL key, time and page.

    Partitions are key ranges in order. The range includes time and page, so
    the history of a busy URL is spread over several of them.
    """
    runs = stored(spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_sorted_runs, ENTRY), "capture_runs")
    return (runs.repartitionByRange(runs.count() // ENTRIES_PER_RANGE + 1, "url_key", "captured_at", "page_id")
            .sortWithinPartitions("run", "position").mapInArrow(_merge_runs, ENTRY))


def archive_and_index(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and return their capture index."""
    spark = pages.sparkSession
    path = run_dir(spark, "archives")
    write_archives(pages, path, min_revisit_bytes)
    return capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at",
        F.col("run").alias("archive"), "record_offset", "record_bytes")
