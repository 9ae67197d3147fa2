"""WARC 1.1 archives: writing pages, and putting segmented records together again.

Spark writes and reads the files as text with record boundaries as line ends, so
archives lie in any store that Spark reaches, tasks commit them whole, and no
task holds more than a record. Long responses are split into segments, which may
end up in different files.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read_table, shared_folder

SEGMENT_BYTES, CHUNK_BYTES = 32 << 10, 8 << 10
_VERSION, _END = b"WARC/1.1\r\n", b"\r\n\r\n"
_BETWEEN = _END + _VERSION
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing. A chunk also ends inside any record boundary in the payload, so that none is left in the archive."""
    cuts = sorted({*range(0, len(payload), size), *(m.start() + len(_END) + 1 for m in re.finditer(re.escape(_BETWEEN), payload))})
    parts = (payload[a:b] for a, b in zip(cuts, [*cuts[1:], len(payload)]))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts if p) + b"0\r\n\r\n"


def dechunked(framed: bytes) -> bytes:
    """The payload of chunked transfer framing; ``ValueError`` if it breaks off."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = framed[line + 2:line + 2 + size]
        if len(part) < size or framed[line + 2 + size:line + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = line + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    # Spark's writer adds the last line feed.
    return _VERSION + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block + _END[:-1]


def page_records(page_id: int | None, url: str | None, payload: bytes, original: str | None, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page: a response in one or more segments, or a revisit of the record ``original``."""
    digest = payload_digest(payload)
    name = f"urn:page:{page_id}:{digest}"
    headers = {"WARC-Type": "revisit" if original else "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
               "WARC-Target-URI": re.sub(r"\s", "%20", url) if url else None, "WARC-Payload-Digest": f"sha1:{digest}"}
    if original:
        return [_record(headers | {"WARC-Refers-To": f"<{original}>", "WARC-Profile": _REVISIT, "Content-Type": "application/http; msgtype=response"},
                        _HTTP + b"\r\n")]
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    headers["Content-Type"] = "application/http; msgtype=response"
    if len(block) <= segment_bytes:
        return [_record(headers, block)]
    starts = range(0, len(block), segment_bytes)
    records = [_record(headers | {"WARC-Segment-Number": 1}, block[:segment_bytes])]
    for number, start in enumerate(starts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(block)} if start == starts[-1] else {}
        records.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Date": date,
                                "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number} | last,
                               block[start:start + segment_bytes]))
    return records


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC records into the new ``folder``.

    Null html is an empty payload. Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest id is stored and the others refer to it.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    seen = pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("size")).filter(F.col("size") >= least_bytes)
    stored = seen.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisits = seen.join(stored, "digest").filter("page_id <> original").select("page_id", "original").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                found = []
                for row in batch.slice(start, 200).to_pylist():
                    original = row["original"] is not None and f"urn:page:{row['original']}:{payload_digest(row['payload'])}"
                    found += page_records(row["page_id"], row["url"], row["payload"], original or None, date, segment_bytes)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])

    (pages.join(revisits, "page_id", "left").mapInArrow(records, "value binary")
     .select(F.col("value").cast("string")).write.text(folder, compression="gzip", lineSep="\n"))


def _headers(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, mark, v in (line.partition(":") for line in lines) if mark}


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        values = batch.column("value").to_pylist()
        while values:
            head, _, rest = values.pop().removeprefix(_VERSION).partition(_END)
            h = _headers(head)
            if "warc-type" not in h:
                continue
            size = int(h.get("content-length", 0))
            if rest[size:size + len(_BETWEEN)] == _BETWEEN:  # the reader can miss a boundary that straddles its buffer
                values.append(rest[size + len(_END):])
            number, total = h.get("warc-segment-number"), h.get("warc-segment-total-length")
            rows.append({"record_id": h.get("warc-record-id", "").strip("<>"), "type": h["warc-type"].lower(), "url": h.get("warc-target-uri"),
                         "digest": h.get("warc-payload-digest", "").partition(":")[2] or None,
                         "refers_to": h.get("warc-refers-to", "").strip("<>") or None,
                         "origin": h.get("warc-segment-origin-id", "").strip("<>") or None,
                         "number": number and int(number), "total": total and int(total),
                         "block": rest[:size], "complete": len(rest) >= size})
        yield pa.RecordBatch.from_pylist(rows, _PARSED)


_PARSED = pa.schema([*((c, pa.string()) for c in ("record_id", "type", "url", "digest", "refers_to", "origin")), ("number", pa.int32()),
                     ("total", pa.int64()), ("block", pa.binary()), ("complete", pa.bool_())])


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, sound = [], []
        for kind, blocks, complete, digest in zip(*(batch.column(c).to_pylist() for c in ("type", "blocks", "complete", "digest"))):
            head, _, body = b"".join(blocks).partition(_END)
            try:
                payload = dechunked(body) if "chunked" in _headers(head).get("transfer-encoding", "").lower() else body
            except ValueError:
                payload, complete = body, False
            payloads.append(payload)
            sound.append(bool(complete) and (kind == "revisit" or digest is None or digest == payload_digest(payload)))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("record_id", "type", "url", "digest", "refers_to")),
                                          pa.array(payloads, pa.binary()), pa.array(sound)],
                                         ["record_id", "type", "url", "digest", "refers_to", "payload", "sound"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and revisits of the archives in ``folder``: ``record_id``, ``type``, ``url``, ``digest``, ``refers_to``, ``payload``, ``sound``.

    Segments are grouped by the record they continue and put in order. ``sound``
    is false where a record or a segment is missing or cut short, or a response's
    payload doesn't have its digest. A revisit's digest is that of the page it repeats. A page that was
    archived twice is returned twice.
    """
    kinds = ", ".join(f"{f.name} {k}" for f, k in zip(_PARSED, [*["string"] * 6, "int", "long", "binary", "boolean"]))
    records = (spark.read.text(folder, lineSep=_BETWEEN.decode()).select(F.col("value").cast("binary")).mapInArrow(_parsed, kinds)
               .filter(F.col("type").isin("response", "revisit", "continuation")))
    heads = ["record_id", "type", "url", "digest", "refers_to"]
    whole = records.filter("number is null").select(*heads, F.array("block").alias("blocks"), "complete")
    # Each first segment is a record of its own; repeated ones share the segments that follow.
    parts = (records.filter("number is not null").groupBy(F.coalesce("origin", "record_id").alias("record_id"))
             .agg(F.collect_list(F.when(F.col("number") == 1, F.struct(*heads[1:]))).alias("heads"), F.max("total").alias("total"),
                  F.min("complete").alias("complete"), F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts")))
    size = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + F.length(part["block"]))
    joined = (parts.withColumn("complete", F.expr("complete and coalesce(parts[size(parts) - 1].number = size(parts), false)")
                               & F.coalesce(size == F.col("total"), F.lit(False)))
              .select("record_id", F.inline("heads"), F.col("parts.block").alias("blocks"), "complete"))
    return whole.unionByName(joined).mapInArrow(
        _decoded, "record_id string, type string, url string, digest string, refers_to string, payload binary, sound boolean")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, read the archives back and list what each page's record holds."""
    folder = shared_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    page = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+):", 1).try_cast("long")
    found = read_archives(spark, folder).select(
        page("record_id").alias("page_id"), F.length("payload").cast("long").alias("size"), "digest", F.col("type").alias("record_type"),
        page(F.coalesce("refers_to", F.lit(""))).alias("refers_to"), "sound")
    sizes = found.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("size").alias("full"))
    return found.join(sizes, "refers_to", "left").select(
        "page_id", F.when(F.col("record_type") == "revisit", F.col("full")).otherwise(F.col("size")).alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", "refers_to", "sound")
