"""WARC archives: writing pages as records, and reading records back.

Long records are written in segments.  The reader groups continuation records by
the identifier of their first record, orders them by segment number, checks the
total length, and takes the payload out of its chunked transfer framing.

Equal payloads are stored once: the capture with the smallest page id holds it,
the others are revisit records that refer to it.

Defined results: null html is an empty payload; rows that repeat id and html are
read back as one page; a null url is left out; an empty table gives an empty
result; other columns are ignored; a record whose parts are missing or too short
has no payload and says so in ``problem``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import uuid
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root, materialize

SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
FILE_RECORDS = 20_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PARSED = ("record_id string, type string, page_id long, refers_id string, digest string, payload_bytes long, "
          "payload_digest string, problem string, origin string, segment int, total long, block binary")
_FIELDS = [c.split()[0] for c in PARSED.split(", ")]
_ARROW = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}.get(t, pa.string()))
                    for n, t in (c.split() for c in PARSED.split(", "))])


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def from_chunks(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError where the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("chunk is cut short")
        out.append(body[end + 2:at])
        at += 2


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return from_chunks(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(fields: dict, block: bytes) -> bytes:
    """One WARC record without the last line feed; fields that are None are left out."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r"


def _id(page_id, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def page_records(page_id, url, html, first_id, date: str, segment: int) -> list[bytes]:
    """The records of one page: a revisit if ``first_id`` names another page, else its response in segments."""
    payload = (html or "").encode("utf-8", "replace")
    digest = sha1_base32(payload)
    own = _id(page_id, digest)
    fields = {"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Date": date,
              # Every record must name its target, so a page without an address goes by its id.
              "WARC-Target-URI": quote(url or f"urn:x-page:{page_id}", safe="%/:=&?~#+!$,;'@()*[]"),
              "WARC-Payload-Digest": f"sha1:{digest}", "X-Page-ID": page_id,
              "Content-Type": "application/http; msgtype=response"}
    if first_id is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": _id(first_id, digest),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        return [record(fields, _HTTP + b"\r\n")]
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + to_chunks(payload)
    if len(block) <= segment:
        return [record(fields, block)]
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    out = [record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for i, part in enumerate(parts[1:], 2):
        out.append(record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, own + str(i))}>",
            "WARC-Date": date, "WARC-Target-URI": fields["WARC-Target-URI"], "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": i,
            "WARC-Segment-Total-Length": len(block) if i == len(parts) else None}, part))
    return out


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files into a new ``folder``."""
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha1("html").alias("sha1"))
    first = digests.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    # Only revisits need the first page's id, and they are looked up by their own page.
    again = (digests.join(first, "sha1").filter("page_id != first_id").distinct()
             .select(F.col("page_id").alias("again_id"), F.col("sha1").alias("again_sha1"), "first_id"))
    rows = pages.join(again.hint("shuffle_hash"), (pages.page_id == again.again_id)
                      & (F.sha1("html") == again.again_sha1), "left").select("page_id", "url", "html", "first_id")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                out = [r for p in batch.slice(start, 500).to_pylist()
                       for r in page_records(p["page_id"], p["url"], p["html"], p["first_id"], date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
    # The text writer adds each record's last line feed and keeps all other bytes as they are.
    (rows.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def parse_records(stream):
    """(fields, block) of each record of an open archive; field names in lower case."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _unpacked(block: bytes) -> dict:
    try:
        payload = payload_of(block)
    except ValueError as e:
        return {"problem": f"broken framing: {e}"}
    return {"payload_bytes": len(payload), "payload_digest": sha1_base32(payload)}


def _parsed(fields: dict, block: bytes) -> dict:
    number = lambda name: int(fields[name]) if name in fields else None
    row = {"record_id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "page_id": number("x-page-id"),
           "refers_id": fields.get("warc-refers-to"), "segment": number("warc-segment-number"),
           "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
           "total": number("warc-segment-total-length")}
    if row["segment"] is not None:
        return row | {"origin": fields.get("warc-segment-origin-id", row["record_id"]), "block": block}
    return row | (_unpacked(block) if row["type"] == "response" else {})


def _join_segments(pdf: pd.DataFrame) -> pd.DataFrame:
    """The whole record of one origin identifier."""
    parts = pdf.drop_duplicates("segment").sort_values("segment")
    first, total = parts.iloc[0].to_dict(), parts["total"].iloc[-1]
    block = b"".join(parts["block"])
    if list(parts["segment"]) != list(range(1, len(parts) + 1)) or pd.isna(total):
        found = {"problem": "a segment is missing"}
    elif len(block) != total:
        found = {"problem": f"{len(block)} bytes in segments that should have {int(total)}"}
    else:
        found = _unpacked(block)
    return pd.DataFrame([first | {"payload_bytes": None, "payload_digest": None, "block": None} | found])[_FIELDS]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and revisits of all archives in ``folder``, one row per record, payloads as length and digest.

    An archive is read as one value, so its file must be smaller than 2 GB.
    """
    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))):
                    rows.append(_parsed(fields, block))
                    size += len(rows[-1].get("block") or b"")
                    if len(rows) >= 5000 or size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    parsed = materialize(files.mapInArrow(run, PARSED))
    whole = parsed.filter("origin is null")
    joined = parsed.filter("origin is not null").groupBy("origin").applyInPandas(_join_segments, PARSED)
    return whole.union(joined).drop("origin", "segment", "total", "block").dropDuplicates(["record_id"])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page in the archives; a revisit has the payload of the record that it refers to."""
    records = materialize(read_archives(spark, folder))
    first = records.filter("type = 'response'").select(
        F.col("record_id").alias("id"), F.col("page_id").alias("first_page"), F.col("payload_bytes").alias("first_bytes"),
        F.col("payload_digest").alias("first_digest"))
    return records.join(first, records.refers_id == first.id, "left").select(
        "page_id", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "first_digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("first_page").alias("refers_to"), "problem")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page under the shared folder, and read all of them back."""
    folder = os.path.join(checkpoint_root(spark), "ledgerloom", "warc", uuid.uuid4().hex)
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return archived_pages(spark, folder)
