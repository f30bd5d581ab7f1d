"""Web archives (WARC 1.1): written with an index, read back by byte ranges.

Every task writes the pages it holds to a file of its own, each record a gzip
member, and returns one index row per record: file, offset, length, URL and
digest.  Reading starts from index rows, whole or selected.  They are sorted by
place, neighbouring records are fetched in one read, and nothing else of the
archive is touched.

A payload of at least ``MIN_REVISIT_BYTES`` bytes that several pages share is
stored once, with the largest page id; the other pages get a ``revisit`` record
that names it.  Only pages whose digest may occur twice are shuffled to find that
out.  A null page counts as an empty payload.  Repeated rows with the largest id
are all stored in full; a null id never is the one referred to if another is there.

A file belongs to one attempt of one task.  If an attempt is lost, its file stays
behind, but no index row names it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse
from .repeat_filter import build_repeat_filter, may_repeat

MIN_REVISIT_BYTES = 1000
# Neighbouring records are read together up to this size, across gaps of at most MAX_GAP bytes.
MAX_READ = 8 << 20
MAX_GAP = 64 << 10
# Records are dealt to reading tasks by the stretch of the file they begin in.
STRETCH = 64 << 20

INDEX = ("page_id long, url string, payload_digest string, payload_bytes long, record_type string, "
         "file string, offset long, length long")
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
          "payload_bytes long, payload binary")
GZIP = 31


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, kind: str,
            date: str) -> bytes:
    """One WARC record as a gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if kind == "revisit" else http + payload
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if kind == "revisit":
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(3, wbits=GZIP)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines.split(b"\r\n")[1:])


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, block = zlib.decompress(member, GZIP).split(b"\r\n\r\n", 1)
    headers = _headers(head)
    http, payload = block[:int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    return headers, _headers(http), payload


def _page(urn: str | None) -> int | None:
    name = (urn or "None").strip("<>").rpartition(":")[2]
    return None if name == "None" else int(name)


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) under ``folder``, which all executors share; return the stored index."""
    store = Warehouse(pages.sparkSession, folder)
    digested = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    digested = digested.withColumn("payload_digest", F.sha1("payload"))
    long_ones = digested.where(F.length("payload") >= MIN_REVISIT_BYTES)
    key = F.xxhash64("payload_digest")
    repeated = build_repeat_filter(long_ones.select(key))
    suspect = (F.length("payload") >= MIN_REVISIT_BYTES) & may_repeat(key, repeated)
    flagged = digested.withColumn("suspect", suspect)
    stored = store.save(flagged.where("suspect").groupBy("payload_digest").agg(F.max("page_id").alias("stored_id")), "stored")
    first = flagged.where("suspect").join(stored, "payload_digest").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id")))
    columns = ["page_id", "url", "payload", "payload_digest", "refers_to"]
    records = first.select(columns).unionByName(
        flagged.where("NOT suspect").withColumn("refers_to", F.lit(None).cast("long")).select(columns))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(f"{folder}/archive")
        files.create_dir(root, recursive=True)
        name, offset, out = f"pages-{uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                index = []
                for page_id, url, payload, digest, refers_to in zip(*(batch.column(c).to_pylist() for c in columns)):
                    kind = "response" if refers_to is None else "revisit"
                    record = _record(page_id, url, payload, digest, refers_to, kind, date)
                    out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(record)
                    index.append((page_id, url, digest, len(payload), kind, name, offset, len(record)))
                    offset += len(record)
                yield _rows(index, INDEX)
        finally:
            if out:
                out.close()

    return store.save(records.mapInArrow(write, INDEX), "index")


ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], ARROW_TYPES[kind]) for i, (_, kind) in enumerate(fields)],
                                      names=[name for name, _ in fields])


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` rows name.

    ``payload`` is null for revisits; digest and size are those of the full payload
    in any case.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(f"{folder}/archive")

        def fetch(run: list[dict]) -> pa.RecordBatch:
            start = run[0]["offset"]
            with files.open_input_file(f"{root}/{run[0]['file']}") as source:
                data = source.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
            rows = []
            for place in run:
                at = place["offset"] - start
                headers, http, payload = parse_record(data[at:at + place["length"]])
                full = headers["WARC-Type"] == "response"
                digest = hashlib.sha1(payload).hexdigest() if full else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if digest != place["payload_digest"]:
                    raise ValueError(f"{place['file']} is damaged at byte {place['offset']}")
                rows.append((_page(headers["WARC-Record-ID"]), place["url"], headers["WARC-Type"],
                             _page(headers.get("WARC-Refers-To")), digest,
                             len(payload) if full else int(http["Content-Length"]), payload if full else None))
            return _rows(rows, RECORD)

        run: list[dict] = []
        for batch in batches:
            for place in batch.to_pylist():
                if run and (place["file"] != run[-1]["file"] or place["offset"] + place["length"] - run[0]["offset"] > MAX_READ
                            or place["offset"] - run[-1]["offset"] - run[-1]["length"] > MAX_GAP):
                    yield fetch(run)
                    run = []
                run.append(place)
        if run:
            yield fetch(run)

    places = index.select("url", "payload_digest", "file", "offset", "length")
    return (places.repartition(F.col("file"), F.floor(F.col("offset") / STRETCH))
            .sortWithinPartitions("file", "offset").mapInArrow(read, RECORD))
