"""Web pages as WARC archives with an index of byte ranges.

Writing comes first and yields the index: for each record its archive, offset,
length, URL and payload digest.  Any selection of index rows can then be read
back: the ranges are sorted by archive and offset, close neighbours are
fetched in one read, and each record is taken apart and checked against its
digest.

Each record is a gzip member of its own, as usual for ``.warc.gz``.  A page
whose payload another page holds as well is stored once; the others are
``revisit`` records that refer to it.  An archive left behind by a task that
failed is in no index and is therefore never read.
"""

from __future__ import annotations

import datetime
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.llm.common import stored, table
from grosz.sources.storage import fresh_dir

MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
MAX_GAP_BYTES, MAX_READ_BYTES = 1 << 16, 1 << 24
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, url string, payload_digest string, archive string, offset long, length long"
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "payload string"
)


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _record_id(page_id) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def record(page_id, url, html: str, digest: str, refers_to, date: str) -> bytes:
    """One uncompressed WARC record: a response, or a revisit of the page ``refers_to``, which has no payload."""
    payload = html.encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url) if url is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _record_id(refers_to) if refers_to is not None else None,
        "WARC-Profile": _PROFILE if refers_to is not None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name: value for name, _, value in (line.partition(": ") for line in lines)}


def parsed(data: bytes) -> tuple:
    """The ``RECORD`` columns of an uncompressed record; raises if the payload does not match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda uri: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")) else None
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return (
        number(fields["WARC-Record-ID"]),
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        number(fields.get("WARC-Refers-To")),
        digest,
        int(_fields(http)["Content-Length"]),
        None if revisit else payload.decode("utf-8"),
    )


def _with_references(pages: DataFrame, min_bytes: int) -> DataFrame:
    """The pages with the digest of their payload and the page that stores it, if that is another one."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = pages.where(F.octet_length("html") >= min_bytes)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    joined = pages.join(stored(shared.select("digest", "holder"), "warc"), "digest", "left")
    other = ~F.col("holder").eqNullSafe(F.col("page_id"))
    return joined.select("page_id", "url", "html", "digest", F.when(other, F.col("holder")).alias("refers_to"))


def write_archives(
    pages: DataFrame, folder: str, min_shared_bytes: int = MIN_SHARED_BYTES, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write a record for each page (``page_id``, ``url``, ``html``) to archives in ``folder``; return their index.

    A NULL page has an empty payload.  Of equal payloads of at least
    ``min_shared_bytes``, the page with the largest id keeps it.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                index = []
                for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                    if out is None or offset >= archive_bytes:
                        if out is not None:
                            out.close()
                        name, offset = f"{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{path}/{name}", compression=None)
                    page_id, refers_to = (None if x is None else int(x) for x in (row.page_id, row.refers_to))
                    data = gzip.compress(record(page_id, row.url, row.html, row.digest, refers_to, date), 4, mtime=0)
                    out.write(data)
                    index.append((page_id, row.url, row.digest, f"{folder}/{name}", offset, len(data)))
                    offset += len(data)
                yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")]).astype({"page_id": "Int64"})
        finally:
            if out is not None:
                out.close()

    return stored(_with_references(pages, min_shared_bytes).mapInPandas(write, INDEX), "warc")


def _ranges(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Sorted index rows, cut where the next record is in another archive, far away or too much for one read."""
    end = rows.offset + rows.length
    start, first = 0, 0
    for k in range(1, len(rows) + 1):
        if (
            k == len(rows)
            or rows.archive.iat[k] != rows.archive.iat[k - 1]
            or rows.offset.iat[k] - end.iat[k - 1] > MAX_GAP_BYTES
            or end.iat[k] - rows.offset.iat[first] > MAX_READ_BYTES
        ):
            yield rows.iloc[start:k]
            start = first = k


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows, each read by its byte range; columns as in ``RECORD``.

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the payload it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _ranges(batch):
                system, path = _file_system(rows.archive.iat[0])
                first = int(rows.offset.iat[0])
                with system.open_input_file(path) as file:
                    data = file.read_at(int(rows.offset.iat[-1] + rows.length.iat[-1]) - first, first)
                spans = zip(rows.offset - first, rows.length, strict=True)
                found = [parsed(gzip.decompress(data[at : at + n])) for at, n in spans]
                frame = pd.DataFrame(found, columns=[c.split()[0] for c in RECORD.split(", ")])
                yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    places = index.select("archive", "offset", "length")
    return places.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset").mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every web page and report what reading the archives back gives."""
    index = write_archives(table(spark, base, "pages"), fresh_dir(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
