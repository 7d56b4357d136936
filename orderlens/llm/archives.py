"""WARC archives with one Zstandard dictionary per file.

Each task writes archives of bounded size. An archive's dictionary is built
from its own records, stored in a leading skippable frame, and every record is
then a frame of its own, so readers can start at any record. Pages whose
payload is archived already become revisit records that refer to it.

Archives go to a new folder in the session's shared storage. Names are unique
to each attempt of a task, and only the manifest says which archives count, so
a repeated task leaves at most an unused file behind.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import map_rows
from orderlens.session import cut_lineage, shared_dir

ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
SKIPPABLE = 0x184D2A5D
CRLF = b"\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A WARC record; a revisit keeps the payload's HTTP headers and leaves out its bytes."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = [b"WARC/1.1", *(f"{name}: {value}".encode() for name, value in headers.items())]
    return CRLF.join([*lines, b"", block]) + CRLF * 2


def compressed(records: list[bytes], level: int = 3) -> Iterator[bytes]:
    """Frames of an archive: the dictionary in a skippable frame, then each record by itself."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    sample = records[::step]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:  # too few or too small records to learn from
        trained = zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES] or b"WARC/1.1",
                                                dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = trained.as_bytes()
    yield SKIPPABLE.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content
    compressor = zstandard.ZstdCompressor(level=level, dict_data=trained)
    yield from map(compressor.compress, records)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive."""
    if int.from_bytes(content[:4], "little") != SKIPPABLE:
        raise ValueError("the archive has no leading dictionary")
    at = 8 + int.from_bytes(content[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:at]))
    rest = memoryview(content)[at:]
    while rest:
        frame = reader.decompressobj()
        data = frame.decompress(rest)
        rest = rest[len(rest) - len(frame.unused_data):]
        head, block = data.split(CRLF * 2, 1)
        yield dict(line.decode().split(": ", 1) for line in head.split(CRLF)[1:]), block[:-4]


def write_archives(pages: DataFrame, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 100) -> DataFrame:
    """Archive every row of ``pages`` (``page_id, url, html``); gives the manifest ``path, records, bytes``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    smallest ``page_id`` is a response and the others are revisits. A null
    ``html`` is an empty payload. A null ``url`` is written as ``about:blank``. Rows without
    ``page_id``, and repeats of the response's own row, are always responses.
    An empty table gives no archives. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = pages.where((F.length("payload") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only ids and digests meet by digest, where copies pile up; payloads move by page, which is even.
    revisits = large.join(firsts, "digest").where("page_id != refers_to").distinct()
    planned = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")
    folder = f"{shared_dir(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    place = folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "file://", 1)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(place)
        store.create_dir(base, recursive=True)

        def close(records: list[bytes]) -> pd.DataFrame:
            name = f"{base}/pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(name) as out:
                size = sum(map(out.write, compressed(records)))
            return pd.DataFrame({"path": [name], "records": [len(records)], "bytes": [size]})

        records, held = [], 0
        for batch in batches:
            for page_id, url, body, digest, refers_to in batch.itertuples(index=False):
                records.append(record(page_id, url, bytes(body), digest, refers_to, date))
                held += len(records[-1])
                if held >= ARCHIVE_BYTES:
                    yield close(records)
                    records, held = [], 0
        if records:
            yield close(records)

    manifest = map_rows(planned, write, "path string, records long, bytes long")
    return cut_lineage(manifest.withColumn("folder", F.lit(place)), "manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``.

    Response payloads are hashed anew, and a mismatch with the stored digest is
    an error. Revisits have a null ``payload``, with their size and digest from the headers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
        for batch in batches:
            for path, folder in zip(batch["path"], batch["folder"]):
                with fs.FileSystem.from_uri(folder)[0].open_input_stream(path) as file:
                    content = file.read()
                rows = []
                for headers, block in read_records(content):
                    http, body = block.split(CRLF * 2, 1)
                    kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    if kind == "response" and (len(body) != size or hashlib.sha256(body).hexdigest() != digest):
                        raise ValueError(f"{headers['WARC-Record-ID']} in {path} is damaged")
                    rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size, digest, kind,
                                 number(headers.get("WARC-Refers-To")), body if kind == "response" else None))
                table = pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                yield table.assign(**{c: pd.Series([row[at] for row in rows], dtype="object") for c, at in (("page_id", 0), ("refers_to", 5))})

    files = manifest.select("path", "folder")
    spread = files.repartition(max(1, min(files.count(), 10_000)), "path")
    return map_rows(spread, read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to long, payload binary")
