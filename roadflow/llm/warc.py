"""Web archives (WARC) with a shared Zstandard dictionary.

An archive begins with a skippable frame that holds the dictionary; each
record follows as a frame of its own, so one record can be read alone. A page
whose payload another page already has becomes a ``revisit`` record, which
names the other and holds no payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.storage import stored

SKIPPABLE_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")


def record_bytes(page_id: int | None, url: str | None, payload_bytes: int, digest: str, date: str,
                 payload: bytes | None, refers_to: int | None) -> bytes:
    """One record; without ``payload`` a revisit of the page ``refers_to``."""
    block = _HTTP.format(payload_bytes).encode() + (payload or b"")
    fields = [("WARC-Type", "revisit" if payload is None else "response"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)))
    if payload is None:
        fields += [("WARC-Profile", REVISIT_PROFILE),
                   ("WARC-Refers-To", f"<urn:page:{'' if refers_to is None else refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record of an archive."""
    magic, size = struct.unpack("<II", archive[:8])
    if magic != SKIPPABLE_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    words = zstandard.ZstdCompressionDict(archive[8:8 + size]) if size else None
    source = io.BytesIO(archive)
    source.seek(8 + size)
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(
        source, read_across_frames=True), 1 << 20)
    while reader.readline():
        fields = {}
        while (line := reader.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            fields[name] = value
        block = reader.read(int(fields["Content-Length"]))
        reader.read(4)
        head, _, payload = block.partition(b"\r\n\r\n")
        fields["Payload-Length"] = head.rpartition(b": ")[2].decode()
        yield fields, payload


def train_dictionary(pages: DataFrame, samples: int = 1000, size: int = 1 << 16) -> bytes:
    """A dictionary from at most about ``samples`` pages, drawn by a hash of their address and text.

    Pages that begin alike count once.

    Too few or too uniform pages give no trained dictionary; then their
    beginnings serve as a plain one.
    """
    n = max(pages.count(), 1)
    draw = F.pmod(F.xxhash64("url", "html"), F.lit(1 << 30)) / float(1 << 30)
    # The beginning of a page is where pages are alike.
    drawn = pages.where((draw < min(1.0, samples / n)) & (F.length("html") > 0)).select(
        F.substring("html", 1, 1 << 14).alias("html")).distinct()
    texts = sorted(record_bytes(0, "", 0, "", "", r["html"].encode(), None) for r in drawn.collect())
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:size]


def write_archives(pages: DataFrame, dictionary: bytes, min_payload: int = 0, archive_bytes: int = 16 << 20,
                   date: str = "1970-01-01T00:00:00Z", level: int = 3) -> DataFrame:
    """Archive all of ``pages`` (page_id, url, html; null html: empty).

    Of pages with equal payloads of at least ``min_payload`` bytes, that with
    the smallest page_id becomes the response (null ids come last; of repeated
    ids, one row) and the others revisit it. Returns a row for each archive:
    ``records`` and ``content``, the bytes of a ``.warc.zst`` file of about
    ``archive_bytes`` before compression. Other columns are left out.
    """
    rows = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html"))
    # Written once, so that both sides of the join see the same row numbers.
    rows = stored(rows.withColumns({"_row": F.monotonically_increasing_id(), "_digest": F.unhex(F.sha1("html")),
                                    "n_bytes": F.octet_length("html")}), "pages")
    rank = F.struct(F.col("page_id").isNull(), F.col("page_id"), F.col("_row"))
    firsts = (rows.where(F.col("n_bytes") >= min_payload).groupBy("_digest").agg(F.min(rank).alias("_first"))
              .select("_digest", F.col("_first._row").alias("_first_row"), F.col("_first.page_id").alias("_first_page")))
    # Only short rows meet by payload, which very many pages may share; the pages themselves are told apart by row.
    repeats = rows.drop("html").join(firsts, "_digest").where(F.col("_first_row") != F.col("_row"))
    fields = ["page_id", "url", "refers_to", "n_bytes", "_digest", "html"]
    records = (rows.join(repeats.select("_row"), "_row", "left_anti").withColumn("refers_to", F.lit(None).cast("bigint"))
               .select(*fields)
               .unionByName(repeats.withColumns({"refers_to": F.col("_first_page"), "html": F.lit(None).cast("string")})
                            .select(*fields)))

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=level, dict_data=words)
        lead = struct.pack("<II", SKIPPABLE_FRAME, len(dictionary)) + dictionary
        frames, held, n = [lead], 0, 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([b"".join(frames)], pa.binary())],
                                              names=["records", "content"])

        for batch in batches:
            for page_id, url, refers_to, n_bytes, digest, html in zip(*batch.columns):
                payload = html.as_py().encode() if html.is_valid else None
                record = record_bytes(page_id.as_py(), url.as_py(), n_bytes.as_py(),
                                      base64.b32encode(digest.as_py()).decode(), date, payload, refers_to.as_py())
                frames.append(compressor.compress(record))
                held, n = held + len(record), n + 1
                if held >= archive_bytes:
                    yield close()
                    frames, held, n = [lead], 0, 0
        if n:
            yield close()

    return records.mapInArrow(archived, "records bigint, content binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for each record in the ``content`` of ``archives``; revisits have a null payload."""
    def number(field: str | None) -> int | None:
        found = field and field.removeprefix("<urn:page:").removesuffix(">")
        return int(found) if found else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def rows(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)

        for batch in batches:
            for content in batch.column(batch.schema.get_field_index("content")):
                held = []
                for fields, payload in read_records(content.as_py()):
                    kind = fields["WARC-Type"]
                    held.append((number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
                                 number(fields.get("WARC-Refers-To")), int(fields["Payload-Length"]),
                                 fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 payload if kind == "response" else None))
                    if len(held) == 500:
                        yield rows(held)
                        held = []
                if held:
                    yield rows(held)

    return archives.select("content").mapInArrow(records, RECORDS)


def save_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each archive as a file into ``folder``, which every executor must have mounted.

    Names follow from the content, so a retried task writes the same files.
    Returns ``path`` and ``records`` of each.
    """
    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = content.as_py()
                path = f"{folder.removeprefix('file://')}/{hashlib.sha1(data).hexdigest()}.warc.zst"
                with open(path, "wb") as file:
                    file.write(data)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())],
                                                 names=["path", "records"])

    return archives.select("records", "content").mapInArrow(save, "path string, records bigint")
