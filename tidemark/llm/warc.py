"""Web archives (WARC): writing pages, splitting whole-file gzip streams, and reading records by offset.

Archives are often compressed as one gzip stream, which can only be read from
the start.  ``split_members`` inflates each such file once, front to back and
with one record in memory at a time, writes every record as a gzip member of its
own, and lists each member's offset.  A reader can then fetch single records.

All files are read and written by Spark itself, so any storage that Spark
reaches will do, and a lost task leaves nothing behind.  Spark's text format
carries the bytes: a record's closing blank lines serve as the line end of a
whole-file stream, and a gzip member's last byte (the top byte of its length,
0 below 16 MB) as the line end of an archive with one member per record.  Larger
records are followed by an empty member, whose last byte is 0 as well.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.sources.tables import checked_broadcast

END = "\r\n\r\n"
LEVEL = 1
#: Payloads shorter than this are always stored.
LEAST_REVISIT = 1000
#: Bytes after which a new archive begins; reading holds one archive in memory.
ARCHIVE_BYTES = 128 << 20
#: Most records whose places are sent to every executor when archives are read.
MOST_BROADCAST = 1_000_000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END


def page_records(pages: DataFrame, fetched: str) -> DataFrame:
    """One WARC record per page as text in column ``value``, without the closing blank lines.

    ``pages`` needs a unique page_id, url and html (null counts as empty).  Pages
    without an id are responses of their own.  Of
    pages with equal payloads of ``LEAST_REVISIT`` bytes or more, the one with the
    largest page_id is a response, and the others are revisits of it without a
    payload.  ``fetched`` is the capture time to record, as ``YYYY-MM-DDThh:mm:ssZ``.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    sized = pages.select("page_id", F.octet_length(html).cast("long").alias("bytes"), F.sha1(html).alias("digest"))
    revisits = sized.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest", "bytes").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = sized.join(revisits, ["digest", "bytes"]).where("page_id <> refers_to").select("page_id", "refers_to")
    revisits = checked_broadcast(materialize(revisits))
    rows = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"), F.sha1(html).alias(
        "digest")).join(revisits, "page_id", "left")
    again = F.col("refers_to").isNotNull()
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")

    def line(name: str, *value) -> Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        line("WARC-Date", F.lit(fetched)), line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        F.when(again, F.concat(line("WARC-Refers-To", F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
                               line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
               ).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), (F.when(again, 0).otherwise(F.col("bytes")) + len(_HTTP)).cast("string"), F.lit(END))
    return rows.select(F.concat(head, F.lit(_HTTP), F.when(again, "").otherwise(F.col("html"))).alias("value"))


def write_whole_files(records: DataFrame, path: str) -> None:
    """Write records as WARC files that are one gzip stream each."""
    records.write.option("lineSep", END).option("compression", "gzip").option(
        "zlib.compress.level", "BEST_SPEED").text(path)


def records_of(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream, given as the pieces between blank lines, into records by their Content-Length."""
    buffer, needed = bytearray(), 0
    for piece in pieces:
        buffer += piece
        buffer += b"\r\n\r\n"
        while len(buffer) >= max(needed, 1):
            if not needed:
                head = buffer.find(b"\r\n\r\n")
                if head < 0:
                    break
                lines = bytes(buffer[:head]).lower().split(b"\r\n")
                length = next((int(x[15:]) for x in lines if x.startswith(b"content-length:")), None)
                if length is None:  # stray blank lines between records
                    del buffer[:head + 4]
                    continue
                needed = head + 4 + length + 4
                continue
            yield bytes(buffer[:needed])
            del buffer[:needed]
            needed = 0


def _member_rows(archive_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def members(pieces: Iterator[bytes], name: str) -> Iterator[dict]:
            archive = number = offset = 0
            for record in records_of(pieces):
                data = gzip.compress(record, LEVEL, mtime=0)
                if data[-1]:
                    data += gzip.compress(b"", LEVEL, mtime=0)
                if offset and offset + len(data) > archive_bytes:
                    archive, number, offset = archive + 1, 0, 0
                yield {"archive": f"{name}-{archive:05d}", "number": number, "offset": offset, "length": len(data), "member": data[:-1]}
                number, offset = number + 1, offset + len(data)

        def lines() -> Iterator[tuple[str, bytes]]:
            for batch in batches:
                for name, value in zip(batch.column("archive"), batch.column("value")):
                    yield name.as_py(), value.as_py()

        source = lines()
        following = next(source, None)

        def one_file(name: str) -> Iterator[bytes]:
            nonlocal following
            while following and following[0] == name:
                yield following[1]
                following = next(source, None)

        while following:
            name = following[0]
            for row in members(one_file(name), name):
                rows.append(row)
                size += row["length"]
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, _MEMBERS)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _MEMBERS)
    return run


_MEMBERS = pa.schema([("archive", pa.string()), ("number", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()),
                      ("member", pa.binary())])


def split_members(source: str, target: str, spark, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Rewrite the gzip WARC files in ``source`` with one gzip member per record.

    ``target`` gets ``records/archive=<name>-<number>/`` with one file each, as many
    for a source file as ``archive_bytes`` asks for, and the table ``index`` with archive, number, offset and length of every
    record.  Each file is handled by one task, since its stream has one start.
    """
    lines = spark.read.option("lineSep", END).text(source).select(
        F.regexp_extract("_metadata.file_name", r"^(.*?)(?:\.(?:txt|warc))*(?:\.gz)?$", 1).alias("archive"),
        F.col("value").cast("binary").alias("value"))
    members = materialize(lines.mapInArrow(
        _member_rows(archive_bytes), "archive string, number long, offset long, length long, member binary"))
    members.sortWithinPartitions("archive", "number").select(
        "archive", F.col("member").cast("string").alias("value")).write.partitionBy("archive").option(
        "lineSep", "\0").option("compression", "none").text(f"{target}/records")
    members.drop("member").write.parquet(f"{target}/index")


def _header(block: bytes, name: bytes) -> str | None:
    at = block.find(b"\r\n" + name + b": ")
    return None if at < 0 else block[at + len(name) + 4:block.index(b"\r\n", at + 2)].decode()


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, places in zip(batch.column("content"), batch.column("places")):
            data, rows = memoryview(content.as_buffer()), []
            for place in places.as_py():
                record = zlib.decompress(data[place["offset"]:place["offset"] + place["length"]], 31)
                head, _, block = record[:-4].partition(b"\r\n\r\n")
                payload = block.partition(b"\r\n\r\n")[2]
                page = _header(head, b"WARC-Record-ID")[10:-1]
                kind, refers = _header(head, b"WARC-Type"), _header(head, b"WARC-Refers-To")
                digest = _header(head, b"WARC-Payload-Digest").removeprefix("sha1:")
                if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record {_header(head, b'WARC-Record-ID')}")
                rows.append({
                    "page_id": int(page) if page else None, "url": _header(head, b"WARC-Target-URI"),
                    "record_type": kind, "payload_bytes": int(_header(head, b"X-Payload-Length")), "payload_digest": digest,
                    "refers_to": refers and int(refers[10:-1]), "payload": payload if kind == "response" else None})
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)


_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_records(target: str, spark) -> DataFrame:
    """Records of the archives that ``split_members`` wrote, each fetched by its offset and checked by its digest.

    Returns page_id, url, record_type, payload_bytes, payload_digest, refers_to
    and payload (null for revisits).  An archive is held in memory while it is read.
    """
    columns = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
               "refers_to long, payload binary")
    index = spark.read.schema("archive string, number long, offset long, length long").parquet(f"{target}/index")
    if index.isEmpty():
        return spark.createDataFrame([], columns)
    places = index.groupBy("archive").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    if index.count() <= MOST_BROADCAST:  # 16 bytes each; beyond that, the archives meet their index in a shuffle
        places = F.broadcast(places)
    files = spark.read.format("binaryFile").load(f"{target}/records").select(F.col("archive").cast("string"), "content")
    return files.join(places, "archive").select("content", "places").mapInArrow(
        _read_rows, columns)
