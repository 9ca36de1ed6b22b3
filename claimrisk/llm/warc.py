"""Writing pages as WARC archives, the same bytes on every run, and reading them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.functions.ordered import running_totals

#: Successive ids that always share a range of ids.
ID_BLOCK = 1024
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(url: str | None) -> str:
    """A URL as a header value: control characters and spaces are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with fresh headers and digests, compressed on its own.

    A revisit has the HTTP headers of its page, with the length of the payload, but not the payload.
    """
    block = _HTTP % len(payload)
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
               ("WARC-Date", date), ("WARC-Target-URI", _one_line(url)), ("Content-Type", "application/http;msgtype=response"),
               ("WARC-Payload-Digest", f"sha1:{digest(payload)}")]
    if refers_to is None:
        block += payload
    else:
        headers += [("WARC-Profile", _SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    headers += [("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive; fails if a block doesn't match its digest."""
    at, step = 0, 1 << 16
    while at < len(data):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(data[at:at + step]))
            at += step
        at = min(at, len(data)) - len(member.unused_data)
        text = b"".join(parts)
        head, _, rest = text.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[:int(headers["Content-Length"])]
        if headers["WARC-Block-Digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield headers, block


def _first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(id, refers_to) for each page whose payload an earlier page has."""
    keys = pages.select("id", F.sha1("payload").alias("sha"), F.octet_length("payload").alias("n")).where(
        F.col("n") >= least_bytes)
    repeated = keys.groupBy("sha", "n").agg(F.min("id").alias("refers_to"), F.max("id").alias("last")).where(
        "refers_to < last")
    return keys.join(repeated, ["sha", "n"]).where("id > refers_to").select("id", "refers_to")


def _shards(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """(block, shard): blocks of ids in order, dealt to shards by the exact bytes of all blocks before them."""
    sizes = pages.groupBy(F.floor(F.col("id") / ID_BLOCK).alias("block")).agg(
        F.sum(F.octet_length("payload") + F.lit(512)).alias("bytes"))
    before = F.col("cum_bytes") - F.col("bytes")
    return running_totals(sizes, [], "block", ["bytes"]).select("block", F.floor(before / shard_bytes).alias("shard"))


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               least_revisit_bytes: int = 0, file_bytes: int = 64 << 20, shard_bytes: int = 64 << 20,
               date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into ``folder``, sorted by id, and return the manifest.

    - Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the
      smallest id is a response and the others revisit it.
    - Ids are divided into ranges of about ``shard_bytes`` bytes by exact totals. Each range starts a new file, and so
      does a range whose file has ``file_bytes`` compressed bytes. So equal pages give equal files on any cluster.
    - A file gets its name when it is complete; until then it has a temporary one. A repeated task writes the
      same bytes under the same name. The manifest (file, records, bytes, sha1) is written last, and readers
      open only the files that it lists.

    ``folder`` is a URI that the executors can write to by pyarrow's file systems. Null html is an empty payload and
    a null url an empty one. Rows with a null id can't be named and are left out, and of rows that repeat an
    id with the same payload, each becomes a record. Other columns are ignored.
    """
    spark = pages.sparkSession
    own = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                       F.coalesce(F.encode(F.col(html_col).cast("string"), "UTF-8"), F.lit(b"")).alias("payload")
                       ).where("id is not null")
    # a page's reference travels as a row of its own and meets the page by sorting, so pages are shuffled once
    references = _first_copies(own, least_revisit_bytes).distinct().select(
        "id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "refers_to")
    rows = own.withColumn("refers_to", F.lit(None).cast("long")).union(references)
    shards = _shards(own, shard_bytes)
    ordered = rows.withColumn("block", F.floor(F.col("id") / ID_BLOCK)).join(shards, "block").select(*rows.columns, "shard").repartition(
        "shard").sortWithinPartitions("shard", "id", F.col("refers_to").isNull(), "url", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        part, number, done, out = None, 0, [], None
        refers: tuple[int, int] | None = None

        def close() -> None:
            nonlocal number, out
            out.close()
            final = f"part-{part:05d}-{number:05d}.warc.gz"
            system.move(f"{root}/{temporary}", f"{root}/{final}")
            done.append((final, records, size, sha.hexdigest()))
            number, out = number + 1, None

        for batch in batches:
            for page, url, payload, reference, shard in zip(*(c.to_pylist() for c in batch.columns)):
                if shard != part:
                    if out is not None:
                        close()
                    part, number = shard, 0
                if payload is None:
                    refers = page, reference
                    continue
                if out is None:
                    temporary, records, size, sha = f".{uuid.uuid4().hex}.tmp", 0, 0, hashlib.sha1()
                    out = system.open_output_stream(f"{root}/{temporary}", compression=None)
                data = record(page, url, payload, refers[1] if refers and refers[0] == page else None, date)
                out.write(data)
                sha.update(data)
                records, size = records + 1, size + len(data)
                if size >= file_bytes:
                    close()
        if out is not None:
            close()
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("file", "records", "bytes", "sha1"), d)) for d in done],
            schema=pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha1", pa.string())]))

    written = ordered.mapInArrow(write, "file string, records long, bytes long, sha1 string")
    written.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that the manifest of ``folder`` lists.

    Returns page_id, url, payload (null for revisits), payload_bytes, payload_digest, record_type
    and refers_to. The length and digest are those of the whole payload for revisits too.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, sha in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_input_stream(f"{root}/{name}", compression=None) as source:
                    data = source.read()
                if hashlib.sha1(data).hexdigest() != sha:
                    raise ValueError(f"{name} isn't the file of the manifest")
                rows: list[tuple] = []
                for headers, block in read_records(data):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, other = headers["WARC-Type"], headers.get("WARC-Refers-To")
                    rows.append((int(headers["WARC-Record-ID"][10:-1]), headers["WARC-Target-URI"],
                                 payload if kind == "response" else None, int(http.rsplit(b" ", 1)[1]),
                                 headers["WARC-Payload-Digest"].removeprefix("sha1:"), kind,
                                 int(other[10:-1]) if other else None))
                    if len(rows) == 1000:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)

    files = spark.read.parquet(f"{folder}/manifest").select("file", "sha1")
    return files.repartition("file").mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)
