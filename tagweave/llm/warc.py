"""WARC archives of web pages: a deterministic, sharded writer, and a reader.

Pages are sorted by id and cut into shards of equal record numbers by their
rank, so the files don't depend on how Spark deals out the rows.  A task writes each
file under a temporary name and moves it once it is complete; the manifest,
written last, lists the files that count.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tagweave.llm.rows import ROW, row_key
from tagweave.llm.wordscan import slices
from tagweave.session import ship_package, staged

#: Payloads below this many bytes are always stored in full.
SMALL_PAYLOAD = 100

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(page_id: object, url: str | None, payload: bytes | None, payload_digest: str, payload_bytes: int,
                refers_to: object, date: str) -> bytes:
    """One compressed record with fresh headers and digests; a revisit (refers_to is set) leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Payload-Digest": f"sha256:{payload_digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": _PROFILE if refers_to is not None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a file of gzip members."""
    at = 0
    while at < len(archive):
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            chunk = archive[at: at + (1 << 16)]
            if not chunk:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(chunk))
            at += len(chunk) - len(member.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]


def _ranked(pages: DataFrame) -> DataFrame:
    """(_row, refers_to, rank) of every page; rank counts pages in the order of their ids."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    narrow = pages.select(ROW, "page_id", F.unhex(F.sha2(payload, 256)).alias("digest"), F.octet_length(payload).alias("n")).dropDuplicates([ROW])
    first = (narrow.where(F.col("n") >= SMALL_PAYLOAD).groupBy("digest")
             .agg(F.min("page_id").alias("response")))
    marked = narrow.join(first, "digest", "left").select(
        ROW, "page_id", F.when((F.col("n") >= SMALL_PAYLOAD) & (F.col("page_id") != F.col("response")),
                               F.col("response")).alias("refers_to"))
    in_order = staged(marked.repartitionByRange("page_id").sortWithinPartitions("page_id", ROW)
                      .withColumn("at", F.monotonically_increasing_id()), "warc-order")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes, begins, total = in_order.groupBy(part.alias("part")).count().orderBy("part").collect(), [], 0
    for row in sizes:  # one row per sorted partition
        begins.append((row["part"], total))
        total += row["count"]
    offsets = pages.sparkSession.createDataFrame(begins, "part long, begin long")
    return (in_order.withColumn("part", part).join(F.broadcast(offsets), "part")
            .select(ROW, "refers_to", (F.col("begin") + place).alias("rank")))


def write_warc(pages: DataFrame, folder: str, shard_records: int = 20_000, file_bytes: int = 32 << 20,
               date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html) below ``folder``; returns the manifest: file, records, bytes, sha256.

    Of pages with equal payloads of SMALL_PAYLOAD bytes or more, the one with
    the smallest id is stored and the others refer to it.  A file ends once
    it has ``file_bytes`` compressed bytes.  A null html is empty; a null url
    leaves out its header; repeated rows give one record.  folder: a URI that all workers can write to.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select("page_id", "url", "html", row_key("page_id", "html").alias(ROW))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every page as a response record, so that only compressed payloads are sorted."""
        for part in slices(batches, "html"):
            payloads = [(html.as_py() or "").encode() for html in part["html"]]
            digests = [hashlib.sha256(p).hexdigest() for p in payloads]
            members = [warc_record(page_id.as_py(), url.as_py(), p, d, len(p), None, date) for page_id, url, p, d
                       in zip(part["page_id"], part["url"], payloads, digests, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], part[ROW], pa.array(digests), pa.array([len(p) for p in payloads], pa.int64()),
                 pa.array(members, pa.binary())], names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        shard = number = records = size = 0
        out = None

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal out
            if out is not None:
                out.close()
                out = None
                store.move(temporary, f"{path}/{name}")
                yield pa.RecordBatch.from_pylist(
                    [{"file": name, "records": records, "bytes": size, "sha256": digest.hexdigest()}])

        for batch in batches:
            for page_id, url, payload_digest, n, member, refers_to, of_shard in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                if of_shard != shard or size >= file_bytes:
                    yield from close()
                    number = number + 1 if of_shard == shard else 0
                    shard = of_shard
                if out is None:
                    name = f"pages-{shard:06d}-{number:04d}.warc.gz"
                    temporary = f"{path}/_temporary/{name}.{uuid.uuid4().hex}"
                    out, digest, records, size = store.open_output_stream(temporary, compression=None), hashlib.sha256(), 0, 0
                if refers_to is not None:
                    member = warc_record(page_id, url, None, payload_digest, n, refers_to, date)
                out.write(member)
                digest.update(member)
                records, size = records + 1, size + len(member)
        yield from close()

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{path}/_temporary", recursive=True)
    names = ["page_id", "url", ROW, "digest", "n", "member"]
    fields = [StructField("digest", StringType()), StructField("n", LongType()), StructField("member", BinaryType())]
    compressed = pages.mapInArrow(compress, StructType([*(pages.schema[c] for c in names[:3]), *fields]))
    placed = compressed.dropDuplicates([ROW]).join(_ranked(pages), ROW).withColumn("shard", F.floor(F.col("rank") / shard_records))
    written = (placed.repartition("shard").sortWithinPartitions("shard", "rank")
               .select("page_id", "url", "digest", "n", "member", "refers_to", "shard")
               .mapInArrow(write, "file string, records long, bytes long, sha256 string"))
    written.write.json(f"{folder}/manifest")
    return spark.read.schema(written.schema).json(f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload) of all records in the manifest.

    Ids are strings.  Digests and sizes are those of the payloads read; a payload that differs from its headers
    raises an error.  A revisit has the digest and size of the payload it refers to, but a null payload, and
    raises an error if the archive lacks that payload.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in read_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = headers["WARC-Type"] == "response"
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    if response and (hashlib.sha256(payload).hexdigest(), len(payload)) != (digest, size):
                        raise ValueError(f"the payload of {headers['WARC-Record-ID']} differs from its headers")
                    rows.append({
                        "page_id": headers["WARC-Record-ID"][10:-1], "url": headers.get("WARC-Target-URI"),
                        "record_type": headers["WARC-Type"],
                        "refers_to": headers["WARC-Refers-To"][10:-1] if not response else None,
                        "payload_digest": digest, "payload_bytes": size,
                        "payload": payload if response else None})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    ship_package(spark)
    text = pa.string()
    schema = pa.schema([("page_id", text), ("url", text), ("record_type", text), ("refers_to", text),
                        ("payload_digest", text), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    manifest = spark.read.schema("file string").json(f"{folder}/manifest")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    records = (files.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(manifest, "file", "left_semi")
               .select("content").mapInArrow(parse, "page_id string, url string, record_type string, refers_to string, "
                                                    "payload_digest string, payload_bytes long, payload binary"))
    stored = records.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= SMALL_PAYLOAD)).select(
        F.col("page_id").alias("origin"), F.col("payload_digest").alias("payload_digest"), F.col("payload_bytes").alias("stored"))
    missing = F.raise_error(F.concat(F.lit("no such payload for the revisit of page "), "page_id"))
    # Responses join themselves, as a null key would bring them all into one task.
    return (records.withColumn("origin", F.coalesce("refers_to", "page_id"))
            .join(stored, ["origin", "payload_digest"], "left")
            .withColumn("payload_bytes", F.when(F.col("refers_to").isNull(), F.col("payload_bytes"))
                        .when(F.col("stored") == F.col("payload_bytes"), F.col("stored")).otherwise(missing))
            .select(*records.columns))
