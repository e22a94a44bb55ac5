"""WARC archives with a Zstandard dictionary, written and read by Spark.

An archive is one file of Zstandard frames: first a skippable frame with the
dictionary built from the archive's own records, then one frame for each
record. Spark's text writer stores the frames, so any file system that Spark
reaches will do and a lost task is simply repeated; what it puts between rows is
an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.jobs.tables import written

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "P*M\x18\0\0\0\0"
SAMPLE_BYTES, DICTIONARY_BYTES = 8 << 20, 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(record_id: str, uri: str | None, date: str, payload: bytes | None, size: int, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: the response with its payload, or a revisit with the response's HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(uri or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _archive(date: str, level: int):
    """A partition's records as the frames of one archive."""

    def frames(records: Iterator[bytes]) -> Iterator[bytes]:
        sample, size = [], 0
        for record in records:
            sample.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        parts = [x[at : at + (1 << 16)] for x in sample for at in range(0, len(x), 1 << 16)]  # long records teach by parts
        try:
            dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), parts, k=200, d=8)
        except (zstandard.ZstdError, ValueError):  # too few records to learn from: the format allows archives without a dictionary
            dictionary = None
        if dictionary:
            data = dictionary.as_bytes()
            yield DICTIONARY_FRAME + len(data).to_bytes(4, "little") + data
        packer = zstandard.ZstdCompressor(level, dict_data=dictionary, write_checksum=True)
        yield from map(packer.compress, sample)
        sample.clear()
        yield from map(packer.compress, records)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("record_id", "uri", "payload", "payload_bytes", "payload_digest", "refers_to")
        rows = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*(batch.column(n) for n in names), strict=True))
        for frame in frames(_record(i, uri, date, payload, size, digest, ref) for i, uri, payload, size, digest, ref in rows):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    return write


def with_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``records`` (record_key, payload, ...) with payload_bytes, payload_digest (SHA-1) and ``original``.

    Of records with equal payloads of at least ``min_bytes``, the one with the
    largest record_key keeps its payload; ``original`` is its key in the others
    and null in all else. Rows that repeat the largest key all keep theirs.
    Input columns with the names of the added ones are replaced.
    """
    sized = (records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
             .withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_digest", F.sha1("payload")))
    long_one = F.col("payload_bytes") >= min_bytes
    copies = (sized.where(long_one).groupBy("payload_digest").agg(F.max("record_key").alias("largest"), F.count("*").alias("n"))
              .where("n > 1").select("payload_digest", "largest"))
    copies = written(records.sparkSession, copies, "equal_payloads")
    largest = F.col("copies.largest")
    joined = sized.alias("records").join(copies.alias("copies"), long_one & (F.col("records.payload_digest") == F.col("copies.payload_digest")), "left")
    return joined.select(*[F.col(f"records.`{c}`") for c in sized.columns if c != "original"],
                         F.when(~F.col("records.record_key").eqNullSafe(largest), largest).alias("original"))


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", level: int = 3) -> str:
    """Write ``records`` as ``.warc.zst`` archives under ``path``, one for each partition that has rows.

    Columns: record_id (a URI), uri, payload (binary), payload_bytes,
    payload_digest (hexadecimal SHA-1) and refers_to (the record_id of the response
    that a revisit stands for, or null). ``date`` is every record's date.
    """
    frames = records.select("record_id", "uri", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                            "payload_bytes", "payload_digest", "refers_to").mapInArrow(_archive(date, level), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).text(path)
    spark = records.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):  # the writer names its files .txt
        name = status.getPath().getName()
        if name.startswith("part-"):
            files.rename(status.getPath(), spark._jvm.org.apache.hadoop.fs.Path(folder, name.removesuffix(".txt") + ".warc.zst"))
    return path


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record."""
    dictionary = None
    if archive[:4] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + int.from_bytes(archive[4:8], "little")])
    raw = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(archive), read_across_frames=True)
    stream = io.BufferedReader(raw, 1 << 20)
    while stream.readline():
        head = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            head[name.lower()] = value.strip()
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        yield head, block


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def row(head: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length:")[2])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        response = head["warc-type"] == "response"
        if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {head['warc-record-id']}")
        return {"record_id": head["warc-record-id"][1:-1], "uri": head["warc-target-uri"], "record_type": head["warc-type"],
                "refers_to": head["warc-refers-to"][1:-1] if "warc-refers-to" in head else None,
                "payload": payload if response else None, "payload_bytes": size, "payload_digest": digest}

    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for head, block in _records(content.as_py()):
                rows.append(row(head, block))
                size += len(block)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``, each response checked against its digest; a revisit's payload is null.

    Returns record_id, uri, record_type, refers_to, payload, payload_bytes and payload_digest.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    return files.select("content").mapInArrow(
        _read, "record_id string, uri string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string")
