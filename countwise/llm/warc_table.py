"""Web pages as WARC archives, written and read as a table of record chunks.

A payload is cut into chunks, one row each with the record's identifier, the chunk's
number and the SHA-1 of everything up to its end, so no later step holds a whole
record. In the archive each chunk is a segment as WARC 1.1 defines them: the first is
the response record, the others are continuation records. Of equal payloads one is
kept, and the other pages revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.words import as_bytes
from countwise.session import run_dir

CHUNK_BYTES = 1 << 20
_END = b"\r\n\r\n"
_BETWEEN = _END + b"WARC/1.1\r\n"
_CHUNKS = ("record_id string, page_id long, url string, record_type string, refers_to long, chunk_no int, "
           "last boolean, running_digest string, payload_digest string, payload_bytes long, data binary")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32, as WARC headers give it, of a binary or string column."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _base32(digest: hashlib._Hash) -> str:
    return base64.b32encode(digest.digest()).decode()


def _record_start(payload: bytes, start: int, end: int) -> int:
    """Where a record would seem to start if ``payload[start:end]`` were written as a chunk; -1 if nowhere.

    In the archive a blank line stands before and after every chunk, and either can be
    part of what looks like the start of a record.
    """
    edge = len(_BETWEEN)
    first, last = min(end, start + edge), max(start, end - edge)
    found = [(payload.find(_BETWEEN, start, end), len(_END)),
             ((_END + payload[start:first] + (_END if first == end else b"")).find(_BETWEEN), start),
             ((payload[last:end] + _END).find(_BETWEEN), last + len(_END))]
    return min((at + shift for at, shift in found if at >= 0), default=-1)


def _cuts(payload: bytes, size: int) -> list[int]:
    """Where the chunks of ``payload`` end: after ``size`` bytes, or inside whatever looks like a record's start."""
    cuts, start = [], 0
    while start < len(payload) or not cuts:
        end = min(start + size, len(payload))
        looks = _record_start(payload, start, end)
        start = end if looks < 0 else looks + 1  # one byte into the version line
        cuts.append(start)
    return cuts


def chunk_records(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES, least_bytes: int = 0) -> DataFrame:
    """The chunk table of ``pages`` (``page_id``, ``url``, ``html``); a null ``html`` is an empty payload.

    Of equal payloads of at least ``least_bytes``, that of the smallest ``page_id`` is
    the response and the others revisit it with a chunk without data. Smaller payloads
    are always responses, and so are rows that share the smallest id, or have none and
    no other to refer to.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    sized = pages.select("page_id", F.length("html").alias("n"), base32_sha1(F.col("html")).alias("digest"))
    first = (sized.filter(F.col("n") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
             .filter("pages > 1").select("digest", "first_id"))
    named = pages.withColumn("digest", base32_sha1(F.col("html"))).join(first, "digest", "left")
    named = named.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for row in range(batch.num_rows):
                page, url, payload, digest, first_page = (batch[c][row].as_py() for c in (
                    "page_id", "url", "html", "digest", "refers_to"))
                name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page} {digest}')}>"
                kind = "response" if first_page is None else "revisit"
                running, start = hashlib.sha1(), 0
                cuts = _cuts(payload, chunk_bytes)
                if kind == "revisit":
                    running.update(payload)
                    cuts = [0]
                for number, end in enumerate(cuts, 1):
                    data = payload[start:end]
                    running.update(data)
                    rows.append({
                        "record_id": name, "page_id": page, "url": url, "record_type": kind,
                        "refers_to": first_page, "chunk_no": number, "last": number == len(cuts),
                        "running_digest": _base32(running), "payload_digest": digest,
                        "payload_bytes": len(payload), "data": data})
                    start, held = end, held + len(data)
                    if held > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_CHUNKS)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_CHUNKS)

    return named.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(cut, _CHUNKS)


_ARROW_CHUNKS = pa.schema([
    ("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("chunk_no", pa.int32()), ("last", pa.bool_()), ("running_digest", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("data", pa.binary())])


def write_archives(chunks: DataFrame, path: str) -> None:
    """Write a chunk table as compressed WARC files in a new folder."""
    def header(name: str, value: Column | str) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    first, one_line = F.col("chunk_no") == 1, F.regexp_replace("url", r"[\r\n]+", " ")
    headers = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(first, F.col("record_type")).otherwise("continuation")),
        header("WARC-Record-ID", F.when(first, F.col("record_id")).otherwise(
            F.concat(F.lit("<urn:sha1:"), F.sha1(F.concat_ws(" ", "record_id", "chunk_no")), F.lit(">")))),
        header("WARC-Segment-Origin-ID", F.when(~first, F.col("record_id"))),
        header("WARC-Segment-Number", F.when(~first | ~F.col("last"), F.col("chunk_no"))),
        header("WARC-Segment-Total-Length", F.when(~first & F.col("last"), F.col("payload_bytes"))),
        header("WARC-Target-URI", F.when(first, one_line)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        header("X-Running-Digest", F.concat(F.lit("sha1:"), "running_digest")),
        header("X-Payload-Length", "payload_bytes"),
        header("X-Page-ID", "page_id"),
        header("X-Refers-To-Page-ID", "refers_to"),
        header("Content-Length", F.length("data")), F.lit("\r\n"))
    # A binary value keeps its bytes as a string, whatever they are.
    rows = chunks.select(F.concat(headers.cast("binary"), F.col("data")).cast("string").alias("value"))
    rows.write.option("lineSep", _END.decode()).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives in ``path``, without URLs."""
    lines = spark.read.option("lineSep", _BETWEEN.decode()).text(path)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in as_bytes(batch["value"]):
                head, _, rest = record.removeprefix(b"WARC/1.1\r\n").partition(_END)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                number = int(fields.get("WARC-Segment-Number", 1))
                page, refers = fields.get("X-Page-ID"), fields.get("X-Refers-To-Page-ID")
                rows.append({
                    "record_id": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
                    "page_id": page and int(page), "url": fields.get("WARC-Target-URI"),
                    "record_type": fields["WARC-Type"], "refers_to": refers and int(refers), "chunk_no": number,
                    "last": "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields,
                    "running_digest": fields["X-Running-Digest"][5:], "payload_digest": fields["WARC-Payload-Digest"][5:],
                    "payload_bytes": int(fields["X-Payload-Length"]), "data": rest[: int(fields["Content-Length"])]})
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_CHUNKS)

    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, _CHUNKS)


def digest_records(chunks: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of each record, from its data.

    Records of several chunks stream through one running SHA-1 each, chunk by chunk.
    Revisits have no data and state the length and digest of what they refer to. A
    chunk that doesn't continue its record or has another digest than it states is an error.
    """
    whole = (F.col("chunk_no") == 1) & F.col("last")
    revisit = F.col("record_type") == "revisit"
    short = chunks.filter(whole).select(
        "page_id", F.when(revisit, F.col("payload_bytes")).otherwise(F.length("data")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(base32_sha1(F.col("data"))).alias("payload_digest"),
        "record_type", "refers_to")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, number, size, digest = None, 0, 0, hashlib.sha1()
        for batch in batches:
            for row in range(batch.num_rows):
                record, chunk, last, page, stated, data = (batch[c][row].as_py() for c in (
                    "record_id", "chunk_no", "last", "page_id", "running_digest", "data"))
                if record != name:
                    name, number, size, digest = record, 0, 0, hashlib.sha1()
                if chunk == number + 1:
                    digest.update(data)
                    number, size = chunk, size + len(data)
                elif chunk != number:
                    raise ValueError(f"{record} lacks the chunk before {chunk}")
                if _base32(digest) != stated:
                    raise ValueError(f"chunk {chunk} of {record} has another digest than it states")
                if last:  # once for each equal record
                    yield pa.RecordBatch.from_pylist([{"page_id": page, "payload_bytes": size,
                                                       "payload_digest": stated}], schema=_ARROW_DIGESTS)

    long = (chunks.filter(~whole).select("record_id", "chunk_no", "last", "page_id", "running_digest", "data")
            .repartition("record_id").sortWithinPartitions("record_id", "chunk_no")
            .mapInArrow(follow, "page_id long, payload_bytes long, payload_digest string")
            .select("*", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")))
    return short.union(long)


_ARROW_DIGESTS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, then read size, digest and kind of each record back."""
    path = run_dir(spark, "archives")
    write_archives(chunk_records(spark.read.parquet(f"{tables}/pages.parquet")), path)
    return digest_records(read_archives(spark, path))
