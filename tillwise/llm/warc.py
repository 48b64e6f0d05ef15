"""Read and write WARC archives with payload deduplication.

A capture is a row with a ``page_id``, ``url``, ``date``, ``http_head``, ``payload_digest`` and
``payload``. One capture per digest is stored as a response. The others become revisit records,
which reference that response and have no payload. Both writing and resolving revisits shuffle
headers by digest; payloads are never copied to duplicate records.
"""

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.columns import let, coalesce_empty
from tillwise.llm.lookups import skew_join
from tillwise.llm.warc_format import format_record, parse_archive
from tillwise.runtime.concurrency import map_concurrently
from tillwise.runtime.files import HadoopFileSystem
from tillwise.runtime.scratch import materialize

RECORDS_PER_ARCHIVE = 10_000
BATCH_BYTES = 4 << 20
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "error": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_CONTENT_COLUMNS = ("http_head", "payload")
# Spark's base-32 alphabet and the RFC 4648 alphabet.
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert each page's ``html`` (empty if null) to a UTF-8 capture, dated now by default."""
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    payload = coalesce_empty("html").cast("binary")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        "page_id",
        "url",
        F.lit(timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        F.format_string(header_template, F.length(payload))
        .cast("binary")
        .alias("http_head"),
        let(F.sha1(payload), _hex_to_base32).alias("payload_digest"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    output_dir: str,
    min_payload_bytes: int = 0,
    compression_level: int = 4,
) -> None:
    """Write one record per capture, with fresh headers, to ``*.warc.gz`` in a new ``output_dir``.

    Among duplicate payloads, the capture with the largest ``page_id`` becomes the response. Null
    ids sort lowest, and exactly one row is chosen among ties or duplicate rows. Payloads under
    ``min_payload_bytes`` are always responses. A capture without a payload remains a revisit and
    references a matching response in the output, if any. Empty input produces no records.

    Whitespace, control characters and angle brackets in URLs are percent-encoded, and a null or
    empty URL reads back as null. Each record is a separate gzip member, as indexers expect.
    """
    is_small = F.length("payload") < min_payload_bytes
    headers = materialize(
        captures.select(
            _generate_record_id().alias("record_id"),
            "page_id",
            "url",
            "date",
            "http_head",
            "payload_digest",
            F.isnotnull("payload").alias("has_payload"),
            F.when(is_small, F.col("payload")).alias("payload"),
        )
    )
    resolved = _join_original_records(headers, F.col("has_payload")).drop("has_payload")
    is_original = F.col("record_id").eqNullSafe(F.col("original.record_id"))
    is_revisit = F.isnull("payload") & ~is_original
    resolved = materialize(
        resolved.withColumns(
            {
                "needs_payload": F.isnull("payload") & is_original,
                "original": F.when(is_revisit, F.col("original")),
            }
        )
    )
    payloads = captures.where(~is_small).select("payload_digest", "payload")
    originals = (
        resolved.where("needs_payload")
        .drop("payload")
        .join(payloads.dropDuplicates(["payload_digest"]), "payload_digest")
    )
    records = originals.unionByName(resolved.where("NOT needs_payload"))
    _write_gzip_members(records, output_dir, compression_level)


def read_archives(
    spark: SparkSession, input_dir: str, content: bool = True
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in ``input_dir``, returning one row per record.

    If ``content`` is false, HTTP headers and payloads are dropped inside the reading task. A
    corrupt archive yields the records before the corruption, followed by one ``error`` row. Each
    task loads one raw archive file, which must be under 2 GB, and decompresses it record by record.
    """
    schema = pa.schema(
        field
        for field in RECORD_SCHEMA
        if content or field.name not in _CONTENT_COLUMNS
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, archive in zip(batch["path"].to_pylist(), batch["content"]):
                rows, buffered_bytes = [], 0
                for record in parse_archive(archive.as_py()):
                    rows.append({**record, "archive": path})
                    buffered_bytes += 1024 + (record.get("payload_bytes") or 0)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        input_dir, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return record headers, adding each revisit's ``original`` response and payload size.

    If several responses share the digest, the original is the one with the largest ``page_id``.
    ``original`` is null for revisits with no matching response and for all other record types.
    """
    headers = materialize(
        records.select(*(n for n in RECORD_SCHEMA.names if n not in _CONTENT_COLUMNS))
    )
    is_response = F.col("record_type") == "response"
    resolved = _join_original_records(headers, is_response, "archive", "payload_bytes")
    original = F.when(F.col("record_type") == "revisit", F.col("original"))
    return resolved.withColumns(
        {
            "original": original,
            "payload_bytes": F.coalesce("payload_bytes", original.payload_bytes),
        }
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 0
) -> None:
    """Copy the responses and revisits in ``source`` to ``target``, deduplicating payloads.

    A corrupt archive fails the job to prevent silent data loss.
    """
    corruption_error = F.raise_error(F.concat_ws(": ", "archive", "error"))
    is_capture = F.when(
        F.isnull("error"), F.col("record_type").isin("response", "revisit")
    )
    captures = read_archives(spark, source).where(
        is_capture.otherwise(corruption_error)
    )
    write_archives(captures, target, min_payload_bytes)


def _join_original_records(
    headers: DataFrame, is_candidate: Column, *extra_cols: str
) -> DataFrame:
    candidate = F.when(
        is_candidate, F.struct("page_id", "url", "date", "record_id", *extra_cols)
    )
    digests = materialize(
        headers.groupBy("payload_digest").agg(
            F.max(candidate).alias("original"), F.count("*").alias("count")
        )
    )
    join_key = F.col("payload_digest")
    key_counts = digests.drop("original")
    return skew_join(
        headers, join_key, digests.drop("count"), F.col("record_id"), key_counts
    )


def _write_gzip_members(
    records: DataFrame, output_dir: str, compression_level: int
) -> None:
    """Write gzip members with Spark's text writer, which commits only one attempt per task.

    The writer appends a line separator to every row. A gzip member ends with the most significant
    byte of its uncompressed size, which is zero below 16 MiB, so that byte is stripped and restored
    by a NUL separator. Larger members are followed by an empty member so they also end in zero.
    """

    def compress_record(record: dict) -> bytes:
        compressed = gzip.compress(format_record(record), compression_level, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=256):
                compressed = pa.array(
                    map(compress_record, chunk.to_pylist()), pa.binary()
                )
                yield pa.record_batch({"member": compressed})

    def rename_to_warc(name: str) -> None:
        fs.rename(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )

    gzip_members = records.mapInArrow(compress_batches, "member binary").select(
        F.col("member").cast("string")
    )
    writer = gzip_members.write.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
    writer.text(output_dir, compression="none", lineSep="\0")
    fs = HadoopFileSystem(records.sparkSession, output_dir)
    part_files = [name for name in fs.names(output_dir) if name.endswith(".txt")]
    map_concurrently(records.sparkSession, rename_to_warc, part_files)


def _generate_record_id() -> Column:
    """Generate a UUIDv8 from the row's position and content. Materialize it before use."""
    hash_input = F.concat_ws(
        " ", F.monotonically_increasing_id(), "date", "url", "payload_digest"
    )
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(hash_input, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every ten hex digits to eight base32 digits."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(F.concat(*chunks), *_BASE32_DIGITS)
