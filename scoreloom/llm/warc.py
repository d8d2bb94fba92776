"""Web archives: writing pages as WARC files, making gzip archives seekable, and reading them by index.

An archive stored as a single gzip stream can only be read sequentially, by one task. The normaliser
decompresses it once, writes each record as a separate gzip member, and stores the member offsets in
a sidecar index. This gives any task random access to any record.

Tasks stream files through Arrow's file systems, so folders must be on storage supported by both
Arrow and Spark: HDFS, S3, GCS, Azure or a shared mount.
"""

import csv
import gzip
import io
import posixpath
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_hexdigest

from scoreloom.llm.columns import text_or_empty
from scoreloom.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    create_file,
    open_file,
    read_block,
    read_header,
    serialize_record,
    sha1_base32,
)
from scoreloom.operators.joins import broadcast_if_small
from scoreloom.sources.publish import publishing
from scoreloom.sources.scratch import Scratch, materialize

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
RECORD_SCHEMA = (
    "record_type string, record_id string, refers_to string, url string, page_id bigint,"
    " payload_digest string, payload binary"
)

_INDEXED_HEADER_FIELDS = ("warc-type", "warc-record-id", "warc-target-uri")
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_GZIP_WBITS = 31
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    output: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 1,
) -> None:
    """Write one record per `(page_id, url, html)` row to the new folder `output`, one gzip stream per task.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a
    response record, and the others become revisit records that reference it and omit the payload. Null
    ids sort lowest, and all rows tied for the largest id become responses. Null html becomes an empty
    payload, a null url becomes `about:blank`, and other columns are ignored. Payloads are never
    truncated, and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    rows = rows.withColumn("content", sha2("payload", 256))
    with Scratch(spark) as scratch, publishing(spark, output) as staging:
        by_digest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        responses = by_digest.agg(
            F.max("page_id").alias("response_id"), count("*").alias("copies")
        )
        duplicates = broadcast_if_small(
            scratch.keep(responses.where("copies > 1").drop("copies"))
        )
        records = rows.join(duplicates, "content", "left").select(
            "page_id", "url", "payload", "response_id"
        )
        written = records.mapInArrow(
            partial(_write_archive, folder=staging, date=date, level=level),
            "name string",
        )
        written.write.format("noop").mode("append").save()


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of each `.warc.gz` file in a folder."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def normalise_archives(archives: DataFrame, output: str, level: int = 6) -> DataFrame:
    """Rewrite each gzip archive `path` to the new folder `output`, with one member per record and a sidecar index.

    The input may be a single stream or have arbitrary member boundaries. Records are preserved byte for
    byte, and memory use is independent of file and record size. A corrupt archive fails the job
    without publishing any output. Returns `(source, archive, records)` for each file.
    """
    with publishing(archives.sparkSession, output) as staging:
        normalise = partial(_normalise_partition, folder=staging, level=level)
        paths = archives.select("path").dropna()
        return materialize(
            paths.mapInArrow(normalise, "source string, archive string, records bigint")
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the location, type, id and url of each record in a folder of normalised archives."""
    reader = spark.read.schema(INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", escape='"', mode="FAILFAST"
    )
    return reader.csv(folder).withColumn(
        "archive", concat(lit(f"{folder.rstrip('/')}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `read_index` rows. `payload` is the content block without any HTTP header."""
    read_partition = partial(
        _read_members, schema=to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    )
    return index.select("archive", "offset", "length").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return `(page_id, payload_bytes, payload_digest, record_type, refers_to)` for each response and revisit.

    A revisit takes its payload size and digest from the response it references, and `refers_to` is that
    response's page id. All three are null if the response is missing from `records`.
    """
    pages = records.where(col("record_type").isin("response", "revisit"))
    pages = materialize(
        pages.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload", "url"
        )
    )
    responses = pages.where("record_type = 'response'")
    payload_cols = ("payload_bytes", "payload_digest")
    targets = responses.select(
        "record_id", *payload_cols, col("page_id").alias("refers_to")
    ).distinct()
    revisits = pages.where("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    resolved = revisits.join(targets, "record_id", "left").select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )
    return resolved.unionByName(
        responses.select("page_id", *payload_cols, "record_type"),
        allowMissingColumns=True,
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_id: int | None,
    date: str,
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = response_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(response_id, digest),
        }
    return serialize_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = _rows(batches)
    if first_page := next(pages, None):
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        with create_file(f"{folder}/{name}") as archive:
            for page in chain([first_page], pages):
                archive.write(compressor.compress(_build_page_record(*page, date)))
            archive.write(compressor.flush())
        yield pa.record_batch({"name": [name]})


def _normalise_partition(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    for (source,) in _rows(batches):
        # Append a hash of the path, since files from different folders may have the same name.
        name = f"{posixpath.basename(source).removesuffix('.warc.gz')}-{xxh64_hexdigest(source.encode())}.warc.gz"
        try:
            n_records = _normalise_archive(source, folder, name, level)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{source}: {error}") from error
        yield pa.record_batch(
            {"source": [source], "archive": [name], "records": [n_records]}
        )


def _normalise_archive(source: str, folder: str, name: str, level: int) -> int:
    with (
        open_file(source) as compressed,
        create_file(f"{folder}/{name}{INDEX_SUFFIX}") as sidecar,
        create_file(f"{folder}/{name}") as archive,
        io.TextIOWrapper(sidecar, "utf-8", newline="") as index_file,
    ):
        stream, writer, n_records = (
            gzip.GzipFile(fileobj=compressed),
            csv.writer(index_file, lineterminator="\n"),
            0,
        )
        while parsed_header := read_header(stream):
            header, fields = parsed_header
            offset, compressor = archive.tell(), zlib.compressobj(
                level, wbits=_GZIP_WBITS
            )
            for chunk in chain([header], read_block(stream, fields), [RECORD_END]):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.flush())
            indexed_values = (
                fields.get(key, "").replace("\r", "%0D")
                for key in _INDEXED_HEADER_FIELDS
            )
            writer.writerow([name, offset, archive.tell() - offset, *indexed_values])
            n_records += 1
    return n_records


def _read_members(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for path, index_rows in groupby(_rows(batches), itemgetter(0)):
        with open_file(path) as archive:
            for _, offset, length in index_rows:
                archive.seek(offset)
                member = zlib.decompress(archive.read(length), _GZIP_WBITS)
                records.append(_parse_member(member))
                if (buffered_bytes := buffered_bytes + len(member)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _parse_member(member: bytes) -> dict:
    stream = io.BytesIO(member)
    _, fields = read_header(stream)
    payload = b"".join(read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload[_HTTP_HEADER_END.search(payload).end() :]
    page_id = fields.get("warc-page-id", "")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "payload_digest": sha1_base32(payload),
        "payload": payload,
    }
