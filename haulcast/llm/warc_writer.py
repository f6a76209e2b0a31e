"""Write web pages as WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.llm import warc_format
from haulcast.llm.batches import value_lengths, chunk_slices
from haulcast.llm.bitmap import DigestBitmap
from haulcast.llm.documents import materialise
from haulcast.llm.warc_reader import NO_URL
from haulcast.operators.joins import join_dimension
from haulcast.sources.files import resolve_arrow_path, qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    max_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return a file listing for the reader.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the smallest id becomes the response record and all other rows become revisit
    records, including duplicates of that row. Null ids sort last, and ties are broken by the smallest URL. Every record
    has a unique id. Whitespace and control characters in URLs are percent-encoded. Extra columns are ignored, and
    empty input produces no files.

    Revisit records are identified and written from digests alone. Each task shuffles at most one copy of a duplicated
    payload, and unique payloads are written without a shuffle.

    ``folder`` follows Spark's path resolution and must be accessible to PyArrow on every executor. Files are renamed
    into place only when complete, a retried task overwrites its own output, and existing files are left untouched.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    folder = qualify_path(pages.sparkSession, folder)
    write_partition = partial(
        _write_files, folder, uuid.uuid4().hex, date, compress, max_file_bytes
    )
    return materialise(
        plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string, length long"
        )
    )


def plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one record row per page. ``payload`` is null for revisits, ``content`` if too small to deduplicate."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.explode(F.array(content_hash)).alias("content"),
    )
    metadata_exprs = (
        "page_id",
        "url",
        "content",
        "length(payload) AS length",
        "unhex(sha1(payload)) AS sha1",
    )
    metadata = materialise(
        hashed_pages.filter("content IS NOT NULL").selectExpr(
            *metadata_exprs, "monotonically_increasing_id() AS serial"
        )
    )

    def first_page_agg(last_field: str) -> Column:
        return F.expr(
            f"min(struct(page_id IS NULL AS has_no_id, page_id, url, {last_field})) AS first"
        )

    duplicate_groups = materialise(
        metadata.groupBy("content")
        .agg(first_page_agg("serial"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    revisits = join_dimension(metadata, duplicate_groups, ["content"], "inner").filter(
        "serial <> first.serial"
    )

    digest = F.expr("nvl2(content, xxhash64(content), NULL)")
    duplicate_bitmap = DigestBitmap(duplicate_groups.withColumn("digest", digest))
    hashed_pages = hashed_pages.withColumn("digest", digest)
    canonical_pages = (
        duplicate_bitmap.hits(hashed_pages)
        .groupBy("content")
        .agg(first_page_agg("payload"))
        .select("content", "first.*")
    )
    responses = (
        duplicate_bitmap.misses(hashed_pages)
        .drop("digest")
        .unionByName(canonical_pages.drop("has_no_id"))
    )
    return responses.selectExpr(
        *metadata_exprs, "payload", "bigint(NULL) AS refers_to"
    ).union(revisits.select(*metadata.columns[:-1], F.lit(None), "first.page_id"))


def _write_files(
    folder: str,
    job: str,
    date: str,
    compress: bool,
    max_file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_page_record(**page, job=job, date=date, compress=compress)
        for batch in batches
        for row_slice in chunk_slices(value_lengths(batch["payload"]), _BUFFER_BYTES)
        for page in batch[row_slice].to_pylist()
    )
    filesystem, root = resolve_arrow_path(folder)
    record, file_index = next(records, None), 0
    while record:
        file_name = (
            f"pages-{job}-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc"
            + ".gz" * compress
        )
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
        length = 0
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            while record and (not length or length + len(record) <= max_file_bytes):
                length += archive.write(record)
                record = next(records, None)
        filesystem.move(temp_path, f"{root}/{file_name}")
        file_index += 1
        yield pa.record_batch({"path": [f"{folder}/{file_name}"], "length": [length]})


def _serialize_page_record(
    page_id: int | None,
    url: str | None,
    content: bytes | None,
    length: int,
    sha1: bytes,
    payload: bytes | None,
    refers_to: int | None,
    job: str,
    date: str,
    compress: bool,
) -> bytes:
    """Serialize a page as a response record, or as a revisit record (HTTP header only) if ``payload`` is None."""
    digest = base64.b32encode(sha1).decode()
    # A job writes one response per content hash, so a revisit record can derive the id of its response.
    response_id = uuid.uuid5(uuid.UUID(job), content.hex()) if content else uuid.uuid4()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{response_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": (
            NO_URL
            if url is None
            else _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {"Content-Type": "text/html; charset=utf-8", "Content-Length": length}
    http_header = warc_format.header("HTTP/1.1 200 OK", http_fields)
    if payload is not None:
        return warc_format.record(fields, http_header + payload, compress)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Refers-To": f"<{response_id.urn}>",
        "Refers-To-Page-ID": refers_to,
    }
    return warc_format.record(fields, http_header, compress)
