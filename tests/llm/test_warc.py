"""Tests for WARC reading and writing. Pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from haulcast.llm import plans
from haulcast.llm.sql import get_job_sql
from haulcast.llm.warc_reader import list_archives, read_archives
from haulcast.llm.warc_writer import plan_records, write_archives
from haulcast.session import session_settings, create_small_dataframe
from tests.llm.support import generate_text, run_sql, with_clashing_columns, write_table
from tests.support import assert_same_rows, assert_same_table, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def resource(block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-length: %d"
        % len(block)
    )
    return header + b"\r\n\r\n" + block + b"\r\n\r\n"


EDGE_CASE_PAGES = [
    (5, "http://example.org/a", "same"),
    (3, "http://example.org/b", "same"),
    (3, "http://example.org/b", "same"),
    (None, None, "same"),
    (None, "", "nameless"),
    (7, "http://example.org/é x\r\nWARC-Type: revisit", None),
    (8, None, ""),
    (8, None, "\r\n\r\n😀\x00"),
    (9, None, (resource(b"inner") * 3).decode()),
    (-(2**63), None, generate_text(1, 300_000)),
]


@pytest.fixture(scope="module")
def odd_pages(spark, tmp_path_factory):
    pages = with_clashing_columns(
        create_small_dataframe(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)
    )
    return write_table(tmp_path_factory.mktemp("pages"), "pages", pages)


@pytest.fixture(scope="module")
def no_pages(spark, tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("no_pages"),
        "pages",
        create_small_dataframe(spark, [], PAGE_SCHEMA),
    )


@pytest.mark.parametrize("tables", ["sample", "odd_pages", "no_pages"])
def test_job_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        plans.archive_round_trip(spark, data_dir),
        run_sql(data_dir, get_job_sql("archive_round_trip")),
    )


@pytest.mark.parametrize("tables", ["sample", "odd_pages"])
def test_archive_records_match_serial_writer(spark, request, tmp_path, tables):
    pages = plans.read_table(spark, request.getfixturevalue(tables), "pages")
    expected, first_id_by_payload = [], {}
    for page_id, html in sorted(
        collect_sorted_rows(pages, "page_id", "html"),
        key=lambda row: (row[0] is None, row[0] or 0),
    ):
        payload = (html or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", str(first_id_by_payload[payload]), b"")
            if payload in first_id_by_payload
            else ("response", "None", payload)
        )
        expected.append((str(page_id), digest, *record_fields))
        first_id_by_payload.setdefault(payload, page_id)

    assert all(
        path.startswith("file:/")
        for path, _ in collect_sorted_rows(write_archives(pages, str(tmp_path)))
    )
    data = b"".join(gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir())
    actual = []
    record_ids = set()
    while data:
        raw_headers, data = data.split(b"\r\n\r\n", 1)
        headers = dict(
            line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
        )
        block = data[: int(headers["Content-Length"])]
        data = data[int(headers["Content-Length"]) + 4 :]
        header_names = (
            "Page-ID",
            "WARC-Payload-Digest",
            "WARC-Type",
            "Refers-To-Page-ID",
        )
        actual.append(
            (
                *(str(headers.get(name)) for name in header_names),
                block.split(b"\r\n\r\n", 1)[1],
            )
        )
        record_ids.add(headers["WARC-Record-ID"])
    assert sorted(actual) == sorted(expected) and len(record_ids) == len(actual)


def test_avoids_shuffling_unique_and_duplicate_payloads(spark, cluster_sized_joins):
    rows = [(i, None, generate_text(i if i % 2 else 0, 2000)) for i in range(200)]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        planned_df = plan_records(
            create_small_dataframe(spark, rows, PAGE_SCHEMA).coalesce(2), 0
        )
        assert sum(row.payload is not None for row in planned_df.collect()) == 101
    stack = [planned_df._jdf.queryExecution().executedPlan()]
    shuffle_bytes = 0
    while stack:
        node = stack.pop()
        shuffle_bytes += (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        stack += [node.children().apply(i) for i in range(node.children().size())]
    assert 0 < shuffle_bytes < 0.05 * sum(len(html) for *_, html in rows)


def test_payloads_and_urls_round_trip_through_size_limited_uncompressed_archives(
    spark, tmp_path
):
    pages = create_small_dataframe(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).coalesce(1)
    output_dir = str(tmp_path / "new folder")
    files = write_archives(
        pages, output_dir, min_revisit_bytes=5, compress=False, max_file_bytes=1000
    )
    assert files.count() > 4
    escaped_urls = {
        EDGE_CASE_PAGES[5][1]: "http://example.org/é%20x%0D%0AWARC-Type:%20revisit"
    }
    expected = [
        (page_id, escaped_urls.get(url, url), (html or "").encode())
        for page_id, url, html in EDGE_CASE_PAGES
    ]
    assert_same_rows(
        collect_sorted_rows(
            read_archives(list_archives(spark, str(tmp_path))),
            "page_id",
            "url",
            "payload",
        ),
        expected,
    )


def test_revisit_references_response_and_omits_payload(spark, tmp_path):
    files = write_archives(
        create_small_dataframe(spark, EDGE_CASE_PAGES[:2], PAGE_SCHEMA),
        tmp_path.as_uri(),
    )
    records = read_archives(files.union(files))
    (_, response, _), (_, revisit, payload) = collect_sorted_rows(
        records, "page_id", "headers", "payload"
    )
    assert (
        dict(revisit)["warc-refers-to"] == dict(response)["warc-record-id"]
        and payload is None
    )
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"same")
            for path in tmp_path.iterdir()
        )
        == 1
    )


@pytest.mark.parametrize("block_bytes", [61, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, block_bytes):
    embedded_record = resource(b"decoy")
    # The first block's embedded records end at the same offset as the enclosing record, so they chain into the real records.
    blocks = [
        (embedded_record * 9)[:-4],
        b"",
        gzip.compress(embedded_record) * 9,
        b"WARC/1.0\r\nContent-Length: 999999\r\n\r\n",
        b"end",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(resource, blocks)))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(resource(block), 0) for block in blocks)
    )
    (tmp_path / "one member.warc.gz").write_bytes(
        gzip.compress(b"".join(map(resource, blocks)))
    )
    (tmp_path / "empty.warc").touch()
    records = collect_sorted_rows(
        read_archives(list_archives(spark, str(tmp_path)), block_bytes),
        "payload",
        "headers",
    )
    assert [payload for payload, _ in records] == sorted(blocks * 3)
    assert {dict(headers)["note"] for _, headers in records} == {"two lines"}


@pytest.mark.parametrize(
    ("name", "content", "place"),
    [
        ("a.warc", b"junk" + resource(b"x"), 0),
        ("a.warc", resource(b"x") + b"junk" + resource(b"y"), len(resource(b"x"))),
        ("a.warc", resource(b"x") + resource(b"y")[:-3], len(resource(b"x"))),
        ("a.warc.gz", gzip.compress(resource(b"x"))[:-3], 0),
    ],
    ids=["start", "middle", "end", "gzip"],
)
def test_corrupt_archive_raises_with_byte_offset(spark, tmp_path, name, content, place):
    Path(tmp_path, name).write_bytes(content)
    with pytest.raises(PythonException, match=f"damaged at byte {place}:"):
        read_archives(list_archives(spark, str(tmp_path)), block_bytes=70).collect()
