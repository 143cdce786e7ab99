"""WARC round-trip and spec conformance tests. The hand-written and corrupt records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.conftest import NO_BROADCAST
from tests.llm.corpora import table, with_conflicting_columns
from tillhouse.llm import warc

SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nü"
PAGES = [
    (5, "http://example.org/a b\r\nWARC-Type: forged", WARC_LIKE_PAYLOAD),
    (-2, "http://example.org/ü", WARC_LIKE_PAYLOAD),
    (7, None, None),
    (8, "", ""),
    (9, "http://example.org/long", "long " * 400_000),
    *(
        (page_id, f"http://example.org/{page_id}", "<p>parked</p>")
        for page_id in range(60, 20, -1)
    ),
]


def deduplicate_and_read_back(spark, tmp_path, pages, **options):
    warc.write_pages(
        with_conflicting_columns(table(spark, pages, SCHEMA)),
        tmp_path / "crawl",
        archive_bytes=500,
    )
    warc.deduplicate_archives(spark, tmp_path / "crawl", tmp_path / "kept", **options)
    return warc.resolve_revisits(
        warc.read_records(spark, tmp_path / "kept", with_payload=True)
    )


@pytest.mark.parametrize(("least", "originals"), [(0, {5: -2, 8: 7}), (1, {5: -2})])
def test_payloads_round_trip_and_are_deduplicated(
    session_with, tmp_path, least, originals
):
    rows = deduplicate_and_read_back(
        session_with(NO_BROADCAST), tmp_path, PAGES, min_payload_bytes=least
    ).collect()

    expected = sorted((page_id, html or "") for page_id, _, html in PAGES)
    assert sorted((row.page_id, row.payload.decode()) for row in rows) == expected
    revisits = {
        row.page_id: row.refers_to for row in rows if row.record_type == "revisit"
    }
    assert revisits == originals | dict.fromkeys(range(22, 61), 21)
    for row in rows:
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(row.payload).digest()).decode()
        )
        assert row.payload_bytes == len(row.payload)
    assert len({row.record_id for row in rows}) == len(rows)
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"parked")
            for path in tmp_path.glob("kept/*.gz")
        )
        == 1
    )


def test_duplicate_and_null_id_rows_each_produce_a_record(spark, tmp_path):
    records_df = deduplicate_and_read_back(
        spark, tmp_path, [(1, "u", "a"), (1, "u", "a"), (None, "u", "a")]
    )
    actual = (
        records_df.select("record_type", "page_id", "refers_to")
        .orderBy("record_type", "page_id")
        .collect()
    )
    assert actual == [("response", 1, None), ("revisit", None, 1), ("revisit", 1, 1)]


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    pages_df = table(
        spark, [(1, "http://a/", "same"), (2, "http://b/", "same")], SCHEMA
    )
    sorted_df = pages_df.coalesce(1).sortWithinPartitions("page_id")
    warc.write_pages(
        sorted_df, tmp_path / "crawl", captured_at=datetime(2024, 5, 6, tzinfo=UTC)
    )
    warc.deduplicate_archives(spark, tmp_path / "crawl", tmp_path / "kept")

    (path,), records = tmp_path.glob("kept/*.warc.gz"), []
    data = path.read_bytes()
    while data:
        decompressor = zlib.decompressobj(31)
        header, block = (
            decompressor.decompress(data)
            .decode()
            .removesuffix("\r\n\r\n")
            .split("\r\n\r\n", 1)
        )
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header))
        data = decompressor.unused_data
        assert header.startswith("WARC/1.1\r\n") and int(
            fields["Content-Length"]
        ) == len(block)
        records.append(fields)
    warcinfo, *_, response, revisit = records

    assert (warcinfo["WARC-Type"], warcinfo["WARC-Filename"]) == ("warcinfo", path.name)
    assert revisit["WARC-Profile"].endswith("/revisit/identical-payload-digest")
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert (revisit["WARC-Target-URI"], revisit["WARC-Refers-To-Target-URI"]) == (
        "http://b/",
        "http://a/",
    )
    assert revisit["WARC-Refers-To-Date"] == "2024-05-06T00:00:00Z"
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert revisit["WARC-Block-Digest"] != response["WARC-Block-Digest"]


def test_existing_revisits_are_updated_when_later_crawl_adds_canonical_response(
    spark, tmp_path
):
    deduplicate_and_read_back(spark, tmp_path, [(2, "u", "a"), (3, "u", "a")])
    warc.write_pages(table(spark, [(1, "u", "a")], SCHEMA), tmp_path / "kept" / "later")

    warc.deduplicate_archives(spark, tmp_path / "kept", tmp_path / "again")

    records_df = warc.resolve_revisits(warc.read_records(spark, tmp_path / "again"))
    assert dict(records_df.select("page_id", "refers_to").collect()) == {
        1: None,
        2: 1,
        3: 1,
    }


def test_reads_uncompressed_third_party_archive_with_unresolved_revisit(
    spark, tmp_path
):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n dns:a.test\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:gone>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    records_df = warc.resolve_revisits(warc.read_records(spark, tmp_path)).orderBy(
        "position"
    )
    assert records_df.select("url", "payload_bytes").collect() == [
        ("dns:a.test", 2),
        (None, None),
    ]


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nhi"
    )
    with pytest.raises(PythonException, match="cut.warc: the last record is cut off"):
        warc.read_records(spark, tmp_path).collect()
