"""Write pages to WARC files, deduplicate payloads using revisit records, and resolve those revisits.

Only headers are shuffled. Payloads are streamed from the source archive to the output archive within a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from tillhouse.llm import warc_format
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    write_and_reload,
    workspace,
)
from tillhouse.llm.warc_format import Record, record_id, sha1_base32
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.folders import Folder

# WARC extension field that links a record to its row in the pages table.
PAGE_ID_FIELD = "warc-page-id"

_HEADER_SCHEMA = (
    "archive string, position long, record_type string, record_id string, page_id long, url string, date string, "
    "refers_to_record string, payload_digest string, payload_sha256 binary, payload_bytes long"
)
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 8 << 20


def write_pages(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> None:
    """Write one response record per (``page_id``, ``url``, ``html``) row to archives in a new folder.

    Requires no shuffle: each task rolls over to a new archive after ``archive_bytes`` of content. Null html becomes an
    empty payload, a null url becomes ``about:blank``, and a null page id is omitted from the record. Rows are not
    deduplicated. Other columns are ignored, and empty input produces a folder with no archives.
    """
    date = _format_warc_date(captured_at)
    target = Folder(pages.sparkSession, str(path)).absolute()
    rows = pages.select(
        col("page_id").cast("long").cast("string").alias("page_id"),
        col("url").cast("string"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    )
    with target.parent.adding(target.name) as staging:
        staging_path = staging.path

        def generate_records(
            archive: str, pending_pages: Iterator[dict]
        ) -> Iterator[Record]:
            size = 0
            for position, page in enumerate(pending_pages):
                record = _build_response_record(
                    page, record_id(archive, position), date
                )
                yield record
                if (size := size + len(record.block)) >= archive_bytes:
                    return

        def write_partition(batches: Batches) -> Iterator[Columns]:
            pending_pages = (page for batch in batches for page in batch.to_pylist())
            for archive_idx, first_page in enumerate(pending_pages):
                archive = f"{staging_path}/pages-{TaskContext.get().partitionId():06d}-{archive_idx:04d}.warc.gz"
                records = generate_records(archive, chain([first_page], pending_pages))
                yield {
                    "records": [
                        warc_format.write_archive(
                            archive, records, date, compression_level
                        )
                    ]
                }

        _finish(map_batches(rows, write_partition, "records long"), staging)


def read_records(
    spark: SparkSession, path: str, with_payload: bool = False
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder as one row per record. One task streams each file.

    A response's digests and ``payload_bytes`` are computed from the stored payload, regardless of its header values.
    A revisit has only the digest from its header until ``resolve_revisits`` fills in the rest.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            rows, size = [], 0
            for position, record in enumerate(warc_format.read_archive(archive)):
                rows.append(
                    {"archive": archive, "position": position} | _record_to_row(record)
                )
                if (size := size + len(record.block) + 1024) >= _BATCH_BYTES:
                    yield _rows_to_columns(rows)
                    rows, size = [], 0
            if rows:
                yield _rows_to_columns(rows)

    return map_batches(
        reader.load(str(path)).select("path"),
        read_partition,
        _HEADER_SCHEMA + ", payload binary" * with_payload,
    )


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    path: str,
    *,
    min_payload_bytes: int = 0,
    compression_level: int = 4,
) -> None:
    """Copy the archives under ``source`` to a new folder, deduplicating payloads of at least ``min_payload_bytes``.

    Among responses with identical payloads, the one with the lowest page id is kept, or the earliest if ids are missing
    or tied. The others become revisit records that keep their HTTP headers and refer to it. Payloads must also match on
    SHA-256, since SHA-1 collisions can be forged. Existing revisits are repointed to the retained response, if the
    folder has one. A record whose header changes gets a new id; all others keep theirs, so references stay valid.
    """
    date = _format_warc_date(None)
    target = Folder(spark, str(path)).absolute()
    with workspace(spark) as scratch, target.parent.adding(target.name) as staging:
        staging_path = staging.path

        def rewrite_archive(rows: pa.RecordBatch) -> Iterator[Columns]:
            archive = rows["archive"][0].as_py()
            originals = dict(
                zip(rows["position"].to_pylist(), rows["original"].to_pylist())
            )
            stem = archive.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
            out_path = f"{staging_path}/{stem}-{hashlib.sha1(archive.encode()).hexdigest()[:16]}.warc.gz"
            records = (
                (
                    _build_revisit_record(
                        record, originals[position], record_id(out_path, position)
                    )
                    if position in originals
                    else record
                )
                for position, record in enumerate(warc_format.read_archive(archive))
            )
            yield {
                "records": [
                    warc_format.write_archive(
                        out_path, records, date, compression_level
                    )
                ]
            }

        headers = scratch.stage(read_records(spark, source))
        all_archives = headers.filter("position = 0").select("archive")
        changes = _find_revisits(headers, min_payload_bytes, scratch).unionByName(
            all_archives, allowMissingColumns=True
        )
        _finish(
            map_groups(changes, ["archive"], rewrite_archive, "records long"), staging
        )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``read_records``, with each revisit joined to the response it refers to.

    A revisit inherits the response's ``payload_bytes``, its ``payload`` if that was read, and its page id as
    ``refers_to``. These stay null if the response is not in ``records``.
    """
    records = write_and_reload(records.drop("refers_to"))
    payload_cols = [
        name
        for name in ("payload_sha256", "payload_bytes", "payload")
        if name in records.columns
    ]
    responses, revisits = (
        records.filter(col("record_type") == kind) for kind in ("response", "revisit")
    )
    referenced_ids = revisits.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    originals = (
        responses.join(referenced_ids, "record_id", "left_semi")
        .select(
            col("record_id").alias("refers_to_record"),
            col("page_id").alias("refers_to"),
            *payload_cols,
        )
        .dropDuplicates(["refers_to_record"])
    )
    resolved = lookup_join(revisits.drop(*payload_cols), originals, "refers_to_record")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(
    headers: DataFrame, min_payload_bytes: int, scratch: Folder
) -> DataFrame:
    """Return ``archive``, ``position`` and the target ``original`` for each duplicate response or stale revisit."""
    is_revisit = col("record_type") == "revisit"
    captures = headers.filter(is_revisit | (col("payload_bytes") >= min_payload_bytes))
    sort_keys = (
        isnull("page_id").alias("lacks_id"),
        "page_id",
        "date",
        "archive",
        "position",
    )
    first_response = F.min(
        when(~is_revisit, struct(*sort_keys, "record_id", "url", "payload_sha256"))
    )
    payloads = captures.groupBy("payload_digest").agg(
        first_response.alias("original"), count("*").alias("captures")
    )
    duplicate_payloads = scratch.stage(
        payloads.filter("captures > 1 AND original IS NOT NULL").drop("captures")
    )

    is_original = (col("archive") == col("original.archive")) & (
        col("position") == col("original.position")
    )
    is_duplicate = ~is_original & (
        col("payload_sha256") == col("original.payload_sha256")
    )
    is_stale = is_revisit & ~col("refers_to_record").eqNullSafe(
        col("original.record_id")
    )
    joined = lookup_join(captures, duplicate_payloads, "payload_digest", "inner")
    return joined.filter(is_stale | is_duplicate).select(
        "archive", "position", "original"
    )


def _build_response_record(page: dict, new_id: str, date: str) -> Record:
    payload = page["payload"]
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "warc-type": "response",
        "warc-record-id": new_id,
        "warc-date": date,
        "warc-target-uri": quote(page["url"] or "about:blank", _URL_PUNCTUATION),
        PAGE_ID_FIELD: page["page_id"],
        "warc-payload-digest": f"sha1:{sha1_base32(payload)}",
        "content-type": warc_format.HTTP_RESPONSE,
    }
    return Record((), b"").with_block(http_head.encode() + payload).with_fields(fields)


def _build_revisit_record(record: Record, original: dict, new_id: str) -> Record:
    http_head, payload = record.head_and_payload()
    fields = {
        "warc-type": "revisit",
        "warc-record-id": new_id,
        "warc-profile": warc_format.REVISIT_PROFILE,
        "warc-refers-to": original["record_id"],
        "warc-refers-to-target-uri": original["url"],
        "warc-refers-to-date": original["date"],
        "warc-truncated": "length",
    }
    if record.get("warc-type") == "response":
        fields["warc-payload-digest"] = f"sha1:{sha1_base32(payload)}"
    return record.with_block(http_head).with_fields(fields)


def _record_to_row(record: Record) -> dict:
    fields = dict(record.fields)
    page_id = fields.get(PAGE_ID_FIELD, "")
    header_digest = fields.get("warc-payload-digest")
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": header_digest and header_digest.rpartition(":")[2].upper(),
    }
    if row["record_type"] != "response":
        return row | dict.fromkeys(("payload_sha256", "payload_bytes", "payload"))
    payload = record.head_and_payload()[1]
    return row | {
        "payload_digest": sha1_base32(payload),
        "payload_sha256": hashlib.sha256(payload).digest(),
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _format_warc_date(timestamp: datetime | None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _finish(archives: DataFrame, folder: Folder) -> None:
    """Trigger the archive writes, then write a ``_SUCCESS`` marker with the archive and record counts."""
    num_archives, num_records = archives.agg(count("*"), F.sum("records")).first()
    folder.write_text(
        "_SUCCESS", f"{num_archives} archives, {num_records or 0} records\n"
    )
