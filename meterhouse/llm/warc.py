"""Read and write web archives as seekable Zstandard bundles of WARC 1.1 records.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index``, which maps each record
id to its bundle, its frame and its offset in that frame. Fetching a record decompresses one frame.
The index is committed by Spark and is the source of truth for valid bundles, so orphaned bundles
from failed or speculative tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.files import HadoopFileSystem
from meterhouse.functions.expressions import named_columns
from meterhouse.llm.batches import Batches, split_batches
from meterhouse.llm.cluster import create_file, map_batches, open_file
from meterhouse.llm.corpus import deduplicate_by_id, repartition_if_small
from meterhouse.llm.seekable import SeekableReader, SeekableWriter
from meterhouse.operators.skew import broadcast_if_small, look_up
from meterhouse.scratch import Stager, workspace

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 32
_RECORDS_PER_TASK = 20_000
_CHUNK_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    crawl: str = "crawl",
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_records: int = 100_000,
) -> None:
    """Write one record per (page_id, url, html) row to a new archive.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a response and the
    others as revisits of it. A null url becomes ``about:blank``, and invalid URI characters are percent-encoded.
    Rows with a null id are dropped, and for duplicate ids the greatest html is written. Empty input
    produces an empty archive, a page larger than a frame gets its own frame, and other columns are
    ignored. ``crawl`` namespaces the record ids so that they are unique across archives.
    """
    spark = pages.sparkSession
    pages = repartition_if_small(deduplicate_by_id(pages, "page_id", "html")).select(
        *named_columns(
            page_id="bigint(page_id)",
            url="make_valid_utf8(url)",
            payload="binary(coalesce(html, ''))",
        )
    )
    with workspace(spark) as stage:
        revisits = broadcast_if_small(
            stage(_find_revisits(pages, min_revisit_bytes, stage))
        )
        index = map_batches(
            pages.join(revisits, "page_id", "left"),
            _write_bundles,
            from_arrow_schema(_INDEX_SCHEMA),
            folder=HadoopFileSystem(spark).uri(f"{folder}/bundles"),
            id_prefix=f"urn:meterhouse:{quote(crawl, safe='')}:",
            date=f"{(fetched_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
            frame_bytes=frame_bytes,
            bundle_records=bundle_records,
        )
        index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, and in-frame ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those in the ``record_id`` column of ``record_ids``. Unknown ids are ignored.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hex) describe the full payload, and responses are
    validated against both. A revisit has a null ``payload``; its ``refers_to`` is the page that stores it.
    """
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
    # Index rows are much smaller than their records, so Spark's own sizing would create oversized tasks.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // _RECORDS_PER_TASK
    )
    locations = (
        index.select("bundle", "frame", "offset", "length")
        .repartition(num_partitions, "bundle", F.expr(f"frame div {_FRAMES_PER_READ}"))
        .sortWithinPartitions("bundle", "frame")
    )
    return map_batches(
        locations,
        _read_frames,
        from_arrow_schema(_RECORD_SCHEMA),
        folder=HadoopFileSystem(spark).uri(f"{folder}/bundles"),
    )


def _find_revisits(pages: DataFrame, min_bytes: int, stage: Stager) -> DataFrame:
    """Find pages whose payload is stored by another page. Uses SHA-256, as SHA-1 is open to collision attacks."""
    digests = stage(
        pages.where(f"length(payload) >= {min_bytes}").selectExpr(
            "page_id", "unhex(sha2(payload, 256)) id"
        )
    )
    duplicate_groups = (
        digests.groupBy("id")
        .agg(*named_columns(refers_to="max(page_id)", pages="count(*)"))
        .where("pages > 1")
    )
    duplicates = look_up(
        digests,
        stage(duplicate_groups),
        "id",
        "inner",
        uses="pages",
        spread_by="page_id",
    )
    return duplicates.where("page_id <> refers_to").select("page_id", "refers_to")


def _write_bundles(
    batches: Batches,
    folder: str,
    id_prefix: str,
    date: str,
    frame_bytes: int,
    bundle_records: int,
) -> Batches:
    pages = _rows(split_batches(batches, _CHUNK_BYTES, "payload"))
    for _, indexed_pages in groupby(
        enumerate(pages), lambda pair: pair[0] // bundle_records
    ):
        bundle, entries = f"{uuid4().hex}.warc.zst", []
        with create_file(f"{folder}/{bundle}") as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for _, page in indexed_pages:
                record = _format_record(page, id_prefix, date)
                frame, offset = writer.add(record)
                entries.append(
                    (
                        f"{id_prefix}{page['page_id']}",
                        page["page_id"],
                        bundle,
                        frame,
                        offset,
                        len(record),
                    )
                )
            writer.finish()
        yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)


def _read_frames(batches: Batches, folder: str) -> Batches:
    for bundle, bundle_locations in groupby(_rows(batches), itemgetter("bundle")):
        with open_file(f"{folder}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame_index, locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = [
                    _parse_record(frame[loc["offset"] : loc["offset"] + loc["length"]])
                    for loc in locations
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _format_record(page: dict, id_prefix: str, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{id_prefix}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{id_prefix}{page['refers_to']}>",
        }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and (len(payload), hashlib.sha1(payload).digest()) != (
        size,
        digest,
    ):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields["WARC-Refers-To"]) if is_revisit else None,
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "payload": None if is_revisit else payload,
    }


def _format_headers(start_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_page_id(record_id: str) -> int:
    return int(record_id.rstrip(">").rpartition(":")[2])
