import hashlib
import re
from datetime import datetime, timezone

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from meterhouse.llm import warc
from meterhouse.llm.seekable import SeekableReader
from meterhouse.operators import skew
from tests.llm.samples import collect_by_id, prose, table, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("small_batches")

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Synthetic pages; one attempts WARC header injection through its URL and body.
ROWS = [
    *(
        (page_id, f"https://example.org/{page_id}", prose(page_id, 200))
        for page_id in range(30)
    ),
    *((page_id, "https://example.org/copy", "é" * 500) for page_id in range(100, 120)),
    *((page_id, "https://example.org/small", "x" * 999) for page_id in (130, 131)),
    (-5, None, None),
    (140, "", ""),
    (
        141,
        "https://example.org/ü b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (2**62, "https://example.org/long", prose(1, 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    fetched_at = datetime(2025, 3, 1, tzinfo=timezone.utc)
    pages_df = table(spark, ROWS, PAGE_SCHEMA)
    warc.write_archive(
        pages_df,
        str(archive_dir),
        fetched_at=fetched_at,
        frame_bytes=5000,
        bundle_records=9,
    )
    return archive_dir


def assert_records_match_pages(records):
    assert set(records) == {page_id for page_id, _, _ in ROWS}
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        record = records[page_id]
        canonical_id = (
            max(other_id for other_id, _, other_html in ROWS if other_html == html)
            if len(payload) >= 1000
            else page_id
        )
        expected = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        assert (
            record["record_type"],
            record["refers_to"],
            record["payload"],
        ) == expected
        assert (record["payload_bytes"], record["payload_digest"]) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )


def test_pages_round_trip_with_duplicates_as_revisits(spark, archive):
    records = collect_by_id(warc.read_archive(spark, str(archive)), "page_id")
    assert_records_match_pages(records)
    assert records[-5]["url"] == "about:blank"
    assert (
        records[141]["url"]
        == "https://example.org/%C3%BC%20b%0D%0AWARC-Type:%20revisit"
    )


def test_bundles_are_valid_zstd_streams_of_indexed_records(spark, archive):
    index = warc.read_index(spark, str(archive)).orderBy("frame", "offset").collect()
    assert (
        max(entry.frame for entry in index) > 0
        and max(entry.offset for entry in index) > 0
    )
    for bundle in (archive / "bundles").iterdir():
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        reader = SeekableReader(pa.BufferReader(bundle.read_bytes()))
        records = [
            reader.frame(entry.frame)[entry.offset :][: entry.length]
            for entry in index
            if entry.bundle == bundle.name
        ]
        assert b"".join(records) == decompressed and len(records) <= 9
        for header, _, block in (record.partition(b"\r\n\r\n") for record in records):
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2025-03-01T00:00:00Z" in header
            )
            assert (
                block[int(re.search(rb"Content-Length: (\d+)", header)[1]) :]
                == b"\r\n\r\n"
            )


def test_lookup_reads_only_requested_frame_and_corruption_is_detected(spark, tmp_path):
    warc.write_archive(
        table(spark, ROWS[:5], PAGE_SCHEMA, partitions=1), str(tmp_path), frame_bytes=1
    )
    index = {
        entry.frame: entry for entry in warc.read_index(spark, str(tmp_path)).collect()
    }
    bundle = tmp_path / "bundles" / index[0].bundle
    # Deliberately corrupt the first frame, and leave an orphaned bundle as a failed task would.
    bundle.write_bytes(
        bundle.read_bytes()[:100] + bytes(20) + bundle.read_bytes()[120:]
    )
    bundle.with_name("stray.warc.zst").write_bytes(b"unfinished")

    record_ids_df = spark.createDataFrame(
        pa.table({"record_id": [index[3].record_id] * 2 + ["urn:nothing", None]})
    )
    assert [
        row.page_id
        for row in warc.read_archive(spark, str(tmp_path), record_ids_df).collect()
    ] == [index[3].page_id]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        SeekableReader(pa.BufferReader(bundle.read_bytes())).frame(0)


def test_dirty_rows_and_salting_do_not_change_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 3)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    pages_df = table(
        spark,
        [*ROWS, ROWS[0], (1, None, None), (None, "https://example.org", "é" * 500)],
        PAGE_SCHEMA,
    )
    warc.write_archive(
        with_conflicting_columns(pages_df, "payload", "refers_to", "id"), str(tmp_path)
    )
    assert_records_match_pages(
        collect_by_id(warc.read_archive(spark, str(tmp_path)), "page_id")
    )


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    warc.write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException):
        warc.write_archive(table(spark, ROWS[:1], PAGE_SCHEMA), str(tmp_path))
