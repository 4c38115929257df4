import io
import struct
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard

from stagescope.errors import StagescopeError
from stagescope.llm.queries import archived_pages
from stagescope.llm.warc import write_warc
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_expected_rows, collect_rows, values

PAGE_SCHEMA = "page_id long, url string, html string"


def make_page_row(page_id, html):
    return page_id, f"https://example.invalid/{page_id}", html


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rows = [
        make_page_row(page_id, generate_text(page_id % 40, 100))
        for page_id in range(50)
    ]
    rows.append((50, "https://example.invalid/é b\r\nWARC-Type: forged", "<p>"))
    output_dir = str(tmp_path_factory.mktemp("warc"))
    warc_date = datetime(2026, 3, 2, tzinfo=timezone.utc)
    return write_warc(
        table(spark, PAGE_SCHEMA, rows),
        output_dir,
        warc_date,
        frame_bytes=2000,
        bundle_bytes=5000,
    )


def test_archived_sample_matches_reference_sql(spark, sample):
    assert_same_rows(
        archived_pages(spark, sample), get_expected_rows(sample, "archived_pages")
    )


def test_handles_edge_case_rows_and_hot_payload(spark, tmp_path, as_if_huge):
    rows = [
        *(make_page_row(page_id, html) for page_id, html in enumerate(EDGE_CASE_TEXTS)),
        *(
            make_page_row(page_id, "<p>hot</p>\r\n\r\nWARC/1.1\r\n")
            for page_id in range(100, 140)
        ),
        *[make_page_row(20, "twins")] * 3,
        (None, None, None),
        (None, "", "only here"),
        (None, "", "only here"),
        make_page_row(21, generate_text(1, 200_000)),
    ]
    with_conflicting_columns(table(spark, PAGE_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_same_rows(
        archived_pages(spark, str(tmp_path)),
        get_expected_rows(str(tmp_path), "archived_pages"),
    )


def test_payloads_round_trip_and_revisits_reference_original_response(archive):
    records = {row["page_id"]: row for row in collect_rows(archive.read())}
    assert len({row["record_id"] for row in records.values()}) == 51
    assert [records[page_id]["payload"].decode() for page_id in range(40)] == [
        generate_text(page_id, 100) for page_id in range(40)
    ]
    assert all(
        records[40 + page_id]["refers_to_record"] == records[page_id]["record_id"]
        for page_id in range(10)
    )
    assert (
        records[50]["url"]
        == "https://example.invalid/%C3%A9%20b%0D%0AWARC-Type:%20forged"
    )


def test_fetching_all_records_returns_all_pages(archive, as_if_huge):
    pages = [
        (page_id, generate_text(page_id % 40, 100).encode()) for page_id in range(50)
    ]
    assert values(archive.fetch(archive.index()), "page_id", "payload") == [
        *pages,
        (50, b"<p>"),
    ]


def test_fetch_resolves_revisit_payload_from_record_id(spark, archive):
    [revisit] = values(archive.index().filter("page_id = 43"), "record_id")
    record_ids_df = table(
        spark, "record_id string", [revisit, revisit, (None,), ("urn:uuid:unknown",)]
    )
    fetched_df = archive.fetch(with_conflicting_columns(record_ids_df))
    assert values(fetched_df, "page_id", "refers_to", "payload") == [
        (43, 3, generate_text(3, 100).encode())
    ]
    assert archive.fetch(record_ids_df.limit(0)).isEmpty()


def test_bundle_is_valid_zstandard_with_seek_table(archive):
    bundles = sorted(Path(archive.folder).glob("*.warc.zst"))
    compressed = bundles[0].read_bytes()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(compressed), read_across_frames=True)
        .read()
    )
    num_frames, _, magic = struct.unpack("<IBI", compressed[-9:])
    frame_sizes = list(struct.iter_unpack("<II", compressed[-9 - 8 * num_frames : -9]))
    assert len(bundles) > 1 and num_frames > 1 and magic == 0x8F92EAB1
    assert list(map(sum, zip(*frame_sizes))) == [
        len(compressed) - 17 - 8 * num_frames,
        len(decompressed),
    ]
    assert decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and decompressed.endswith(b"\r\n\r\n")
    assert b"WARC-Date: 2026-03-02T00:00:00Z\r\n" in decompressed


def test_reading_record_skips_preceding_frames(spark, tmp_path):
    rows = [make_page_row(page_id, generate_text(page_id, 100)) for page_id in range(5)]
    archive = write_warc(table(spark, PAGE_SCHEMA, rows), str(tmp_path), frame_bytes=1)
    entry = collect_rows(archive.index().filter("frame = 3"))[0]
    with open(tmp_path / entry["bundle"], "r+b") as bundle:
        bundle.write(b"damage made up for the test")
    entry_df = archive.index().filter(f"record_id = '{entry['record_id']}'")
    assert values(archive.read(entry_df), "payload") == [
        (generate_text(entry["page_id"], 100).encode(),)
    ]


def test_rejects_non_empty_output_directory(spark, archive):
    with pytest.raises(StagescopeError, match="isn't empty"):
        write_warc(table(spark, PAGE_SCHEMA, []), archive.folder)
