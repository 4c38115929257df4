"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a folder of ``*.warc.zst`` bundles and a Parquet table that maps each ``record_id`` to its
bundle, its frame and its offset in that frame. Payloads are deduplicated: among pages with the same payload,
the one with the smallest ``page_id`` gets a ``response`` record, and the others get ``revisit`` records.

Edge cases: a null ``html`` becomes an empty payload, a null ``url`` is stored as ``about:blank``, and a null
``page_id`` stays null and sorts last. Every row gets a record, so duplicate rows become revisits. An
oversized page gets a frame large enough to hold it. Empty input produces an archive without bundles. Extra
columns are dropped.
"""

import base64
import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, count, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stagescope.llm.batches import Batches
from stagescope.llm.files import (
    create_file,
    index_path,
    create_output_folder,
    open_file,
    part_file_name,
)
from stagescope.llm.seekable import SeekableReader, SeekableWriter
from stagescope.llm.text import or_empty
from stagescope.operators.hot_groups import skew_safe_join
from stagescope.operators.ordered import first_per_group
from stagescope.session import get_shuffle_partitions
from stagescope.sources.folders import get_qualified_uri
from stagescope.sources.workspace import checkpoint, materialize_to_parquet

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 1 << 30

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

# The standard WARC profile URI for a revisit with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class WarcArchive:
    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            index_path(self.folder)
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index entries (default: all), decompressing only the frames they are in.

        ``payload_bytes`` and ``payload_digest`` describe the full payload, and responses are validated against
        them. A revisit has no ``payload`` of its own, but references the page and the record that store it.
        """
        locations = (self.index() if entries is None else entries).select(
            "bundle", "frame", "offset", "length"
        )
        partitioned = locations.repartitionByRange(
            get_shuffle_partitions(self.spark), *locations.columns
        )
        read = partial(
            _read_records, folder_uri=get_qualified_uri(self.spark, self.folder)
        )
        return partitioned.sortWithinPartitions(*locations.columns).mapInArrow(
            read, from_arrow_schema(RECORD_SCHEMA)
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by the ``record_id`` column, resolving each revisit's ``payload`` from its response.

        Ids are deduplicated, and null or unknown ids are ignored. All revisits of a response share one read.
        """
        records = materialize_to_parquet(self._read_ids(record_ids))
        revisits = records.where("record_type = 'revisit'").drop("payload")
        referenced = self._read_ids(
            revisits.selectExpr("refers_to_record as record_id")
        )
        payloads = materialize_to_parquet(
            referenced.selectExpr("record_id as refers_to_record", "payload")
        )
        resolved = skew_safe_join(revisits, payloads, ["refers_to_record"])
        return records.where("record_type = 'response'").unionByName(resolved)

    def _read_ids(self, record_ids: DataFrame) -> DataFrame:
        distinct_ids = checkpoint(record_ids.select("record_id").distinct())
        return self.read(
            skew_safe_join(self.index(), distinct_ids, ["record_id"], "left_semi")
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> WarcArchive:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder, dated ``captured_at`` or now."""
    spark = pages.sparkSession
    write = partial(
        _write_bundles,
        folder_uri=create_output_folder(spark, folder),
        date=f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    _plan_records(pages).mapInArrow(
        write, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(index_path(folder))
    return WarcArchive(spark, folder)


def _plan_records(pages: DataFrame) -> DataFrame:
    """Build the response and revisit rows to write, in an order that is deterministic across task retries.

    Payloads are deduplicated before their only shuffle, and revisits are built without them.
    """
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        or_empty("html").cast("binary").alias("payload"),
    ).withColumns(
        {"digest": F.unhex(F.sha1("payload")), "payload_bytes": F.length("payload")}
    )
    metadata = materialize_to_parquet(
        captures.drop("payload").withColumn("row", F.monotonically_increasing_id())
    )
    originals = checkpoint(
        metadata.groupBy("digest")
        .agg(
            F.min(F.struct(F.isnull("page_id"), "page_id", "url", "row")).alias(
                "first"
            ),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "digest",
            "first.page_id as refers_to",
            "first.url as refers_to_url",
            "first.row as first_row",
        )
    )
    responses = first_per_group(
        captures, ["digest"], [F.asc_nulls_last("page_id"), "url"]
    )
    revisits = (
        skew_safe_join(metadata, originals, ["digest"])
        .where("row != first_row")
        .withColumns(
            {
                "record_id": _record_id("digest", "row"),
                "refers_to_record": _record_id("digest"),
            }
        )
        .sortWithinPartitions("row")
        .drop("row", "first_row")
    )
    return responses.withColumn("record_id", _record_id("digest")).unionByName(
        revisits, allowMissingColumns=True
    )


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response without a lookup."""
    hex_digest = F.md5(F.concat_ws(":", *map(F.hex, columns)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _write_bundles(
    batches: Batches, folder_uri: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Batches:
    def write_and_index_records() -> Iterator[dict]:
        captures = _iter_rows(batches)
        bundle_numbers = count()
        for first_capture in captures:
            bundle = part_file_name(next(bundle_numbers), ".warc.zst")
            with create_file(folder_uri, bundle) as stream:
                writer = SeekableWriter(stream, frame_bytes)
                for capture in chain([first_capture], captures):
                    record = _format_record(capture, date)
                    entry = (
                        capture["record_id"],
                        capture["page_id"],
                        bundle,
                        *writer.add(record),
                        len(record),
                    )
                    yield dict(zip(INDEX_SCHEMA.names, entry))
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()

    entries = write_and_index_records()
    while chunk := list(islice(entries, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, INDEX_SCHEMA)


def _read_records(batches: Batches, folder_uri: str) -> Batches:
    for bundle, bundle_entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with open_file(folder_uri, bundle) as file:
            reader = SeekableReader(file)
            for frame_number, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_number)
                records = [
                    frame[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, records)), RECORD_SCHEMA
                )


def _format_record(capture: dict, date: str) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["payload_bytes"],
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (capture["payload"] or b"")
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"], safe=string.punctuation),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if capture["refers_to_record"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{capture['refers_to_record']}>",
            "WARC-Refers-To-Target-URI": quote(
                capture["refers_to_url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": capture["refers_to"],
        }
    return _format_head("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_head(record)
    http_headers, payload = _parse_head(body[: int(fields["Content-Length"])])
    record_id = fields["WARC-Record-ID"].strip("<>")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != base64.b32decode(digest):
        raise ValueError(f"the payload of record {record_id} doesn't match its digest")
    page_id, refers_to = (
        fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "record_id": record_id,
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
        "payload": payload if is_response else None,
    }


def _format_head(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_head(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()
