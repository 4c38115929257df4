"""Tests for file-based event logs. The corrupt files are synthetic and intentionally invalid."""

import gzip
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import zstandard

from stagescope import jobs
from stagescope.errors import BadLogError, NoStagesError
from stagescope.operators.logs import DecodedLogs
from stagescope.plans.archive.analysis import analyze_event_logs
from stagescope.session import MAX_SPLIT_BYTES, scoped_settings
from stagescope.sources.archive import Archive, write_files
from stagescope.sources.tables import read_table
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    get_expected_rows,
    read_json_output,
    encode_event_log,
    log_files,
    run_duckdb_query,
    run,
    skewed_stage_events,
    stage_submitted_event,
    read_text_output,
    values,
    write_tables,
)


def decode_log_file(name: str, data: bytes) -> str:
    if name.lower().endswith(".gz"):
        return gzip.decompress(data).decode()
    if name.lower().endswith((".zst", ".zstd")) and data:
        decompressor = zstandard.ZstdDecompressor().decompressobj()
        text = decompressor.decompress(data).decode()
        if not decompressor.eof:
            raise EOFError
        return text + decode_log_file(name, decompressor.unused_data)
    return data.decode()


class ReferenceArchive:
    """Reference reader that loads an archive into a table of lines, so the SQL for shipped logs can run on it."""

    def __init__(self, data_dir: str, output_dir: Path):
        self.states = {
            row["log_path"]: row["verdict"]
            for row in get_expected_rows(data_dir, "log_archive_catalog")
        }
        texts_by_log = defaultdict(dict)
        for file in run_duckdb_query(data_dir, "from log_files"):
            parts = file["file_path"].split("/")
            log_path = "/".join(parts[:2])
            is_event_file = len(parts) == 2 or (
                len(parts) == 3 and parts[2].startswith("events_")
            )
            if self.states[log_path] == "ok" and is_event_file:
                try:
                    texts_by_log[log_path][parts[-1]] = decode_log_file(
                        parts[-1], file["file_bytes"]
                    )
                except (EOFError, UnicodeDecodeError):
                    self.states[log_path] = "unreadable"
        lines = [
            {
                "log_id": path,
                "file_name": name,
                "line_no": line_no,
                "line_text": line.decode(),
                "received_at": BASE_TIME,
            }
            for path, files in texts_by_log.items()
            for name, text in files.items()
            for line_no, line in enumerate(text.encode().splitlines(), 1)
            if self.states[path] == "ok"
        ]
        self.source = data_dir
        self.data_dir = write_tables(output_dir, log_lines=lines)
        self.states |= {
            row["log_id"]: row["verdict"]
            for row in get_expected_rows(self.data_dir, "log_integrity")
        }

    def stage_findings(self) -> list[dict]:
        findings_by_stage = defaultdict(list)
        for row in get_expected_rows(self.data_dir, "analyze_shipped_logs"):
            findings_by_stage[row["log_id"], row["stage_id"]].append(
                (row["code"], row["finding_order"])
            )
        return [
            {
                "log_path": row["log_id"],
                "stage_id": row["stage_id"],
                "code": code,
                "finding_order": order,
                **{
                    column: row[column]
                    for column in ("stage_name", "stage_status", "task_count")
                },
            }
            for row in get_expected_rows(self.data_dir, "ingest_log_stages")
            for code, order in findings_by_stage[row["log_id"], row["stage_id"]]
            or [("NONE", 0)]
        ]


@pytest.fixture(params=["sample", "awkward"])
def unpacked(request, tmp_path) -> ReferenceArchive:
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return ReferenceArchive(
        request.getfixturevalue(request.param), tmp_path / "unpacked"
    )


def test_lines_match_reference(spark, unpacked, output):
    expected = [
        {
            "log_path": row["log_id"],
            **{
                column: row[column]
                for column in ("line_number", "file_name", "line_text")
            },
        }
        for row in get_expected_rows(unpacked.data_dir, "numbered_lines")
        if not row["is_blank"]
    ]
    assert_same_rows(jobs.read_log_archive(spark, unpacked.source, output), expected)
    rejected = {
        path: state
        for path, state in unpacked.states.items()
        if state not in ("ok", "truncated", "corrupt")
    }
    assert (
        dict(values(spark.read.parquet(f"{output}/quarantine"), "log_path", "reason"))
        == rejected
    )


def test_findings_match_reference(spark, unpacked, output):
    assert_same_rows(
        jobs.analyze_log_archive(spark, unpacked.source, output),
        unpacked.stage_findings(),
    )
    problems_df = spark.read.parquet(f"{output}/quarantine", f"{output}/warnings")
    assert values(problems_df, "log_id", "reason") == sorted(
        item for item in unpacked.states.items() if item[1] != "ok"
    )


def test_streaming_final_state_matches_reference(spark, unpacked):
    findings = unpacked.stage_findings()
    stage_counts = Counter(
        row["log_path"] for row in findings if row["finding_order"] <= 1
    )
    code_counts = Counter((row["log_path"], row["code"]) for row in findings)
    assert values(jobs.stream_log_archive(spark, unpacked.source, deliveries=2)) == [
        (
            path,
            state,
            stage_counts[path],
            *(
                code_counts[path, code]
                for code in ("DATA_SKEW", "GC_PRESSURE", "SPILL_PRESSURE")
            ),
        )
        for path, state in sorted(unpacked.states.items())
    ]


def test_write_files_preserves_paths_and_bytes(spark, awkward, tmp_path):
    archive_dir = tmp_path / "an archive é"
    write_files(read_table(spark, awkward, "log_files"), str(archive_dir))
    written = {
        str(path.relative_to(archive_dir)): path.read_bytes()
        for path in archive_dir.rglob("*")
        if path.is_file()
    }
    assert written == {
        file["file_path"]: file["file_bytes"]
        for file in run_duckdb_query(awkward, "from log_files")
    }


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("run-1/../../outside", b"x")], "file_path string, file_bytes binary"
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        write_files(files_df, str(tmp_path / "archive"))
    assert not (tmp_path / "outside").exists()


def write_archive_files(archive_dir: Path, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_bytes(data)
    return str(archive_dir)


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 16, 56])
def test_numbered_lines_are_independent_of_split_size(spark, tmp_path, split_bytes):
    texts = {
        "mixed": "é1\r\n\r\n2\r3\n\n\na long line of 在庫\r\r\nlast",
        "carriage": "a\rb\r\rc\r",
        "feeds": "\n\nx\n",
    }
    root = write_archive_files(
        tmp_path / "logs", {name: text.encode() for name, text in texts.items()}
    )
    with scoped_settings(spark, {MAX_SPLIT_BYTES: str(split_bytes)}):
        lines_df, _ = Archive.open(spark, root).numbered_lines()
        assert values(lines_df, "log_id", "line_no", "line_text") == [
            (name, line_no, line)
            for name in sorted(texts)
            for line_no, line in enumerate(texts[name].splitlines(), 1)
        ]


@pytest.mark.parametrize(("suffix", "pack"), [("", bytes), (".gz", gzip.compress)])
def test_small_logs_are_batched_into_shared_tasks(spark, tmp_path, suffix, pack):
    texts = {f"app-{i}{suffix}": f"line {i}" for i in range(200)}
    root = write_archive_files(
        tmp_path, {name: pack(text.encode()) for name, text in texts.items()}
    )
    original_conf = spark.conf.getAll
    lines_df, unreadable_df = Archive.open(spark, root, depth=1).read()
    assert (
        values(lines_df, "log_id", "line_text") == sorted(texts.items())
        and unreadable_df.isEmpty()
    )
    assert len(lines_df.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.getAll == original_conf


def test_uncompressed_logs_are_scanned_without_python_udfs(spark, tmp_path):
    root = write_archive_files(
        tmp_path,
        {
            "app": encode_event_log(skewed_stage_events()),
            "roll/events_1_b": b"{}",
            "roll/appstatus_b": b"",
        },
    )
    plan = (
        Archive.open(spark, root, depth=1)
        .lines()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "FileScan text" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_reads_logs_from_hadoop_only_filesystem(spark, tmp_path):
    log_bytes = encode_event_log(skewed_stage_events())
    write_archive_files(
        tmp_path / "a b+c",
        {
            "plain %41+": log_bytes,
            "packed.gz": gzip.compress(log_bytes),
            "cut.zst": b"(\xb5/\xfd",
        },
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./logs", tmp_path.as_uri()
    )
    logs = DecodedLogs.from_archive(Archive.open(spark, "viewfs://tests/logs/a b+c"))
    assert values(logs.stages(), "log_id", "task_count") == [
        ("packed.gz", 8),
        ("plain %41+", 8),
    ]
    assert values(logs.problems(), "log_id", "reason") == [("cut.zst", "unreadable")]


def test_open_accepts_single_log_directory_or_archive_root(spark, tmp_path):
    names = [
        "run-1/app-1.gz",
        "run-1/eventlog_v2_app-2/events_1_app-2",
        "run-1/eventlog_v2_app-2/appstatus_app-2",
    ]
    root = write_archive_files(tmp_path / "archive", dict.fromkeys(names, b""))

    def list_logs(path):
        return values(Archive.open(spark, path).catalog(), "log_path", "layout")

    assert list_logs(f"{root}/run-1/app-1.gz") == [("app-1.gz", "single")]
    assert list_logs(f"{root}/run-1/eventlog_v2_app-2/") == [
        ("eventlog_v2_app-2", "rolling")
    ]
    assert list_logs(f"{root}/run-1") == [
        ("app-1.gz", "single"),
        ("eventlog_v2_app-2", "rolling"),
    ]
    assert list_logs(root) == [
        ("run-1/app-1.gz", "single"),
        ("run-1/eventlog_v2_app-2", "rolling"),
    ]
    with pytest.raises(FileNotFoundError):
        list_logs(f"{root}/run-2")


def test_report_lists_stages_in_order_with_warnings_explanations_and_evidence(
    spark, tmp_path, output
):
    files = {
        "a": encode_event_log(
            [
                stage_submitted_event(10, name="größe"),
                *skewed_stage_events(9),
                '{"Event',
            ]
        ),
        "b.lz4": b"x",
    }
    analyze_event_logs(spark, write_archive_files(tmp_path / "logs", files), output)
    expected_patterns = [
        "== a ==",
        "warning: the last line, 12, is cut off and was skipped",
        r"Stage 9: join at job.py:7 \[completed\] \(8 tasks\)",
        r"  DATA_SKEW \[rank 1\]",
        "    The stage waited for a straggler .*",
        r'    \{"largest_partition_shuffle_record_share":0.0,.*"threshold_shuffle_vs_uniform":2.5\}',
        r"Stage 10: größe \[incomplete\] \(0 tasks\)",
        "  no findings",
        "== b.lz4 ==",
        r"not analysed: unsupported_codec \(lz4\)",
    ]
    assert re.fullmatch(
        "\n".join(expected_patterns) + "\n", read_text_output(f"{output}/report")
    )


def test_log_renamed_after_listing_does_not_fail_other_logs(spark, tmp_path):
    root = write_archive_files(
        tmp_path,
        dict.fromkeys(["a", "b.inprogress"], encode_event_log(skewed_stage_events())),
    )
    archive = Archive.open(spark, root)
    (tmp_path / "b.inprogress").rename(tmp_path / "b")
    logs = DecodedLogs.from_archive(archive)
    assert values(logs.stages(), "log_id") == [("a",)]
    assert values(logs.problems(), "log_id", "reason") == [
        ("b.inprogress", "unreadable")
    ]


def test_unknown_stage_id_raises_no_stages_error(spark, tmp_path):
    root = write_archive_files(
        tmp_path, {"app": encode_event_log(skewed_stage_events(1))}
    )
    with pytest.raises(NoStagesError, match="no stage 7"):
        analyze_event_logs(spark, f"{root}/app", stage_id=7)


def test_strict_mode_rejects_unsupported_codec(spark, tmp_path):
    root = write_archive_files(tmp_path, {"app.snappy": b"x"})
    with pytest.raises(BadLogError, match="unsupported_codec"):
        analyze_event_logs(spark, f"{root}/app.snappy", strict=True)


def test_runs_are_summarized_regardless_of_log_status(spark, tables, output):
    skewed_log = encode_event_log(skewed_stage_events(4) + skewed_stage_events(3))
    files = {
        "run-1/app.gz": gzip.compress(skewed_log + b'{"cut'),
        "run-2/app": encode_event_log([stage_submitted_event()]),
        "run-3/app": b"not json\n" + skewed_log,
        "run-4/first": skewed_log,
        "run-4/second": skewed_log,
        "run-6/app.lz4": b"x",
        "run-7/app": skewed_log,
    }
    runs = [
        run(run_id, capture="files", wall_time_seconds=1.5) for run_id in range(1, 7)
    ] + [run(7)]
    summaries_df = jobs.summarize_runs(
        spark, tables(job_runs=runs, log_files=log_files(files)), output
    )
    empty_summary = (None, None, 0, None, "", 1.5)
    assert values(summaries_df.drop("run_mode")) == [
        (1, "ok", "run-1/app.gz", 3, "completed", 8, 9.0, "DATA_SKEW", 1.5),
        (2, "ok", "run-2/app", *empty_summary),
        (3, "bad_log", "run-3/app", *empty_summary),
        (4, "many_logs", None, *empty_summary),
        (5, "no_log", None, *empty_summary),
        (6, "bad_log", "run-6/app.lz4", *empty_summary),
    ]
    saved_summaries = {
        summary["run_id"]: summary
        for summary in read_json_output(f"{output}/summaries")
    }
    assert saved_summaries[1]["evidence"]["DATA_SKEW"]["task_count"] == 8
    assert saved_summaries[1]["evidence"]["DATA_SKEW"]["p95_task_ms"] is None
    assert (saved_summaries[5]["stage_id"], saved_summaries[5]["evidence"]) == (
        None,
        {},
    )
    assert "corrupt at line 1" in saved_summaries[3]["problem"]
