"""Test repair of deliberately corrupted archives, and archiving when some partitions cannot be written."""

import json
import shutil
from pathlib import Path

import pytest

from crawlweave.plans.archive_repair import repair_archive
from crawlweave.plans.archiving import IncompleteArchiveError, archive_by_upload_date
from crawlweave.sinks.archive import Archive, to_archive_lines
from crawlweave.sinks.landed_archive import LandedArchive
from crawlweave.sinks.warehouse import Warehouse
from tests.support import session_settings, write_tables

# (crawl ID, upload day) for each post. Both crawls have the same context, so they share partition directories.
POSTS = [
    ("a", "01"),
    ("a", "01"),
    ("b", "01"),
    ("a", "02"),
    ("b", "03"),
    ("b", "03"),
    ("a", "04"),
    ("b", "05"),
]


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("landed"),
        crawls=[
            {"crawl_id": crawl_id, "platform": "tiktok", "competitor": "A/b=c+ %41 é"}
            for crawl_id in "ab"
        ],
        raw_posts=[
            {
                "row_id": row_id,
                "crawl_id": crawl_id,
                "payload": json.dumps({"createTimeISO": f"2025-06-{day}"}),
            }
            for row_id, (crawl_id, day) in enumerate(POSTS)
        ],
    )


@pytest.fixture(scope="module")
def sound_archive(spark, landed, tmp_path_factory) -> Path:
    out_dir = tmp_path_factory.mktemp("sound")
    archive_by_upload_date(spark, landed, str(out_dir))
    return out_dir


def _find_day_file(out_dir: str, day: str) -> Path:
    (file,) = Path(out_dir).glob(f"archive/**/day={day}/part-*")
    return file


def _collect_findings(df) -> dict[tuple[str, str], tuple[str, int, int]]:
    return {
        (row.crawl_id, row.day): (row.finding, row.found_records, row.final_records)
        for row in df.collect()
    }


def _read_manifest_row_ids(spark, out_dir: str | Path) -> list[int]:
    """Return the sorted row IDs of each group's records, read from the files the manifest lists for that group."""
    return sorted(
        record["row_id"]
        for group in Warehouse(spark, str(out_dir)).archive_manifest().read().collect()
        for file_name in group.files
        for line in Path(out_dir, "archive", file_name).read_bytes().splitlines()
        if line.startswith(b"{")
        and (record := json.loads(line))["crawl_id"] == group.crawl_id
    )


def _fail_append_for_day(monkeypatch, day: str) -> None:
    original_append = Archive.append

    def failing_append(archive: Archive, lines, name: str) -> int:
        return original_append(
            archive,
            lines.filter(
                f"if(day = '{day}', raise_error('a made-up full disk'), true)"
            ),
            name,
        )

    monkeypatch.setattr(Archive, "append", failing_append)


def test_manifest_lists_files_for_each_group(spark, sound_archive):
    assert _read_manifest_row_ids(spark, sound_archive) == list(range(len(POSTS)))


def test_repair_rewrites_only_corrupted_groups(spark, landed, sound_archive, out_dir):
    shutil.copytree(sound_archive, out_dir)
    shared_file, duplicated_file, malformed_file = (
        _find_day_file(out_dir, day) for day in ("01", "03", "05")
    )
    lines = sorted(
        shared_file.read_text("utf-8").splitlines(),
        key=lambda line: json.loads(line)["row_id"],
    )
    shared_file.write_text(
        "\n".join(
            [lines[0][:-9], *lines[1:], '{"crawl_id": "delivered", "row_id": -1}']
        ),
        "utf-8",
    )
    _find_day_file(out_dir, "02").unlink()
    duplicated_file.write_bytes(duplicated_file.read_bytes() * 2)
    malformed_file.write_bytes(malformed_file.read_bytes() + b"\xff[1]\n")

    assert _collect_findings(repair_archive(spark, landed, out_dir)) == {
        ("a", "01"): ("short", 1, 2),
        ("b", "01"): ("intact", 1, 1),
        ("a", "02"): ("lost", 0, 1),
        ("b", "03"): ("surplus", 4, 2),
        ("a", "04"): ("intact", 1, 1),
        ("b", "05"): ("intact", 1, 1),
    }
    warehouse = Warehouse(spark, out_dir)
    assert _read_manifest_row_ids(spark, out_dir) == list(range(-1, len(POSTS)))
    assert (
        _find_day_file(out_dir, "04")
        and _find_day_file(out_dir, "05") == malformed_file
    )
    assert {
        Path(out_dir, "archive", row.file)
        for row in warehouse.archive().superseded_files().collect()
    } == {
        shared_file,
        duplicated_file,
    }
    unreadable = warehouse.table("archive_unreadable_lines").read().collect()
    assert {
        Path(out_dir, "archive", row.file): row.unreadable_lines for row in unreadable
    } == {shared_file: 1, malformed_file: 1}
    assert warehouse.archive().read().count() == len(POSTS) + 2

    assert {
        finding
        for finding, *_ in _collect_findings(
            repair_archive(spark, landed, out_dir)
        ).values()
    } == {"intact"}
    assert (
        sum(
            row.record_count
            for row in archive_by_upload_date(spark, landed, out_dir).collect()
        )
        == len(POSTS) + 1
    )


def test_repair_rereads_only_files_with_lines_to_keep(
    spark, landed, sound_archive, out_dir, monkeypatch
):
    shutil.copytree(sound_archive, out_dir)
    for day, crawl_id in (("01", "a"), ("03", "b"), ("04", "a")):
        file = _find_day_file(out_dir, day)
        file.write_bytes(
            file.read_bytes() + json.dumps({"crawl_id": crawl_id}).encode()
        )
    original_lines = Archive.lines
    reread_file_ids = []

    def spy_lines(archive: Archive, file_ids=None, loads=None):
        if file_ids is not None:
            reread_file_ids.extend(file_ids := list(file_ids))
        return original_lines(archive, file_ids, loads)

    monkeypatch.setattr(Archive, "lines", spy_lines)
    repair_archive(spark, landed, out_dir)
    assert len(reread_file_ids) == 1
    assert _read_manifest_row_ids(spark, out_dir) == list(range(len(POSTS)))


def test_low_volume_months_use_one_write_task_and_high_volume_month_uses_many(
    spark, out_dir
):
    posts = spark.range(12_060).selectExpr(
        "id AS row_id",
        "if(id < 60, 'quiet', 'busy') AS competitor",
        "date_add(DATE '2025-06-01', int(if(id < 60, id, id % 30))) AS upload_date",
        *(
            f"'tiktok' AS {name}"
            for name in ("crawl_id", "platform", "brand", "category")
        ),
    )
    landed_archive = LandedArchive(Warehouse(spark, out_dir))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        landed_archive.add(
            posts, lines := to_archive_lines(posts, "tiktok", "upload_date")
        )
    # The part number in each file name identifies the task that wrote it.
    quiet_task_ids, busy_task_ids = (
        [
            file.name.split("-")[1]
            for file in Path(out_dir).glob(f"archive/*/*/competitor={name}/**/part-*")
        ]
        for name in ("quiet", "busy")
    )
    assert (len(quiet_task_ids), len(set(quiet_task_ids))) == (60, 1)
    assert len(busy_task_ids) == 30 and len(set(busy_task_ids)) > 4
    assert (
        landed_archive.archive.read().columns == lines.columns
        and landed_archive.archive.read().count() == 12_060
    )


def test_unwritable_group_does_not_block_others_in_archive_without_load_partitions(
    spark, landed, sound_archive, out_dir, monkeypatch
):
    (load_dir,) = sound_archive.glob("archive/load=*")
    shutil.copytree(
        load_dir,
        f"{out_dir}/archive",
        ignore=shutil.ignore_patterns("day=02", "day=03", "_*"),
    )
    with monkeypatch.context() as patch:
        _fail_append_for_day(patch, "03")
        findings = _collect_findings(
            repair_archive(spark, landed, out_dir, retry_pause=0)
        )
    assert (findings["a", "01"], findings["a", "02"], findings["b", "03"]) == (
        ("intact", 2, 2),
        ("lost", 0, 1),
        ("lost", 0, 0),
    )
    report = sorted(
        map(tuple, Warehouse(spark, out_dir).table("archive_report").read().collect())
    )
    assert report == [("a", 3, 4, [], True), ("b", 2, 2, ["2025-06-03"], False)]

    findings = _collect_findings(repair_archive(spark, landed, out_dir))
    assert [
        group for group, (finding, *_) in findings.items() if finding != "intact"
    ] == [("b", "03")]
    assert _read_manifest_row_ids(spark, out_dir) == list(range(len(POSTS)))


def test_archiving_records_failed_group_and_rerun_writes_only_that_group(
    spark, landed, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        IncompleteArchiveError, match="1 groups .* full disk"
    ):
        _fail_append_for_day(patch, "02")
        archive_by_upload_date(spark, landed, out_dir, retry_pause=0)
    manifest = Warehouse(spark, out_dir).archive_manifest()
    assert [
        (row.day, row.files) for row in manifest.read().collect() if not row.success
    ] == [("02", [])]
    files_before = set(Path(out_dir).glob("archive/**/part-*"))

    archive_by_upload_date(spark, landed, out_dir, audit=True)
    assert set(Path(out_dir).glob("archive/**/part-*")) - files_before == {
        _find_day_file(out_dir, "02")
    }
    assert all(row.success for row in manifest.read().collect())
    assert _read_manifest_row_ids(spark, out_dir) == list(range(len(POSTS)))
