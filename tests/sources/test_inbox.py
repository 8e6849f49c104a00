"""Tests for discovering and selecting landed files."""

import os

import pyarrow.parquet as pq

from tallyhouse.sources.inbox import (
    filter_files_by_name,
    get_latest_files,
    get_latest_file_metadata,
    read_inbox,
    scan_directory,
    with_file_bytes,
)
from tests.support.comparing import assert_rows
from tests.support.files import make_inbox_df


def test_selects_latest_matching_file_per_folder(spark):
    files_df = make_inbox_df(
        spark,
        ("north", "accounts_2.csv", "older, despite its name", 5),
        ("north", "ACCOUNTS_1.CSV", "newest match", 2),
        ("north", "accounts_3.csv.tmp", "no match", 0),
        ("south", "accounts_a.csv", "tied", 1),
        ("south", "accounts_b.csv", "tied, larger id", 1),
        ("west", "readme.csv", "no match", 1),
    )
    latest_df = get_latest_files(
        filter_files_by_name(files_df, "accounts", ".csv")
    ).select("folder", "file_name")
    assert_rows(latest_df, [("north", "ACCOUNTS_1.CSV"), ("south", "accounts_b.csv")])


def test_metadata_query_pushes_down_inbox_filter_and_prunes_file_bytes(
    spark, data_dir, capsys
):
    get_latest_file_metadata(read_inbox(spark, data_dir, "cards")).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(inbox,cards)" in plan
    assert "file_bytes" not in plan


def test_directory_inbox_does_not_open_older_files(spark, tmp_path):
    (tmp_path / "north").mkdir()
    for age, name in enumerate(["new drop.csv", "old.csv"]):
        path = tmp_path / "north" / name
        path.write_text(name)
        os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))
    files_df = scan_directory(spark, str(tmp_path))
    path.unlink()
    latest_df = with_file_bytes(get_latest_files(files_df))
    assert_rows(
        latest_df.select("folder", "file_name", "file_bytes"),
        [("north", "new drop.csv", b"new drop.csv")],
    )


def test_scan_handles_nested_folders_empty_files_and_special_names(spark, tmp_path):
    contents = {
        "a/2025/x.csv": b"a",
        "b/2025/x.csv": b"b",
        "b/2025/y.csv": b"",
        "_top 1+1%20#?.gz": b"c",
        "я/.x": b"d",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, 0))
    latest_df = with_file_bytes(
        get_latest_files(scan_directory(spark, str(tmp_path)))
    ).select("folder", "file_name", "file_bytes")
    del contents["b/2025/x.csv"]
    assert_rows(
        latest_df,
        [(*name.rpartition("/")[::2], content) for name, content in contents.items()],
    )
    assert scan_directory(spark, str(tmp_path / "absent")).isEmpty()


def test_table_inbox_does_not_read_bytes_of_older_files(spark, tmp_path):
    path = tmp_path / "files.parquet"
    files_df = make_inbox_df(
        spark, ("a", "old.csv", "old", 24), ("a", "new.csv", "new")
    )
    pq.write_table(files_df.toArrow(), path, row_group_size=1)
    # Corrupt the older file's file_bytes column chunk so that any attempt to read it fails.
    old_chunk = pq.read_metadata(path).row_group(0).column(4)
    with path.open("r+b") as stream:
        stream.seek(old_chunk.dictionary_page_offset)
        stream.write(b"\xff" * old_chunk.total_compressed_size)
    assert_rows(
        get_latest_files(spark.read.parquet(str(path))).select("file_bytes"),
        [(b"new",)],
    )
