"""Tests for failure recovery and validation in tables, scratch space and raw file storage."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import day, read_files, make_df, local_path, collect_sorted_rows
from vintagelake.errors import MissingTableError, WriteConflictError
from vintagelake.plans import archive
from vintagelake.sources import plain_files, scratch
from vintagelake.sources.file_io import RawStore


def test_failed_commit_preserves_previous_version_and_allows_next_write(spark, lake):
    table = lake.table("silver.numbers")
    table.write(spark.range(1))
    with pytest.raises(SparkRuntimeException), table.next_version() as version:
        version.append(spark.range(5), "log")
        version.write(
            spark.range(1).select(F.raise_error("lost").cast("long").alias("id"))
        )
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert table.read_or_empty("id bigint", "log").isEmpty()
    assert (
        collect_sorted_rows(table.write(spark.range(7, 8)))
        == collect_sorted_rows(table.read())
        == [(7,)]
    )


def test_append_preserves_snapshot_isolation_for_readers(spark, lake):
    table = lake.table("audit.numbers")
    table.append(spark.range(1))
    snapshot_df = table.read()
    assert collect_sorted_rows(table.append(spark.range(1, 2))) == [(1,)]
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(snapshot_df) == [(0,)]


def test_write_conflict_aborts_stale_commit(spark, lake):
    table = lake.table("audit.numbers")
    with pytest.raises(WriteConflictError), table.next_version() as stale_version:
        stale_version.append(spark.range(1))
        lake.table("audit.numbers").append(spark.range(1, 2))
    assert collect_sorted_rows(table.read()) == [(1,)]


def test_missing_table_error_includes_table_path(lake):
    with pytest.raises(MissingTableError, match="silver/series"):
        lake.table("silver.series").read()


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = local_path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    checkpointed_df = scratch.checkpoint_dataframe(spark.range(2))
    with scratch.StagingArea(spark) as staging:
        assert staging.keep(spark.range(3)).count() == 3
        assert local_path(staging.uri).parent == checkpoint_dir
    assert not local_path(staging.uri).exists()
    assert checkpointed_df.count() == 2


def test_raw_file_is_written_once(tmp_path):
    store = RawStore(f"file:{tmp_path}")
    assert (
        store.write_once("a/b.gz", b"\xff")
        == store.write_once("a/b.gz", b"\xff")
        == b"\xff"
    )
    with pytest.raises(FileExistsError):
        store.write_once("a/b.gz", b"other")
    assert read_files(str(tmp_path)) == {"a/b.gz": b"\xff"}


def test_concurrent_calls_return_results_in_input_order(tmp_path):
    store = RawStore(f"file:{tmp_path}")
    store.remote = True
    paths = [f"shared/{i % 30}" for i in range(50)]
    contents = [path.encode() for path in paths]
    assert list(store.each(store.write_once, paths, contents)) == contents
    assert len(read_files(str(tmp_path))) == 30


def test_raw_store_prevents_path_traversal(tmp_path):
    store = RawStore(f"file:{tmp_path}/root")
    paths = ["../escape", "/absolute", "a/../../b", "nul\0", "x" * 300]
    for path in paths:
        store.write_once(path, path.encode())
    assert [store.read_block(path, 0, None).decode() for path in paths] == paths
    assert [name.split("/")[0] for name in read_files(str(tmp_path))] == ["root"] * len(
        paths
    )


@settings(database=None, deadline=None)
@given(
    mark=st.sampled_from(["", "﻿"]),
    text=st.text("aé\t\r\n", max_size=40),
    block_bytes=st.integers(1, 12),
)
def test_block_reads_return_each_data_line_exactly_once(
    tmp_path_factory, mark, text, block_bytes
):
    def split_lines(content):
        return re.findall(r"[^\r\n]+", content.decode("utf-8-sig"))

    content = (mark + text).encode()
    store = RawStore(f"file:{tmp_path_factory.mktemp('raw')}")
    store.write_once("file", content)
    offsets = range(0, max(len(content), 1), block_bytes)
    byte_ranges = zip(offsets, [*offsets[1:], None], strict=True)
    blocks = [
        split_lines(store.read_block("file", start, end)) for start, end in byte_ranges
    ]
    assert all(block[:1] == split_lines(content)[:1] for block in blocks)
    assert [line for block in blocks for line in block[1:]] == split_lines(content)[1:]


def test_checkpoint_supports_self_join_on_renamed_column(spark):
    df = spark.range(3).toDF("number")
    assert (
        df.join(
            scratch.checkpoint_dataframe(df.limit(1)), "number", "left_anti"
        ).count()
        == 2
    )


def test_mirrored_files_are_archived_and_corruption_is_detected(spark, lake, tmp_path):
    mirror_dir = tmp_path / "mirror"
    mirror_dir.mkdir()
    for name in ("intact", "altered"):
        (mirror_dir / name).write_bytes(b"\xff" + name.encode())
    downloads_df = plain_files.read_mirror(spark, str(mirror_dir), "a", day(1))
    landed_df = archive.land_changed_versions(lake, downloads_df)
    paths = dict(landed_df.select("source_object", "volume_path").collect())
    assert (local_path(lake.root) / paths["intact"]).read_bytes() == b"\xffintact"

    (local_path(lake.root) / paths["altered"]).write_bytes(b"rotten")
    unhashed_rows = [
        ("missing", "raw/elsewhere"),
        ("no_path", None),
        ("no_hash", paths["intact"]),
    ]
    unhashed_df = make_df(
        spark, "source_object string, volume_path string", unhashed_rows
    )
    findings_df = archive.verify_checksums(
        lake, landed_df.unionByName(unhashed_df, allowMissingColumns=True)
    )
    assert [row.finding == row.source_object for row in findings_df.collect()] == [
        True
    ] * 5


def test_read_delimited_returns_string_columns_with_lineage(spark, tmp_path):
    (tmp_path / "pr.sector").write_text(' Sector Code\tsector.name\n007\t"Mining\n08\n')
    df = plain_files.read_delimited(spark, str(tmp_path / "pr.sector"))
    assert df.columns == ["sector_code", "sector_name", "source_object", "source_file"]
    expected = [("007", '"Mining', "pr.sector"), ("08", None, "pr.sector")]
    assert collect_sorted_rows(df.drop("source_file")) == expected


def test_read_json_records_supports_multiline_documents(spark, tmp_path):
    json_path = tmp_path / "feed.json"
    json_path.write_text(
        '{"data": [\n{"Nation ID": "01", "Year": "2020"},\n{"Year": "soon"}]}'
    )
    fields = {"Nation ID": "string", "Year": "int"}
    df = plain_files.read_json_records(spark, str(json_path), fields)
    assert collect_sorted_rows(df.select("nation_id", "year")) == [
        (None, None),
        ("01", 2020),
    ]
    assert df.first().source_file.endswith(str(json_path))
