"""Tests for CLI commands not covered by the end-to-end tests."""

from __future__ import annotations

from tests import brute_force
from tests.helpers import assert_same_rows, run_duckdb_query
from vintagelake import cli
from vintagelake.plans import manifest
from vintagelake.queries.context import Inputs
from vintagelake.streaming import feed_health, inbox

SECTORS_TOML = """
[[source]]
name = "sectors"
objects = 'sector'
format = "delimited"
keys = ["sector_code"]
history = 1
columns = [{ name = "sector_code" }, { name = "sector_name" }]
"""


def test_query_writes_its_result(spark, awkward, tmp_path):
    output_path = str(tmp_path / "periods")
    assert (
        cli.main(["--output", output_path, "query", "curate_periods", awkward], spark)
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_duckdb_query("curate_periods", awkward)
    )


def test_merge_can_preserve_first_seen_timestamps(spark, awkward):
    lake = Inputs(spark, awkward).lake_with_manifest()
    assert cli.main(["merge", awkward, lake.root, "--keep-first-seen"], spark) == 0
    expected = run_duckdb_query("manifest_upsert_keep_first_seen", awkward)
    assert_same_rows(manifest.read_manifest(lake), expected)


def test_onboard_reads_config_file(spark, awkward, lake, tmp_path):
    config_path = tmp_path / "sources.toml"
    config_path.write_text(SECTORS_TOML)
    assert cli.main(["onboard", str(config_path), awkward, lake.root], spark) == 0
    assert not lake.table("onboarded.sectors").read().isEmpty()


def test_follow_processes_pending_inbox_files(spark, awkward, lake, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    inbox.deliver(Inputs(spark, awkward).api_responses, inbox_dir)
    assert cli.main(["follow", "responses", inbox_dir, lake.root], spark) == 0
    assert not feed_health.read_counts(lake).isEmpty()


def test_mirrored_file_is_landed_and_can_be_scanned(spark, lake, tmp_path, capsys):
    (tmp_path / "copy").mkdir()
    (tmp_path / "copy" / "pr.sector").write_text("Sector Code\n007\n")
    (tmp_path / "copy" / "feed.json").write_text('{"data": [{"Year": "2020"}]}')
    assert cli.main(["mirror", str(tmp_path / "copy"), "office", lake.root], spark) == 0
    landing_glob = f"{lake.root}/raw/office/inbound/*/*"
    assert cli.main(["scan", f"{landing_glob}/pr.sector"], spark) == 0
    assert (
        cli.main(["scan", f"{landing_glob}/feed.json", "--fields", "Year=int"], spark)
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(cell in stdout for cell in ("sector_code|", " 007|", "|year|", "|2020|"))


def test_replay_writes_archive_history(spark, awkward, lake):
    for _ in range(2):
        assert cli.main(["replay", awkward, lake.root], spark) == 0
    expected = brute_force.replay_archive_history(awkward)
    assert_same_rows(lake.table("silver.replayed_observations").read(), expected)
    reasons = {
        row.reason for row in lake.table("audit.skipped_versions").read().collect()
    }
    assert expected and "missing_columns" in reasons and None not in reasons


def test_failed_command_logs_error_and_exits_nonzero(spark, lake, caplog):
    assert cli.main(["publish", lake.root], spark) == 1
    assert "no table has been stored" in caplog.text
