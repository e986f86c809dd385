"""Python reference implementations of the binary, JSON and stateful queries that SQL handles poorly.

Each public function is named after its query and takes the same input folder. They share no code
with the library, and replay events one at a time where the library operates on whole tables.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import statistics
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.helpers import run_duckdb_query

_OBSERVATION_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes"]
_SERIES_COLUMNS = (
    "series_id sector_code class_code measure_code duration_code seasonal base_year "
    "footnote_codes begin_year begin_period end_year end_period"
).split()
_MANIFEST_COLUMNS = (
    "source_name source_object source_url source_modified_dt source_size content_hash "
    "volume_path status first_seen_dt last_seen_dt ingested_dt landing_dir"
).split()
_REQUIRED_COLUMNS = {
    "pr.data.1.AllData": _OBSERVATION_COLUMNS,
    "pr.series": _SERIES_COLUMNS,
    "pr.period": ["period", "period_abbr", "period_name"],
    "pr.sector": ["sector_code", "sector_name"],
    **{
        f"pr.{name}": [f"{name}_code", f"{name}_text"]
        for name in ("footnote", "measure", "class", "duration", "seasonal")
    },
}
_INVALID_JSON = object()


def json_envelope_check(folder):
    return [
        (r["response_id"], r["source_name"], r["verdict"], _record_count(r))
        for r in _read_responses(folder)
    ]


def json_canonical_hash(folder):
    valid = (r for r in _read_responses(folder) if r["verdict"] != "malformed")
    return [
        (r["response_id"], r["canonical"], r["hash"], len(r["canonical"]))
        for r in valid
    ]


def stream_feed_health(folder):
    totals = defaultdict(lambda: [0, 0, 0])
    for r in _read_responses(folder):
        window_start = r["fetched_at"].replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        total = totals[window_start, r["verdict"]]
        total[0] += 1
        total[1] += _record_count(r) or 0
        total[2] += len((r["body"] or "").encode())
    return [(*key, *total) for key, total in totals.items()]


def manifest_touch_unchanged(folder):
    manifest = {
        key: {**row, "touched": False} for key, row in _read_manifest(folder).items()
    }
    for r in _read_responses(folder):
        row = manifest.get(_object_key(r))
        if row and r["verdict"] == "accepted" and r["hash"] == row["content_hash"]:
            row.update(status="active", last_seen_dt=r["fetched_at"], touched=True)
    return list(manifest.values())


def ingest_json_feeds(folder):
    manifest = _read_manifest(folder)
    landed_counts = Counter()
    for r in _get_accepted_polls(folder):
        key, fetched_at = _object_key(r), r["fetched_at"]
        row = manifest.setdefault(key, _new_manifest_row(key, fetched_at))
        row.update(status="active", last_seen_dt=fetched_at)
        if row["content_hash"] != r["hash"]:
            landed_counts[key] += 1
            row.update(
                source_url=r["source_url"],
                source_size=len(r["canonical"]),
                content_hash=r["hash"],
                source_modified_dt=None,
                ingested_dt=fetched_at,
                landing_dir=f"raw/{key[0]}/inbound",
                volume_path=f"raw/{key[0]}/inbound/population/v={fetched_at:%Y%m%dT%H%M%S%f}Z/{key[1]}",
            )
    polled_keys = {_object_key(r) for r in _read_responses(folder)}
    return [
        (*row.values(), landed_counts[key])
        for key, row in manifest.items()
        if key in polled_keys
    ]


def bronze_population_load(folder):
    latest = {_object_key(r): r for r in _get_accepted_polls(folder)}
    return [
        (*key, *record)
        for key, r in latest.items()
        for record in _parse_population_records(r)
    ]


def feed_population_stats(folder):
    by_nation = defaultdict(dict)
    populations = _deduplicate_populations(
        row[2:] for row in bronze_population_load(folder)
    )
    for (nation, year), population in populations.items():
        if 2013 <= year <= 2018:
            by_nation[nation][year] = population
    return [
        (
            nation,
            min(by_year),
            max(by_year),
            len(by_year),
            statistics.fmean(by_year.values()),
            statistics.stdev(by_year.values()) if len(by_year) > 1 else None,
        )
        for nation, by_year in by_nation.items()
    ]


def population_history(folder):
    history, open_rows = [], defaultdict(dict)
    for r in _get_accepted_polls(folder):
        snapshot = _deduplicate_populations(_parse_population_records(r))
        current = open_rows[_object_key(r)]
        for key in list(current) if snapshot else ():
            if snapshot.get(key) != current[key][-3]:
                current.pop(key)[-1] = r["fetched_at"]
        for key in snapshot.keys() - current.keys():
            current[key] = [*_object_key(r), *key, snapshot[key], r["fetched_at"], None]
            history.append(current[key])
    return history


def normalized_headers(folder):
    rows = []
    for file in filter(_is_tabular, _read_downloads(folder)):
        names = _parse_column_names(file["content"])
        for position, name in enumerate(names):
            raw_name = _parse_tsv(file["content"])[0][position]
            is_invalid = name == "" or names.count(name) > 1
            rows.append(
                (
                    *_object_key(file),
                    file["run_ts"],
                    position + 1,
                    raw_name,
                    name,
                    is_invalid,
                )
            )
    return rows


def required_columns_check(folder):
    rows = []
    for file in _read_downloads(folder):
        if required := _REQUIRED_COLUMNS.get(file["source_object"]):
            available = set(_parse_column_names(file["content"])) - {""}
            missing = set(required) - available
            column_lists = ",".join(sorted(missing)), ",".join(sorted(available))
            rows.append(
                (*_object_key(file), file["run_ts"], *column_lists, not missing)
            )
    return rows


def schema_drift(folder):
    schema_history = defaultdict(list)
    for file in filter(_is_tabular, _read_downloads(folder)):
        if names := _parse_column_names(file["content"]):
            schema_history[_object_key(file)].append((file["run_ts"], names))
    return [
        (
            *key,
            run_ts,
            prev_run_ts,
            ",".join(sorted({*new} - {*old})),
            ",".join(sorted({*old} - {*new})),
        )
        for key, versions in schema_history.items()
        for (prev_run_ts, old), (run_ts, new) in pairwise(versions)
        if old != new
    ]


def row_count_alerts(folder):
    count_history = defaultdict(list)
    for file in filter(_is_tabular, _read_downloads(folder)):
        count_history[_object_key(file)].append(
            (file["run_ts"], len(_parse_tsv(file["content"])[1:]))
        )
    return [
        (
            *key,
            run_ts,
            count,
            prev_run_ts,
            prev_count,
            "grew" if count > prev_count else "shrank",
        )
        for key, counts in count_history.items()
        for (prev_run_ts, prev_count), (run_ts, count) in pairwise(counts)
        if 2 * max(prev_count, count) > 3 * min(prev_count, count)
    ]


def data_file_scan(folder):
    latest = {_object_key(file): file for file in _read_downloads(folder)}
    return [
        (*key, file["run_ts"], *row)
        for key, file in latest.items()
        if key[1].startswith("pr.data.")
        for row in _select_columns(file["content"], _OBSERVATION_COLUMNS)
    ]


def stream_bronze_files(folder):
    versions = {
        (*_object_key(file), file["content"]) for file in _read_downloads(folder)
    }
    rows = []
    for source, name, content in versions:
        ids = [
            _trim_to_null(series_id)
            for (series_id,) in _select_columns(content, ["series_id"])
        ]
        if ids and name.startswith("pr.data."):
            rows.append(
                (source, name, _sha256(content), len(ids), len(set(ids) - {None}))
            )
    return rows


def object_lineage_groups(folder):
    group_by_key = {
        _object_key(file): {_object_key(file)}
        for file in _read_table(folder, "served_files")
    }
    first_key_by_content = {}
    for file in _read_downloads(folder):
        if file["content"]:
            first_key = first_key_by_content.setdefault(
                file["content"], _object_key(file)
            )
            if group_by_key[first_key] is not group_by_key[_object_key(file)]:
                merged = group_by_key[first_key] | group_by_key[_object_key(file)]
                group_by_key.update(dict.fromkeys(merged, merged))
    return [(*key, *min(group), len(group)) for key, group in group_by_key.items()]


def ingest_directory_run(folder):
    first_pages = {}
    for page in _pages(folder):
        first_pages.setdefault(page["source_name"], page)
    manifest = _read_manifest(folder)
    _replay_runs(folder, first_pages.values(), manifest)
    return list(manifest.values())


def ingest_directory_backfill(folder):
    manifest = _read_manifest(folder)
    landed_versions, _ = _replay_runs(folder, _pages(folder), manifest)
    return [(*row.values(), len(landed_versions[key])) for key, row in manifest.items()]


def directory_run_outcomes(folder):
    return _replay_runs(folder, _pages(folder), _read_manifest(folder))[1]


def lakehouse_end_to_end(folder):
    manifest = {}
    landed_versions, _ = _replay_runs(folder, _pages(folder), manifest)
    us_population = {}
    populations = _deduplicate_populations(
        row[2:] for row in bronze_population_load(folder)
    )
    for (nation, year), population in populations.items():
        if nation.lower() == "united states":
            us_population[year] = max(population, us_population.get(year, 0))

    def read_cleaned_rows(source, name):
        if manifest.get((source, name), {}).get("status") != "active":
            return []
        content = landed_versions[source, name][-1]
        if not _has_valid_header(content) or set(_REQUIRED_COLUMNS[name]) - set(
            _parse_column_names(content)
        ):
            return []
        return [
            [_trim_to_null(cell) for cell in row]
            for row in _select_columns(content, _REQUIRED_COLUMNS[name])
        ]

    rows = []
    for source in {source for source, _ in manifest}:
        lookups = {
            name: dict(
                sorted(read_cleaned_rows(source, f"pr.{name}"), key=_nulls_first)
            )
            for name in ("sector", "measure", "class")
        }
        labels = {}
        series_rows = sorted(read_cleaned_rows(source, "pr.series"), key=_nulls_first)
        for series_id, sector, class_code, measure, *_ in series_rows:
            if series_id and sector and measure:
                codes = {"sector": sector, "measure": measure, "class": class_code}
                parts = (
                    lookups[name].get(code) for name, code in codes.items() if code
                )
                labels[series_id] = " | ".join(filter(None, parts))
        best_years = _compute_best_years(read_cleaned_rows(source, "pr.data.1.AllData"))
        for series_id, (total, year, quarter_count) in best_years.items():
            label = labels.get(series_id)
            rows.append(
                (
                    source,
                    series_id,
                    label,
                    year,
                    total,
                    quarter_count,
                    us_population.get(year),
                )
            )
    return rows


def publish_layer_tables(folder):
    gold_tables = "national_population_yearly series_yearly_stats series_best_year population_analysis"
    query_names = {("gold", name): name for name in gold_tables.split()} | {
        ("silver", "period"): "curate_periods",
        ("silver", "series"): "curate_series",
        ("silver", "population"): "curate_population",
        ("silver", "observations"): "observation_history",
    }
    tables = {
        table_key: run_duckdb_query(name, folder)
        for table_key, name in query_names.items()
    }
    codes = run_duckdb_query("curate_lookups", folder)
    for name in ("footnote", "sector", "measure", "class", "duration", "seasonal"):
        tables["silver", name] = codes.filter(pc.field("code_list") == name).drop(
            "code_list"
        )
    return [
        (*table_key, column, len(values), values.count(None), len(set(values) - {None}))
        for table_key, table in tables.items()
        for column, values in table.to_pydict().items()
    ]


def replay_archive_history(folder):
    contents = {
        row["volume_path"]: row["content"]
        for row in _read_table(folder, "archived_files")
    }
    for row in run_duckdb_query("raw_file_audit", folder).to_pylist():
        if row["verdict"] == "altered":
            contents[row["volume_path"]] = None
    history, open_rows = [], defaultdict(dict)
    for file in (
        run_duckdb_query("raw_archive_inventory", folder)
        .sort_by("version_ts")
        .to_pylist()
    ):
        path = file["volume_path"]
        source = file["source_name"]
        version_ts = file["version_ts"]
        if (
            file["role"] not in ("current", "superseded")
            or "/pr.data.1.AllData/v=" not in path
        ):
            continue
        snapshot = _build_snapshot(_parse_observation_lines(contents[path]) or [])
        current = open_rows[source]
        for key in list(current) if snapshot else ():
            if snapshot.get(key) != tuple(current[key][4:6]):
                current.pop(key)[7::2] = version_ts, path
        for key in snapshot.keys() - current.keys():
            current[key] = [source, *key, *snapshot[key], version_ts, None, path, None]
            history.append(current[key])
    return history


def load_run_audit(folder):
    batches = {}
    for file in _read_table(folder, "served_files"):
        if file["source_object"] == "pr.data.1.AllData":
            rows = _parse_observation_lines(file["content"])
            batches["observations", *_object_key(file), file["run_ts"]] = (
                rows,
                _build_snapshot,
            )
    for r in _read_responses(folder):
        batches["population", *_object_key(r), r["fetched_at"]] = (
            None,
            _deduplicate_populations,
        )
    for r in _get_accepted_polls(folder):
        batches["population", *_object_key(r), r["fetched_at"]] = (
            list(_parse_population_records(r)),
            _deduplicate_populations,
        )

    audit, tables = [], defaultdict(dict)
    for batch_key, on_missing in product(sorted(batches), ("delete", "keep")):
        rows, curate = batches[batch_key]
        snapshot, before = curate(rows or []), tables[batch_key[:3], on_missing]
        status = "failed" if rows is None else "applied" if snapshot else "skipped"
        after = snapshot if snapshot and on_missing == "delete" else before | snapshot
        tables[batch_key[:3], on_missing] = after
        input_counts = len(rows or []), sum(not curate([row]) for row in rows or [])
        updated_count = sum(
            before[key] != after[key] for key in before.keys() & after.keys()
        )
        change_counts = (
            len(after.keys() - before.keys()),
            updated_count,
            len(before.keys() - after.keys()),
        )
        audit.append(
            (*batch_key, on_missing, status, *input_counts, *change_counts, len(after))
        )
    return audit


def _parse_observation_lines(content):
    if content is not None and set(_OBSERVATION_COLUMNS) <= set(
        _parse_column_names(content)
    ):
        return [
            list(map(_trim_to_null, row))
            for row in _select_columns(content, _OBSERVATION_COLUMNS)
        ]
    return None


def _build_snapshot(observations):
    """Validate cleaned rows and deduplicate them, keeping the max (value, footnotes) per key."""
    rows_by_key = defaultdict(list)
    for series_id, year, period, value, footnotes in observations:
        is_valid_year = (
            re.fullmatch("[+-]?[0-9]+", year or "") and -(2**31) <= int(year) < 2**31
        )
        is_numeric = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value or ""
        )
        if (
            series_id
            and period
            and is_valid_year
            and is_numeric
            and math.isfinite(float(value))
        ):
            rows_by_key[series_id, int(year), period.upper()].append(
                (float(value), footnotes)
            )
    return {
        key: max(rows, key=lambda row: (row[0], row[1] or ""))
        for key, rows in rows_by_key.items()
    }


def _compute_best_years(observations):
    quarterly_values = defaultdict(dict)
    for (series_id, year, period), (value, _) in _build_snapshot(observations).items():
        if re.fullmatch("Q0[1-4]", period):
            quarterly_values[series_id, year][period] = value
    totals = [
        (round(sum(q.values()), 6), year, len(q), series_id)
        for (series_id, year), q in quarterly_values.items()
    ]
    return {
        series_id: (total, year, count)
        for total, year, count, series_id in sorted(totals)
    }


def _replay_runs(folder, pages, manifest):
    """Apply listing pages in order, updating ``manifest`` in place.

    Return the landed content versions of each object and a log of run outcomes.
    """
    entries = defaultdict(dict)
    for entry in run_duckdb_query("listing_entries", folder).to_pylist():
        entries[entry["source_name"], entry["run_ts"]][_object_key(entry)] = entry
    downloads = {
        (*_object_key(file), file["run_ts"]): file["content"]
        for file in _read_downloads(folder)
    }
    landed_versions, run_log = defaultdict(list), []

    def needs_download(entry):
        row = manifest.get(_object_key(entry))
        is_unchanged = row and all(
            row[c] == entry[c] for c in ("source_modified_dt", "source_size")
        )
        return not is_unchanged or row["status"] == "removed"

    for page in pages:
        source, run_ts = page["source_name"], page["run_ts"]
        listing = entries[source, run_ts]
        fetched = {
            key: downloads.get((*key, run_ts))
            for key in listing
            if needs_download(listing[key])
        }
        errors = [(error, None) for error in _find_page_errors(page)] + [
            ("download_failed" if content is None else "size_mismatch", key[1])
            for key, content in sorted(fetched.items())
            if content is None or len(content) != listing[key]["source_size"]
        ]
        run_log.append((source, run_ts, *(errors[0] if errors else (None, None))))
        if errors:
            continue
        for key, row in manifest.items():
            if key[0] == source and key not in listing:
                row["status"] = "removed"
        for key, entry in listing.items():
            row = manifest.setdefault(key, _new_manifest_row(key, run_ts))
            digest = _sha256(fetched[key]) if key in fetched else None
            if digest and (row["status"] == "removed" or digest != row["content_hash"]):
                landed_versions[key].append(fetched[key])
                landing_dir = f"raw/{source}/inbound/{key[1]}"
                path = f"{landing_dir}/v={run_ts:%Y%m%dT%H%M%S%f}/{key[1]}"
                row.update(
                    content_hash=digest,
                    ingested_dt=run_ts,
                    landing_dir=landing_dir,
                    volume_path=path,
                )
            row.update(
                {
                    c: entry[c]
                    for c in ("source_url", "source_modified_dt", "source_size")
                }
            )
            row.update(status="active", last_seen_dt=run_ts)
    return landed_versions, run_log


def _find_page_errors(page):
    checks = {
        "no_page": page["html"] is None,
        "no_entries": page["entry_count"] == 0,
        "duplicate_names": page["duplicate_names"],
        "bad_entries": page["bad_entries"],
    }
    return [error for error, failed in checks.items() if failed]


def _read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _object_key(row):
    return row["source_name"], row["source_object"]


def _read_manifest(folder):
    return {_object_key(row): row for row in _read_table(folder, "ingestion_manifest")}


def _new_manifest_row(key, first_seen_dt):
    initial_values = {
        "source_name": key[0],
        "source_object": key[1],
        "first_seen_dt": first_seen_dt,
    }
    return dict.fromkeys(_MANIFEST_COLUMNS) | initial_values


def _pages(folder):
    """Return listing pages merged with their audit results, oldest first."""
    pages = {
        (p["run_ts"], p["source_name"]): p for p in _read_table(folder, "listing_pages")
    }
    for audit in run_duckdb_query("listing_page_audit", folder).to_pylist():
        pages[audit["run_ts"], audit["source_name"]] |= audit
    return [pages[key] for key in sorted(pages)]


def _read_downloads(folder):
    """Return downloads with non-null content, oldest first."""
    files = (
        file
        for file in _read_table(folder, "served_files")
        if file["content"] is not None
    )
    return sorted(files, key=lambda file: file["run_ts"])


def _is_tabular(file):
    name = file["source_object"]
    return name not in ("pr.contacts", "pr.txt") and not name.endswith(".json")


def _parse_tsv(content):
    text = content.decode("utf-8-sig", "replace")
    return [line.split("\t") for line in re.split("[\r\n]", text) if line]


def _parse_column_names(content):
    header = next(iter(_parse_tsv(content)), [])
    return ["_".join(re.findall("[a-z0-9]+", field.lower())) for field in header]


def _has_valid_header(content):
    names = _parse_column_names(content)
    return bool(names) and len(set(names) - {""}) == len(names)


def _select_columns(content, columns):
    names, rows = _parse_column_names(content), []
    for fields in _parse_tsv(content)[1:]:
        padded = fields + [""] * len(names)
        rows.append(
            [padded[names.index(c)] or None if c in names else None for c in columns]
        )
    return rows


def _read_responses(folder):
    """Return deduplicated responses with their validation results, sorted by fetch time and ID."""
    responses = {
        r["response_id"]: r for r in _read_table(folder, "api_responses")
    }.values()
    for r in responses:
        r["value"] = value = _parse_json(r["body"])
        if value is _INVALID_JSON:
            r["verdict"] = "malformed"
            continue
        r["canonical"] = json.dumps(value, sort_keys=True, separators=(",", ":"))
        r["hash"] = _sha256(r["canonical"].encode())
        if isinstance(value, dict) and "data" in value:
            r["verdict"] = (
                "accepted" if isinstance(value["data"], list) else "not_array"
            )
        else:
            r["verdict"] = "no_data"
    return sorted(responses, key=lambda r: (r["fetched_at"], r["response_id"]))


def _parse_json(body):
    invalid_constants = []
    try:
        value = json.loads(body or "", parse_constant=invalid_constants.append)
    except ValueError:
        return _INVALID_JSON
    return _INVALID_JSON if invalid_constants else value


def _get_accepted_polls(folder):
    accepted = (r for r in _read_responses(folder) if r["verdict"] == "accepted")
    return {(*_object_key(r), r["fetched_at"]): r for r in accepted}.values()


def _record_count(response):
    return len(response["value"]["data"]) if response["verdict"] == "accepted" else None


def _parse_population_records(response):
    def parse_string(value):
        return value if isinstance(value, str) else None

    def parse_int(value, bits):
        if type(value) in (int, float) or re.fullmatch(
            "[0-9]+", parse_string(value) or ""
        ):
            return (
                int(value)
                if -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1)
                else None
            )
        return None

    for element in response["value"]["data"]:
        get = element.get if isinstance(element, dict) else {}.get
        nation_fields = parse_string(get("Nation")), parse_string(get("Nation ID"))
        yield *nation_fields, parse_int(get("Year"), 32), parse_int(
            get("Population"), 64
        )


def _deduplicate_populations(records):
    max_by_key = {}
    for nation, _, year, population in records:
        key = _trim_to_null(nation), year
        if None not in key and (population or 0) > max_by_key.get(key, 0):
            max_by_key[key] = population
    return max_by_key


def _trim_to_null(text):
    return (text or "").strip(" ") or None


def _nulls_first(row):
    return [cell or "" for cell in row]


def _sha256(content):
    return hashlib.sha256(content).hexdigest()
