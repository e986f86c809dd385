"""Generate small input tables with a high proportion of edge cases.

All data is synthetic, and the malformed HTML, JSON and bytes are intentional. Values are sampled
from short lists to produce key collisions, tied totals and duplicate content.
"""

from __future__ import annotations

import hashlib
import html
import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import day

_TIME = pa.timestamp("us", "UTC")
_TYPES = {
    **dict.fromkeys(["snapshot_ts", "run_ts", "fetched_at", "batch_ts"], _TIME),
    **dict.fromkeys(
        ["source_modified_dt", "first_seen_dt", "last_seen_dt", "ingested_dt"], _TIME
    ),
    **dict.fromkeys(
        ["response_id", "update_id", "source_size", "population"], pa.int64()
    ),
    "content": pa.binary(),
}

_SERIES_IDS = [
    "PRS00000001",
    "PRS00000001  ",
    " PRS00000001",
    "PRB",
    "PRC",
    "prb",
    "XXé",
    "PR ",
]
_EDGE_CASE_YEARS = [
    " 2015 ",
    "+2016",
    "02014",
    "2020.0",
    "1800",
    "2999",
    "-4",
    "99999999999",
    "2014\t",
]
_EDGE_CASE_PERIODS = ["q01", " Q02 ", "Q1", "Q001", "M01", "Q06", "Q01\n"]
_VALUES = "1,1.0, 2.5,-3,0.1,0.2,0.3,+1.5,1500E-3,-0.0,0,.5,4.".split(",")
_BAD_VALUES = ["-", "NaN", "Infinity", "1,204.5", "1e999", "0x10", "1d", "1.5\n", "١"]
_FOOTNOTES = [None, None, None, " ", "R", "R ", "r", "R,E", "E, R,R", "Z", ","]
_CODES = ["03", "3", " 03", "a", "A"]
_NATIONS = [
    "United States",
    " United States ",
    "UNITED STATES",
    "Norlandia",
    "norlandia",
    "Øya",
]

_SOURCES = ["alpha", "beta", "Gamma γ", "delta"]
_OBSERVATION_HEADERS = [
    "series_id\tyear\tperiod\tvalue\tfootnote_codes",
    "﻿\r\n Series ID \tYEAR\tperiod\t   value\tfootnote-codes\textra",
]
_EDGE_CASE_HEADERS = [
    "year\tseries_id\tvalue",
    "series_id\tSeries_ID\tyear",
    "series_id\t\t?\tperiod",
]
_SERIES_COLUMNS = (
    "series_id sector_code class_code measure_code duration_code seasonal base_year "
    "footnote_codes begin_year begin_period end_year end_period"
).split()
_OBJECTS = [
    *(
        "pr.data.1.AllData",
        "pr.data.10.A&B_é",
        "pr.data.2.[x]*:%41",
        "pr.series",
        "PR_Series",
    ),
    *("pr.sector", "pr.measure", "pr.class", "pr.txt", "_hidden", "..", "notes.json"),
]
_EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "null",
        "[1]",
        "<html>",
        '{"data": [',
        '{"data": []} x',
        "{'data': []}",
    ),
    *(
        '{"data": [NaN]}',
        '{"data": [1,]}',
        '﻿{"data": []}',
        '{"Data": []}',
        '{"data": null}',
    ),
    *('{"x": {"data": []}}', '{"data": [], "data": 1}', '{"data": 1, "data": []}'),
    ' {"data" : [1e-5, 1E16, 2.50, -0.0, "\\/é\U0001f600\\u007f", null, [], "{}"]}\n',
]


def write_tables(folder: Path, seed: int = 0, empty: bool = False) -> str:
    """Write all input tables to ``folder`` as Parquet, with no rows if ``empty`` is set."""
    rng = _FuzzRandom(seed)
    pages, downloads, file_manifest = _generate_directories(rng)
    responses, feed_manifest = _generate_feeds(rng)
    tables = {
        "raw_observations": _generate_observations(rng),
        "raw_series": [
            dict(zip(_SERIES_COLUMNS, _generate_series_row(rng), strict=True))
            for _ in range(14)
        ],
        "raw_codes": _generate_codes(rng),
        "raw_periods": _generate_periods(rng),
        "raw_population": _generate_population(rng),
        "listing_pages": pages,
        "served_files": downloads,
        "api_responses": responses,
        "ingestion_manifest": file_manifest + feed_manifest,
        "manifest_updates": _generate_updates(rng),
        "archived_files": _generate_archive(
            _FuzzRandom(seed + 1), file_manifest + feed_manifest, downloads
        ),
    }
    for name, rows in tables.items():
        types = _TYPES | ({"year": pa.int32()} if name == "raw_population" else {})
        schema = pa.schema(
            (column, types.get(column, pa.string())) for column in rows[0]
        )
        rng.shuffle(rows)
        table = pa.Table.from_pylist([] if empty else rows, schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class _FuzzRandom(random.Random):
    def mostly(self, common_values, edge_cases=(None, "", "  "), chance=0.15):
        return self.choice(edge_cases if self.random() < chance else common_values)


def _generate_observation_row(rng):
    return [
        rng.mostly(_SERIES_IDS, chance=0.05),
        rng.mostly(["2013", "2014", "2015", "2017"], [*_EDGE_CASE_YEARS, None]),
        rng.mostly(
            ["Q01", "Q02", "Q03", "Q04", "Q05"], [*_EDGE_CASE_PERIODS, None, ""]
        ),
        rng.mostly(_VALUES, [*_BAD_VALUES, None, ""]),
        rng.choice(_FOOTNOTES),
    ]


def _generate_observations(rng):
    columns = ["series_id", "year", "period", "value", "footnote_codes", "snapshot_ts"]
    published, rows = [_generate_observation_row(rng) for _ in range(220)], []
    for snapshot_ts in (day(-40), day(1), day(1) + timedelta(microseconds=1), day(50)):
        published += [_generate_observation_row(rng) for _ in range(20)]
        rows += [[*row, snapshot_ts] for row in published if rng.random() < 0.85]
    # Two snapshots, including the latest, have no valid rows.
    rows += [
        ["PRB", "2014", "Q01", "n/a", None, snapshot_ts]
        for snapshot_ts in (day(20), day(90))
    ]
    return [dict(zip(columns, row, strict=True)) for row in rows + rng.sample(rows, 40)]


def _generate_series_row(rng):
    codes = [rng.mostly(_CODES) for _ in range(5)]
    years = [
        rng.mostly(["2000", "999"], [*_EDGE_CASE_YEARS[:-1], "-", None], 0.5)
        for _ in range(3)
    ]
    period_range = [years[1], rng.mostly(["q01"]), years[2], rng.mostly(["Q04"])]
    return [
        rng.mostly([*_SERIES_IDS, "PRZ"]),
        *codes,
        years[0],
        rng.choice(_FOOTNOTES),
        *period_range,
    ]


def _code(rng):
    labels = ["Zinc", " ash ", "Été", "\U0001d400", "￮"]
    return [rng.mostly([*_CODES, "R", "E"]), rng.mostly(labels)]


def _generate_codes(rng):
    code_lists = [
        "footnote",
        "sector",
        "measure",
        "class",
        "duration",
        "Sector",
        "other",
    ]
    rows = ([name, *_code(rng)] for name in code_lists for _ in range(9))
    return [
        dict(zip(["code_list", "code", "code_text"], row, strict=True)) for row in rows
    ]


def _generate_periods(rng):
    return [
        {
            "period": rng.mostly(["Q01", "Q05", *_EDGE_CASE_PERIODS]),
            "period_abbr": rng.mostly(["A", "b "], chance=0.4),
            "period_name": rng.mostly(["First", " Second"], chance=0.4),
        }
        for _ in range(20)
    ]


def _generate_population(rng):
    return [
        {
            "nation": rng.mostly(_NATIONS),
            "nation_id": rng.mostly(["US", " us"]),
            "year": rng.mostly(
                [2012, 2013, 2014, 2015, 2018], [None, 1899, 2026, 2027]
            ),
            "population": rng.mostly(
                [100, 250, 251, 700, 5_000_000_000], [None, 0, -5]
            ),
        }
        for _ in range(50)
    ]


def _generate_file_content(rng, name):
    if name.startswith("pr.data."):
        header, rows = rng.choice(_OBSERVATION_HEADERS), [
            _generate_observation_row(rng) for _ in range(25)
        ]
    elif name.lower().endswith("series"):
        header, rows = "\t".join(_SERIES_COLUMNS), [
            _generate_series_row(rng) for _ in range(6)
        ]
    elif name in ("pr.sector", "pr.measure", "pr.class"):
        text_column = "sector_name" if name == "pr.sector" else f"{name[3:]}_text"
        header, rows = f"{name[3:]}_code\t{text_column}", [_code(rng) for _ in range(6)]
    else:
        edge_cases = [b"", b"\n\r\n", b"\xef\xbb\xbf", b"a\xff\xed\xa0\x80\tb", b"\t"]
        return rng.mostly(
            [b"link %d" % number for number in range(40)], edge_cases, 0.3
        )
    ragged_rows = (rng.mostly([row], [row[:2], [*row, "x", "y"], []]) for row in rows)
    body = ["\t".join(cell or "" for cell in row) for row in ragged_rows]
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    text = line_ending.join(
        [rng.mostly([header], _EDGE_CASE_HEADERS), *rng.mostly([body], [[]], 0.05)]
    )
    return (text + rng.choice(["", line_ending])).encode()


def _generate_directories(rng):
    pages, downloads, manifest_rows = [], [], []
    for source_index, source in enumerate(_SOURCES):
        versions = {
            name: [_generate_file_content(rng, name) for _ in range(3)]
            for name in _OBJECTS
        }
        for name in rng.sample(_OBJECTS, 8 if source_index else 0):
            manifest_rows.append(
                _generate_manifest_row(rng, source, name, versions[name][0])
            )
        for run_ts in (day(2 + source_index), day(9), day(9.01), day(16)):
            entries = []
            for name in (name for name in _OBJECTS if rng.random() < 0.9):
                content = rng.mostly(versions[name][:1], versions[name], 0.5)
                mtime = rng.mostly(
                    ["1/1/2025 12:00 AM"], ["01/2/2025&nbsp;12:30 PM"], 0.2
                )
                mtime = rng.mostly(
                    [mtime], ["2/30/2025 1:00 AM", "1/1/2025 13:00 PM"], 0.005
                )
                entry = (
                    f'{mtime} {len(content)} <A\nhref="x">{html.escape(name)}</a><br>'
                )
                entries += [entry] * rng.mostly([1], [2], 0.005)
                served_content = rng.mostly(
                    [content], [None, content[1:], content[::-1]], 0.04
                )
                key = {"source_name": source, "source_object": name, "run_ts": run_ts}
                downloads.append(key | {"content": served_content})
            ignored_entry = "3/3/2020 1:00 PM 7 <a>decoy</a>"
            page = (
                f"<!-- {ignored_entry} --><SCRIPT>{ignored_entry}</script><abbr>i</abbr>{''.join(entries)}"
                "3/3/2020 1:00 PM &lt;dir&gt; <a href='old/'>old</a>"
            )
            pages.append(
                {
                    "source_name": source,
                    "run_ts": run_ts,
                    "base_url": f"https://{source_index}.example/",
                }
                | {"html": rng.mostly([page], [None, "<p>closed</p>"], 0.1)}
            )
    return pages, downloads, manifest_rows


def _generate_feeds(rng):
    invalid_years = ["+2013", " 2013", 2**31, True, "2e3"]
    invalid_populations = [2**63, 1e30, -0.5, "n/a", {}]

    def generate_record():
        fields = {
            "Nation": rng.mostly(_NATIONS, [None, 7, ["x"], ""]),
            "Nation ID": rng.mostly(["US", " us"], [None, True]),
            "Year": rng.mostly([2013, 2014, "2015", 2017.9], invalid_years),
            "Population": rng.mostly(
                [100, 250.7, "0300", 2**63 - 1], invalid_populations
            ),
            "year": 1999,
        }
        return rng.mostly(
            [dict(rng.sample(sorted(fields.items()), 5))], [None, "x", {}], 0.1
        )

    responses, manifest_rows = [], []
    for source in ("feed_a", "feed_b", "feed_c", "feed_d"):
        payloads = [
            {"data": [generate_record() for _ in range(size)], "about": 1.0}
            for size in (8, 8, 3)
        ]
        if source != "feed_a":
            canonical = json.dumps(
                payloads[0], sort_keys=True, separators=(",", ":")
            ).encode()
            manifest_rows.append(
                _generate_manifest_row(rng, source, "population.json", canonical)
            )
        bodies = [
            json.dumps(
                rng.choice(payloads), indent=indent, ensure_ascii=rng.random() < 0.5
            )
            for indent in ([] if source == "feed_d" else [None, 2] * 6)
        ]
        for body in bodies + rng.sample(_EDGE_CASE_BODIES, 9):
            responses.append(
                {
                    "source_name": source,
                    "source_object": "population.json",
                    "source_url": f"https://feeds.example/{rng.randrange(3)}",
                    "fetched_at": day(rng.choice([3, 3.99, 4, 8]))
                    + timedelta(minutes=rng.randrange(4)),
                    "body": body,
                }
            )
    rng.shuffle(responses)
    rows_with_ids = [
        {"response_id": index} | row for index, row in enumerate(responses)
    ]
    return rows_with_ids + rng.sample(rows_with_ids, 10), manifest_rows


def _generate_manifest_row(rng, source, name, content):
    metadata = {
        "source_url": f"https://old.example/{rng.randrange(9)}",
        "source_modified_dt": day(1),
        "source_size": len(content),
        "content_hash": hashlib.sha256(content).hexdigest(),
        "volume_path": f"raw/{source}/earlier/{name}",
        "status": rng.mostly(["active"], ["removed", "removed", "Active"], 0.25),
        "first_seen_dt": day(-rng.randrange(9)),
        "last_seen_dt": day(rng.choice([1, 2, 30])),
        "ingested_dt": day(1),
        "landing_dir": f"raw/{source}/earlier",
    }
    metadata_with_nulls = {
        column: rng.mostly([value], [None], 0.1) for column, value in metadata.items()
    }
    return {"source_name": source, "source_object": name} | metadata_with_nulls


def _generate_updates(rng):
    records = [
        _generate_manifest_row(rng, source, name, b"x" * rng.randrange(9))
        | {"batch_ts": day(batch_day)}
        for source in _SOURCES
        for batch_day in (3, 4, 5, 12)
        for name in rng.choices(_OBJECTS[:7], k=3)
    ]
    rng.shuffle(records)
    rows_with_ids = [
        {"update_id": index - 5} | row for index, row in enumerate(records)
    ]
    return rows_with_ids + rng.sample(rows_with_ids, 10)


def _generate_archive(rng, manifest_rows, downloads):
    """Generate older, current and newer archived versions of each object in the manifest.

    Updates ``volume_path`` in place so that most manifest rows point to their current version.
    """
    served_contents = (
        row["content"] for row in downloads if row["content"] is not None
    )
    content_by_hash, files = {
        hashlib.sha256(content).hexdigest(): content for content in served_contents
    }, {}
    for row in manifest_rows + [
        {"source_name": "nobody", "source_object": _OBJECTS[0]}
    ]:
        name = row["source_object"]
        folder = f"raw/{row['source_name']}/inbound"
        for version_day in [*range(-12 if name == _OBJECTS[0] else -1, 0), 5, 1]:
            version_dir = f"v={day(version_day):%Y%m%dT%H%M%S%f}"
            path_variants = [
                f"{folder}/{name}/{version_dir}/{name}",
                f"{folder}/population/{version_dir}Z/{name}",
            ]
            for path in rng.mostly(
                [path_variants[:1]], [path_variants, path_variants[1:]]
            ):
                files[path] = rng.mostly(
                    [_generate_file_content(rng, name)], [None, b""], 0.1
                )
        if row.get("volume_path"):
            files[path] = rng.mostly(
                [content_by_hash.get(row["content_hash"])], [files[path]], 0.3
            )
            row["volume_path"] = rng.mostly(
                [path], [path.upper(), rng.choice(list(files))]
            )
    invalid_timestamps = (
        "20250230T000000000000",
        "20250101T000060000000",
        "20250101T240000000000",
        "20250101",
    )
    invalid_paths = [
        f"raw/beta/inbound/x/v={timestamp}/x" for timestamp in invalid_timestamps
    ]
    valid_version = "v=20250101T000000000001"
    invalid_paths += [
        f"raw/beta/inbound/x/{valid_version}/X",
        f"raw//inbound/x/{valid_version}/x",
        "",
        "_SUCCESS",
    ]
    invalid_paths += [
        f"raw/beta/inbound/x/{valid_version}Z/x",
        f"raw/beta/inbound/x/{valid_version}/x\n",
    ]
    files |= dict.fromkeys(invalid_paths, b"stray")
    return [
        {"volume_path": path, "content": content} for path, content in files.items()
    ]
