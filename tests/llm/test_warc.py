"""Tests for lossless WARC round trips and the global sort order of the capture index.

All pages are synthetic, including those that attempt WARC record injection.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import (
    LARGE_DATA_CONF,
    day,
    read_files,
    make_df,
    local_path,
    collect_sorted_rows,
    settings,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from vintagelake.llm import warc_format
from vintagelake.llm.capture_index import LoserTree, index_captures
from vintagelake.llm.warc import read_archives, write_archives

SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp"
BODIES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n",
    "é long " * 400_000,
]
PAGES = [
    (n, f"https://site{n % 7}.example/{n}", body, day(1))
    for n, body in enumerate(BODIES)
]
PAGES += [
    (n, "http://www.hot.example/", "<p>same</p>", day(n % 9 + 1))
    for n in range(100, 160)
]


def write_test_archives(spark, output_dir, pages, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, SCHEMA, pages), "payload", "content", "original"
    )
    return write_archives(pages_df, str(output_dir), F.col("fetched_at"), **options)


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    with settings(spark, LARGE_DATA_CONF):
        return write_test_archives(
            spark, tmp_path_factory.mktemp("warc"), PAGES, archive_bytes=4000
        )


def test_pages_round_trip_as_response_or_revisit_records(archives):
    records = {row.page_id: row for row in read_archives(archives).collect()}
    assert len(records) == len(PAGES) and archives.count() > 3
    for page_id, url, html, fetched_at in PAGES:
        record = records[page_id]
        payload = (html or "").encode()
        first_page_id = min(
            page[0] for page in PAGES if (page[2] or "") == (html or "")
        )
        assert (record.url, record.captured_at) == (
            url,
            fetched_at.replace(tzinfo=None),
        )
        assert record.payload_bytes == len(payload)
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert (
            record.record_type,
            record.payload,
            record.refers_to,
            record.refers_to_record,
        ) == (
            ("response", payload, None, None)
            if first_page_id == page_id
            else ("revisit", None, first_page_id, records[first_page_id].record_id)
        )


def test_each_record_decompresses_independently_from_its_offset(archives):
    for row in read_archives(archives, payloads=False).collect():
        member = local_path(row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and row.record_id.encode() in header
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))


def test_index_is_globally_sorted_and_numbers_captures_across_ranges(archives):
    records_df = with_conflicting_columns(
        read_archives(archives, payloads=False), "position", "key", "range"
    )
    index = sorted(
        index_captures(records_df, range_captures=8).collect(), key=lambda r: r.position
    )
    sort_keys = [(row.url_key, row.captured_at, row.page_id) for row in index]
    assert [row.position for row in index] == list(
        range(len(PAGES))
    ) and sort_keys == sorted(sort_keys)
    seen = Counter()
    totals = Counter(row.url_key for row in index)
    for row in index:
        seen[row.url_key] += 1
        assert (row.capture_number, row.n_captures) == (
            seen[row.url_key],
            totals[row.url_key],
        )
    assert totals["example,hot)/"] == 60 and {row.key for row in index} == {"mine"}


def test_handles_nulls_ties_header_injection_and_payloads_below_revisit_threshold(
    spark, tmp_path
):
    pages = [(1, "a", "large", day(1))] * 2 + [(None, None, "large", None)]
    pages += [(2, "b\r\nPage-ID: 9", "tiny", day(1)), (3, "c", "tiny", day(1))]
    records_df = read_archives(
        write_test_archives(spark, tmp_path, pages, least_revisit_bytes=5)
    )
    index_df = index_captures(records_df)
    assert collect_sorted_rows(
        index_df.select("page_id", "url", "record_type", "refers_to")
    ) == [
        (None, "about:blank", "revisit", 1),
        (1, "a", "response", None),
        (1, "a", "response", None),
        (2, "b%0D%0APage-ID:%209", "response", None),
        (3, "c", "response", None),
    ]


def test_write_archives_is_idempotent(spark, tmp_path):
    first_run = collect_sorted_rows(
        write_test_archives(spark, tmp_path, PAGES[-20:])
    ), read_files(str(tmp_path))
    assert (
        collect_sorted_rows(write_test_archives(spark, tmp_path, PAGES[-20:])),
        read_files(str(tmp_path)),
    ) == first_run


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    assert (
        index_captures(
            read_archives(write_test_archives(spark, tmp_path, []))
        ).collect()
        == []
    )
    assert not read_files(str(tmp_path))


def test_truncated_archive_raises():
    member = warc_format.serialize_record({"WARC-Type": "response"}, b"block", level=1)
    assert len(list(warc_format.read_records(io.BytesIO(member * 2)))) == 2
    with pytest.raises(ValueError, match=f"at byte {len(member)}"):
        list(warc_format.read_records(io.BytesIO(member + member[:-3])))


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_k_way_merge_is_stable(runs):
    expected = sorted(
        (item, run_index) for run_index, run in enumerate(runs) for item in run
    )
    assert list(LoserTree(runs)) == expected
