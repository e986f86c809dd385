"""Tests for the built-in corpus queries on sample tables, against SQL or Python references."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, plan_of, collect_sorted_rows
from tests.llm import brute_force
from vintagelake.llm import queries, statements


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "quality_verdicts", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(getattr(statements, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, folder)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_token_counts(spark, folder, tokenizer_pair):
    _, ref_tokenizer = tokenizer_pair(queries.COUNTING_TOKENIZER)
    expected = [
        (
            doc_id,
            len(text.encode()),
            count := len(ref_tokenizer.encode(text).ids),
            count > 1024,
        )
        for doc_id, text in table(folder, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(queries.token_counts(spark, folder)) == expected


def test_token_round_trip_and_packed_sequences(spark, folder, tokenizer_pair):
    _, ref_tokenizer = tokenizer_pair(queries.TRAINING_TOKENIZER)
    ids_by_doc = {
        doc_id: ref_tokenizer.encode(text).ids
        for doc_id, text in table(folder, "documents", "doc_id", "text")
    }
    round_trip_df = queries.token_round_trip(spark, folder)
    assert plan_of(round_trip_df).count("token_ids(") == 1
    assert collect_sorted_rows(round_trip_df) == [
        (
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(ref_tokenizer.decode(token_ids, False)),
        )
        for doc_id, token_ids in ids_by_doc.items()
    ]
    segments = queries.packed_sequences(spark, folder).collect()
    assert sum(row.length for row in segments) == sum(
        len(token_ids) + 1 for token_ids in ids_by_doc.values()
    )
    for row in segments:
        token_ids = [*ids_by_doc[row.doc_id], 2][row.start : row.start + row.length]
        assert (
            row.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))
            and row.offset + row.length <= 4096
        )


def test_document_shards(spark, folder):
    shards = queries.document_shards(spark, folder).collect()
    assert sorted(tuple(row)[:4] for row in shards) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in table(folder, "documents", "doc_id", "text")
    ]
    assert Counter(row.shard for row in shards) == Counter(
        i % 8 for i in range(len(shards))
    )


def test_near_duplicate_embeddings(spark, folder):
    ids, vectors = zip(*table(folder, "embeddings", "vec_id", "embedding"), strict=True)
    expected = brute_force.cluster_embeddings(ids, vectors)
    assert_same_rows(queries.near_duplicate_embeddings(spark, folder), expected)


def test_document_and_page_languages(spark, folder):
    page_labels = [
        (page_id, url.split("/")[3])
        for page_id, url in table(folder, "pages", "page_id", "url")
    ]
    doc_labels = table(folder, "documents", "doc_id", "lang")
    for query, labels in [
        (queries.document_languages, doc_labels),
        (queries.page_languages, page_labels),
    ]:
        predictions = collect_sorted_rows(query(spark, folder))
        retained = {
            (row_id, language)
            for row_id, language, _, is_kept in predictions
            if is_kept
        }
        assert len(predictions) == len(labels) and len(retained) > 0.9 * len(labels)
        assert len(retained & set(labels)) > 0.97 * len(retained)


def test_archived_pages(spark, folder):
    records_df = queries.archived_pages(spark, folder)
    result_df = records_df.select("page_id", "payload_bytes", "payload_digest")
    payloads = [
        (page_id, html.encode())
        for page_id, html in table(folder, "pages", "page_id", "html")
    ]
    assert collect_sorted_rows(result_df) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads
    ]
