"""Tests for text, time, JSON and listing expressions on synthetic, often malformed, inputs."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from hypothesis import given
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_sorted_rows
from vintagelake.functions import text, times
from vintagelake.sources import feeds


def assert_maps(spark, column_fn, cases: dict, data_type="string"):
    input_df = make_df(spark, f"given {data_type}", [(case,) for case in cases])
    actual = input_df.select(column_fn(F.col("given"))).toArrow().column(0).to_pylist()
    assert dict(zip(cases, actual, strict=True)) == cases


def parse_population_rows(spark, bodies: list[str], **options) -> list[tuple]:
    responses_df = make_df(spark, "body string", [(body,) for body in bodies])
    return collect_sorted_rows(
        feeds.explode_population_records(
            feeds.with_population_records(responses_df, **options)
        )
    )


def test_clean_trims_only_spaces(spark):
    assert_maps(
        spark, text.clean, {" a ": "a", "  ": None, "\ta": "\ta", "a\xa0": "a\xa0"}
    )


def test_to_whole_number_accepts_only_in_range_integers(spark):
    invalid_inputs = ["2020.0", "2147483648", "1e3", "-", "", "1 2", "7\n", "١", None]
    valid_cases = {" 2020 ": 2020, "+07": 7, "-2147483648": -(2**31)}
    assert_maps(
        spark, text.to_whole_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_finite_double_accepts_only_finite_decimals(spark):
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1,204.5",
        "0x10",
        "1d",
        ".",
        "1\t",
        None,
    ]
    valid_cases = {
        " +1.5": 1.5,
        "1500E-3": 1.5,
        ".5": 0.5,
        "4.": 4.0,
        "1" + "0" * 30: 1e30,
    }
    assert_maps(
        spark, text.to_finite_double, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_slug_is_idempotent(spark):
    cases = {
        " Nation ID ": "nation_id",
        "pr.data.1.AllData": "pr_data_1_alldata",
        "é?": "",
    }
    assert_maps(spark, text.slug, cases | {slug: slug for slug in cases.values()})


def test_time_functions_use_utc_regardless_of_session_timezone(spark):
    def extract_utc_fields(timestamp_col):
        return F.struct(
            times.utc_year("given").alias("year"),
            times.format_utc_timestamp(timestamp_col).alias("stamp"),
            times.utc_day_start("given").alias("day"),
        )

    cases = {
        datetime(year, 12, 31, 23, 4, 5, 6, UTC): {
            "year": year,
            "stamp": f"{year}1231T230405000006",
            "day": datetime(year, 12, 31, tzinfo=UTC),
        }
        for year in (1969, 2024)
    }
    assert_maps(spark, extract_utc_fields, cases, "timestamp")


def test_record_fields_with_wrong_type_parse_as_null(spark):
    document = (
        '{"data":[{"Nation":" A","Nation ID":"01","Population":7.9,"Year":"02020"},'
        '{"Nation":7,"Population":"7.9","Year":2147483648},null]}'
    )
    assert parse_population_rows(spark, [document]) == [
        (None,) * 4,
        (None,) * 4,
        (" A", "01", 2020, 7),
    ]


def test_decimals_are_truncated_without_rounding_and_overflow_is_null(spark):
    numbers = [
        "2014.99999999999999999",
        "-1.9",
        "1e-99999999999999999999",
        "1e999",
        "-Infinity",
    ]
    bodies = [f'{{"data": [{{"Year": {number}}}]}}' for number in numbers]
    years = [row[2] for row in parse_population_rows(spark, bodies, landed=True)]
    assert years == [None, None, -1, 0, 2014]


def test_deeply_nested_payloads_and_long_keys_are_accepted_canonicalized_and_flattened(
    spark,
):
    extra_fields = ['"z":1', f'"{"k" * 60_000}":1']
    extra_fields += [
        '"z":' + '[{"a":' * depth + "0" + "}]" * depth for depth in (150, 2500, 50_000)
    ]
    bodies = [
        f'{{"data":[{{"Year":{year}}}],{field}}}'
        for year, field in enumerate(extra_fields)
    ]
    padded_df = make_df(
        spark, "body string", [(body.replace(":", " : "),) for body in bodies]
    )
    canonical_df = feeds.with_canonical_form(padded_df).select(
        "verdict", "canonical_json", "source_size"
    )
    assert collect_sorted_rows(canonical_df) == [
        ("accepted", body, len(body)) for body in bodies
    ]
    assert [row[2] for row in parse_population_rows(spark, bodies)] == list(
        range(len(bodies))
    )
