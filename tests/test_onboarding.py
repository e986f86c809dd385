"""Tests for config-driven source onboarding, using synthetic deliveries."""

from __future__ import annotations

from itertools import count

import pytest
from tests.helpers import day, make_df, collect_sorted_rows
from vintagelake.errors import ConfigError
from vintagelake.plans import onboarding
from vintagelake.plans.source_config import parse_config
from vintagelake.sources.inputs import (
    API_RESPONSES_SCHEMA,
    MANIFEST_SCHEMA,
    SERVED_FILES_SCHEMA,
)

PRICES_TOML = """
[[source]]
name = "prices"
objects = '[.]csv$'
format = "delimited"
options = { delimiter = "|", quoted = true, encoding = "ISO-8859-1" }
keys = ["item"]
history = 2
columns = [{ name = "item" }, { name = "price", kind = "double", source = "unit_price" }]
rules = [{ name = "price_positive", condition = "price > 0" }]
"""
STOCK_TOML = """
[[source]]
name = "stock"
objects = '[.]json$'
format = "json"
options = { array_field = "items" }
keys = ["item"]
history = 1
delete_behaviors = ["delete", "keep"]
columns = [{ name = "item", source = "Item" }, { name = "units", kind = "int" }]
"""
DELIVERIES = [
    ("a.csv", 1, '"Item"|Unit Price\nthé|2\n"jam|""red"""|3\nbad|-1'),
    ("a.csv", 2, "<html>closed</html>"),
    ("a.csv", 3, 'unit_price|item\n"2.5"|thé\n3|"jam|""red"""'),
    (
        "b.json",
        1,
        '{"items": [{"Item": "tea", "units": 4}, {"Item": "jam", "units": "5"}]}',
    ),
    ("b.json", 2, '{"items": [{"Item": "tea", "units": 1}]}'),
]
DELIVERY_SCHEMA = (
    "source_name string, source_object string, delivered_at timestamp, delivery_id bigint, "
    "content binary, retired boolean"
)
COUNT_COLUMNS = (
    *("deliveries", "unreadable_deliveries", "skipped_deliveries", "rejected_rows"),
    *("inserted", "updated", "deleted", "stored_rows", "current_rows"),
)


def make_deliveries_df(spark, deliveries):
    encoded = (
        (name, day(n), None, text.encode("latin-1")) for name, n, text in deliveries
    )
    return make_df(spark, DELIVERY_SCHEMA, [("shop", *row, False) for row in encoded])


def test_sources_are_loaded_and_audited_with_failure_isolation(spark, lake):
    broken_toml = PRICES_TOML.replace('"prices"', '"broken"').replace(
        "price > 0", "cost > 0"
    )
    prices, stock, _ = configs = parse_config(PRICES_TOML + STOCK_TOML + broken_toml)
    audit_df = onboarding.load_sources(
        lake, configs, make_deliveries_df(spark, DELIVERIES)
    )
    assert collect_sorted_rows(
        audit_df.select("dataset", "delete_behavior", "status", *COUNT_COLUMNS)
    ) == [
        ("broken", "delete", "failed", *[None] * 9),
        ("prices", "delete", "succeeded", 3, 1, 0, 1, 2, 1, 0, 3, 2),
        ("stock", "delete", "succeeded", 2, 0, 0, 0, 2, 1, 1, 2, 1),
        ("stock", "keep", "succeeded", 2, 0, 0, 0, 2, 1, 0, 2, 2),
    ]
    assert collect_sorted_rows(
        prices.table(lake).read().drop("source_name", "source_object")
    ) == [
        ('jam|"red"', 3.0, day(1), None),
        ("thé", 2.0, day(1), day(3)),
        ("thé", 2.5, day(3), None),
    ]
    latest_stock_df = stock.table(lake).read().select("item", "units", "withdrawn")
    assert collect_sorted_rows(latest_stock_df) == [("jam", 5, True), ("tea", 1, False)]


def test_rerun_processes_only_new_deliveries_and_skips_late_arrivals(spark, lake):
    configs = parse_config(PRICES_TOML)
    new_deliveries = [
        ("a.csv", 2.5, "item|unit_price\nold|1"),
        ("a.csv", 4, "item|unit_price\nthé|9"),
    ]
    runs = [
        (DELIVERIES, (3, 1, 0, 1, 2, 1, 0, 3, 2)),
        (DELIVERIES, (0, 0, 0, 0, 0, 0, 0, 3, 2)),
        (DELIVERIES + new_deliveries, (2, 0, 1, 0, 0, 1, 1, 4, 1)),
    ]
    for deliveries, expected_counts in runs:
        audit_df = onboarding.load_sources(
            lake, configs, make_deliveries_df(spark, deliveries)
        )
        assert collect_sorted_rows(audit_df.select(*COUNT_COLUMNS)) == [expected_counts]
    assert (
        lake.table(onboarding.RUN_AUDIT).read().select("run_id").distinct().count() == 3
    )
    log_df = onboarding.read_delivery_log(lake, configs).filter(
        "run_id > '' AND started_at < finished_at"
    )
    assert collect_sorted_rows(
        log_df.select("delivered_at", "status", "error", "current_rows")
    ) == [
        (day(1), "applied", None, 2),
        (day(2), "failed", "missing_columns: item,unit_price", 2),
        (day(2.5), "late", None, 2),
        (day(3), "applied", None, 2),
        (day(4), "applied", None, 1),
    ]


def test_removed_object_is_retired_until_redelivered(spark):
    key = {"source_name": "shop", "source_object": "a.csv"}
    manifest_df = make_df(
        spark, MANIFEST_SCHEMA, [key | {"status": "removed", "last_seen_dt": day(2)}]
    )
    downloads_df = make_df(
        spark, SERVED_FILES_SCHEMA, [key | {"run_ts": day(n)} for n in (1, 2, 3)]
    )
    responses_df = make_df(spark, API_RESPONSES_SCHEMA, [])
    deliveries_df = onboarding.collect_deliveries(
        downloads_df, responses_df, manifest_df
    )
    assert [row.retired for row in deliveries_df.orderBy("delivered_at").collect()] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "text",
    [
        PRICES_TOML + PRICES_TOML,
        PRICES_TOML + "colour = 1",
        PRICES_TOML + "tracked = ['item']",
        PRICES_TOML + "[[",
        PRICES_TOML + "delete_behaviors = ['shred']",
        PRICES_TOML + "channel = 'pigeon'",
        PRICES_TOML.replace('"prices"', '"../prices"'),
        PRICES_TOML.replace('"delimited"', '"xml"'),
        PRICES_TOML.replace("delimiter", "separator"),
        PRICES_TOML.replace("ISO-8859-1", "EBCDIC"),
        PRICES_TOML.replace("history = 2", "history = 3"),
        PRICES_TOML.replace('keys = ["item"]', "keys = []"),
        PRICES_TOML.replace('keys = ["item"]', 'keys = ["shelf"]'),
        PRICES_TOML.replace('"double"', '"money"'),
        PRICES_TOML.replace('> 0"', '> 0", action = "shout"'),
    ],
    ids=count(),
)
def test_invalid_config_is_rejected(text):
    with pytest.raises(ConfigError):
        parse_config(text)
