"""Tests that the quarantine jobs and bar table never drop rows, duplicate them or retain stale ones."""

import math

import pytest
from pyspark.errors import AnalysisException

from candlemill.jobs import quarantine
from candlemill.jobs.bar_table import bar_table, load_fetches, with_merge_outcome
from candlemill.sources.tables import read_table
from tests.building import fetches, messages, record, collect_sorted_tuples


def test_every_message_is_accepted_or_quarantined_unchanged(
    spark, awkward_market, tmp_path
):
    raw_messages = read_table(spark, awkward_market, "bar_messages")
    output_path = f"{tmp_path}/gate"
    quarantine.quarantine_messages(raw_messages, output_path)
    accepted = quarantine.read_accepted_messages(spark, output_path)
    rejected = quarantine.read_quarantined_messages(spark, output_path)

    assert sorted(
        collect_sorted_tuples(accepted, "message_id")
        + collect_sorted_tuples(rejected, "message_id")
    ) == collect_sorted_tuples(raw_messages, "message_id")
    assert rejected.select(*raw_messages.columns).exceptAll(raw_messages).isEmpty()
    assert (
        accepted.dropna(subset=["ticker", "bar_date", "close_price", "volume"]).count()
        == accepted.count()
        > 0
    )


def test_quarantine_does_not_overwrite_existing_output(spark, tmp_path):
    output_path = f"{tmp_path}/gate"
    quarantine.quarantine_messages(
        messages(spark, record("A", "2024-08-09", 1.0)), output_path
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        quarantine.quarantine_messages(messages(spark, None), output_path)
    assert quarantine.read_quarantined_messages(spark, output_path).isEmpty()
    assert collect_sorted_tuples(
        quarantine.read_accepted_messages(spark, output_path), "ticker", "volume"
    ) == [("A", 100)]


def test_every_distinct_record_is_accepted_or_quarantined(
    spark, awkward_market, tmp_path
):
    records = read_table(spark, awkward_market, "daily_bars")
    output_path = f"{tmp_path}/gate"
    quarantine.quarantine_daily_bars(
        records, read_table(spark, awkward_market, "trading_calendar"), output_path
    )
    accepted_ids = collect_sorted_tuples(
        quarantine.read_accepted_bars(spark, output_path), "record_id"
    )
    rejected_ids = collect_sorted_tuples(
        quarantine.read_quarantined_bars(spark, output_path), "record_id"
    )

    assert accepted_ids and rejected_ids
    assert sorted(accepted_ids + rejected_ids) == collect_sorted_tuples(
        records.select("record_id").distinct()
    )


def test_load_fetches_is_idempotent(spark, tmp_path):
    table = bar_table(spark, f"{tmp_path}/bars")
    quarantine_path = f"{tmp_path}/set_aside"
    first_load = fetches(spark, (5, "KEPT", 0, 1.0), (6, "UPDATED", 0, 1.0))
    second_load = fetches(
        spark,
        (4, "KEPT", 0, 2.0),
        (7, "UPDATED", 0, math.nan),
        (8, "NEW", 40, 2.0),
        (9, None, 0, 2.0),
    )
    expected = [
        ("KEPT", 1.0, "kept"),
        ("NEW", 2.0, "inserted"),
        ("UPDATED", None, "updated"),
    ]

    load_fetches(first_load, 1, table, quarantine_path)
    for load_id, load in [(2, second_load), (2, second_load), (1, first_load)]:
        load_fetches(load, load_id, table, quarantine_path)
        assert (
            collect_sorted_tuples(
                with_merge_outcome(table.read(), 2), "ticker", "close_price", "outcome"
            )
            == expected
        )
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path), "record_id", "load"
    ) == [(9, 2)]
