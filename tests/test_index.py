"""Tests for building and incrementally refreshing the indicator index."""

import json
import math
import re
from pathlib import Path

from candlemill.jobs.bar_table import bar_table, merge_bars
from candlemill.jobs.index import build_index, refresh_index
from candlemill.operators.documents import to_documents, find_index_mismatches
from candlemill.operators.indicators import with_indicators
from candlemill.operators.versions import daily_bars
from candlemill.plans.index import index_incremental_refresh
from candlemill.sources.search_index import ElasticsearchIndex, index_table, open_index
from candlemill.sources.stored_tables import StoredTable
from tests.building import (
    collect_column,
    read_data_files,
    day,
    fetches,
    record,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows


def write_day(store: Path, folder: str, *lines: dict | str) -> str:
    (store / folder).mkdir(parents=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    (store / folder / "part-00000.json").write_text("\n".join(serialized_lines))
    return str(store)


def test_build_index_upserts_documents(spark, tmp_path):
    index = index_table(spark, f"{tmp_path}/index")
    first_store = write_day(
        tmp_path / "first",
        "2024/03/01",
        record("A", "2024-03-01", 1),
        record("B", "2024-03-01", 2),
    )
    second_store = write_day(
        tmp_path / "second",
        "2024/03/01",
        record("A", "2024-03-01", 3),
        record("C", "2024-04-01", 4),
    )
    expected = [("A_2024-03-01", 3), ("B_2024-03-01", 2), ("C_2024-04-01", 4)]

    build_index(spark, first_store, index.path)
    for _ in range(2):
        build_index(spark, second_store, index.path)
        assert collect_sorted_tuples(index.read(), "ticker_date", "close") == expected


def test_deduplication_keeps_highest_sequence_across_folders(spark, tmp_path):
    write_day(
        tmp_path / "store", "2024/03/01", record("A", "2024-03-01", 9, Sequence=9)
    )
    later_lines = record("A", "2024-03-01", 5, Sequence=5), record("A", "2024-03-01", 1)
    build_index(
        spark,
        write_day(tmp_path / "store", "2024/03/02", *later_lines),
        f"{tmp_path}/index",
    )
    assert collect_sorted_tuples(
        index_table(spark, f"{tmp_path}/index").read(), "close"
    ) == [(9,)]


def test_counts_lines_without_document_id_even_when_none_are_valid(spark, tmp_path):
    # These lines are intentionally malformed.
    store = write_day(
        tmp_path / "store",
        "2024/03/01",
        '{"Ticker": "A", "Da',
        record("A", "soon", 1),
        "",
        "{}",
    )
    assert build_index(spark, store, f"{tmp_path}/index") == 3

    write_day(tmp_path / "store", "2024/03/02", record("A", "2024-03-02", 1))
    assert build_index(spark, store, f"{tmp_path}/index") == 3
    assert build_index(spark, store, f"{tmp_path}/index") == 3


def test_refresh_rewrites_only_affected_documents_and_matches_full_rebuild(
    spark, tmp_path
):
    dense_rows = [(i, "DENSE", i, 10.0 + i % 7) for i in range(200)]
    sparse_rows = [(1000 + i, "SPARSE", 30 * i - 1000, 5.0 + i % 3) for i in range(30)]
    initial_load = fetches(spark, *dense_rows, *sparse_rows)
    correction = (5000, "DENSE", 80, 99.0)
    outdated = (-1, "DENSE", 5, 1.0)
    after_long_gap = (5001, "SPARSE", 100, None)
    null_key_row = (5002, None, 0, 1.0)
    incremental_load = fetches(
        spark, correction, outdated, after_long_gap, null_key_row
    )
    bars = bar_table(spark, f"{tmp_path}/bars")
    index = index_table(spark, f"{tmp_path}/index")
    refresh_index(initial_load, 1, bars, index)
    files_before = read_data_files(index.path)

    for _ in range(2):
        rewritten_ids = collect_column(
            refresh_index(incremental_load, 2, bars, index),
            "ticker_date",
            "ticker_date",
        )
        assert rewritten_ids == [
            *(f"DENSE_{day(offset)}" for offset in range(80, 100)),
            f"SPARSE_{day(100)}",
        ]
        assert_same_rows(
            index.read(),
            to_documents(
                with_indicators(daily_bars(initial_load.union(incremental_load)))
            ),
        )
    added_files = [
        f"{index.path}/{path}"
        for path in read_data_files(index.path).keys() ^ files_before.keys()
    ]
    assert spark.read.parquet(*added_files).count() == 2 * len(rewritten_ids)


def test_refresh_shuffles_stored_bars_once_and_handles_duplicates_nulls_and_empty_loads(
    spark, tmp_path, capsys
):
    initial_load = fetches(
        spark, *((i, "A", i, 10.0 + i % 7) for i in range(200)), (200, "", 0, 1.0)
    )
    corrections = (300, "A", 10, None), (301, "A", 190, math.nan)
    incremental_load = fetches(
        spark,
        *corrections,
        *corrections,
        (50, "A", 50, 11.0),
        (302, "", 199, 2.0),
        (303, None, 0, 1.0),
    )
    bars = bar_table(spark, f"{tmp_path}/bars")
    index = index_table(spark, f"{tmp_path}/index")
    refresh_index(initial_load, 1, bars, index)

    rewritten_df = refresh_index(incremental_load, 2, bars, index)
    rewritten_df.explain()
    assert not re.search(
        r"Exchange hashpartitioning\(ticker#\d+, bar_date", capsys.readouterr().out
    )
    affected_keys = [
        ("", 199),
        *(("A", offset) for offset in (*range(10, 30), *range(190, 200))),
    ]
    assert collect_sorted_tuples(rewritten_df, "ticker", "date") == [
        (ticker, str(day(offset))) for ticker, offset in affected_keys
    ]
    assert refresh_index(fetches(spark), 3, bars, index).isEmpty()
    assert_same_rows(
        index.read(),
        to_documents(with_indicators(daily_bars(initial_load.union(incremental_load)))),
    )


def test_merge_prunes_price_columns_when_scanning_stored_bars(
    spark, tmp_path, monkeypatch, capsys
):
    bars = bar_table(spark, f"{tmp_path}/bars")
    merge_bars(fetches(spark, (1, "A", 0, 1.0)), 1, bars)
    monkeypatch.setattr(StoredTable, "upsert", lambda _, df: df.explain("formatted"))
    merge_bars(fetches(spark, (2, "A", 0, 2.0)), 2, bars)
    [read_schema] = re.findall(r"ReadSchema: (.*)", capsys.readouterr().out)
    assert "record_id" in read_schema and "price" not in read_schema


def test_refreshed_documents_are_read_back_without_a_shuffle(
    spark, sample_market, capsys
):
    documents = index_incremental_refresh(spark, sample_market)
    documents.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert spark.read.parquet(*documents.inputFiles()).count() == documents.count() > 0


def test_index_audit_classifies_mismatches(spark):
    indexed_bars = fetches(
        spark, (1, "A", 0, 1.0), (2, "A", 1, 2.0), (3, "A", 2, 3.0), (4, "GONE", 0, 1.0)
    )
    current_bars = fetches(
        spark, (1, "A", 0, 1.0), (5, "A", 1, None), (3, "A", 2, 3.0), (6, "A", 3, 4.0)
    )
    assert collect_sorted_tuples(
        find_index_mismatches(to_documents(with_indicators(indexed_bars)), current_bars)
    ) == [
        (f"A_{day(1)}", "old_bar"),
        (f"A_{day(2)}", "old_indicators"),
        (f"A_{day(3)}", "missing"),
        (f"GONE_{day(0)}", "orphan"),
    ]


def test_elasticsearch_writer_options_include_document_id_mapping(spark):
    index = open_index(spark, "es://search.example:9200/bars?es.nodes.wan.only=true")
    assert isinstance(index, ElasticsearchIndex)
    assert index.writer_options() == {
        "es.nodes": "search.example:9200",
        "es.resource": "bars",
        "es.mapping.id": "ticker_date",
        "es.nodes.wan.only": "true",
    }
