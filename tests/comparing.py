"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.plans.common_sql import PRICED, RETURNS
from candlemill.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables present in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(conn.sql(sql))


def load_close_histories(data_dir: str) -> dict[str, list[float]]:
    """Return each ticker's positive closing prices in date order."""
    sql = f"WITH {PRICED} SELECT ticker, list(close_price ORDER BY bar_date) FROM priced GROUP BY ticker"
    return dict(zip(*run_sql(sql, data_dir).to_pydict().values()))


def load_return_matrix(data_dir: str) -> pd.DataFrame:
    """Build a ticker-by-date return matrix for tickers with at least 30 returns, filling missing values with zero."""
    returns = run_sql(
        f"WITH {RETURNS} FROM daily_moves QUALIFY count(*) OVER (PARTITION BY ticker) >= 30",
        data_dir,
    )
    return (
        returns.to_pandas()
        .pivot(index="ticker", columns="bar_date", values="daily_return")
        .fillna(0.0)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use ``tolerance`` as both rtol and atol."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name} differ"
            values = actual[name].to_numpy(), expected[name].to_numpy()
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert (
                actual[name].to_pylist() == expected[name].to_pylist()
            ), f"{name} differs"
