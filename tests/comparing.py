"""Helpers for running DuckDB SQL on a directory of tables and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.schemas import SCHEMAS

TOLERANCE = 1e-9


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_glob = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_glob}')"
                )
        return connection.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``TOLERANCE``."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    columns = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert (
        columns[0] == columns[1]
    ), f"columns differ: {set(columns[0]) ^ set(columns[1]) or 'in order'}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            is_close = np.isclose(
                left.fill_null(0), right.fill_null(0), rtol=TOLERANCE, atol=TOLERANCE
            )
            matches = is_close & (
                left.is_null().to_numpy() == right.is_null().to_numpy()
            )
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)
                ]
            )
        if not matches.all():
            mismatch_index = int(np.argmin(matches))
            raise AssertionError(
                f"{field.name} differs in {np.sum(~matches)} rows: {left[mismatch_index]} for {right[mismatch_index]} "
                f"in {actual.slice(mismatch_index, 1).to_pylist()[0]}"
            )
