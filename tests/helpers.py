"""Helpers for building small test inputs and comparing results."""

import json
import math
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadloom.definitions import load_sql_definitions
from loadloom.schema import WIRE_KEY_BY_COL
from loadloom.sources.tables import SCHEMAS

START = datetime(2020, 2, 10)

NODES_TYPE = pa.list_(
    pa.struct(
        {
            "feature": pa.string(),
            "threshold": pa.float64(),
            "category": pa.string(),
            "missing_left": pa.bool_(),
            "left_node": pa.int32(),
            "right_node": pa.int32(),
            "leaf_value": pa.float64(),
        }
    )
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_NESTED_SCHEMAS = {
    "global_model": {"tree_no": pa.int64(), "nodes": NODES_TYPE},
    "state_models": {"file_name": pa.string(), "trees": pa.list_(NODES_TYPE)},
}
# These columns are rounded to two decimals, and ties may round either way.
_TWO_DECIMAL_COLUMNS = {
    "missing_pct",
    "complete_pct",
    "ape_dashboard_pct",
    "prediction_error_pct",
}


def format_timestamp(hour: float) -> str:
    return f"{START + timedelta(hours=hour):%Y-%m-%d %H:%M:%S}"


def make_reading(
    seq_no: int, state: str | None, hour: float, load: float | None = 100.0, **overrides
):
    """Build a valid reading ``hour`` hours after ``START``, with optional column overrides."""
    event_time = START + timedelta(hours=hour)
    return {
        "seq_no": seq_no,
        "state_code": state,
        "timestamp_utc": format_timestamp(hour),
        "gross_load_mw": load,
        "hour_of_day": event_time.hour,
        "day_of_week": event_time.isoweekday(),
        "is_weekend": int(event_time.isoweekday() >= 6),
        "is_holiday_state": 0,
        "avg_temp_c": 20.0,
        "temp_change_6h": 1.0,
        "avg_humidity_pct": 50.0,
        **overrides,
    }


def make_message(offset: int, payload: str | dict | None) -> dict:
    """Build a message, serializing a dict payload to JSON with the wire-format keys."""
    if isinstance(payload, dict):
        fields = {
            WIRE_KEY_BY_COL.get(name, name): v
            for name, v in payload.items()
            if name != "seq_no"
        }
        payload = json.dumps(fields)
    return {"msg_offset": offset, "broker_time": START, "payload": payload}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = _NESTED_SCHEMAS.get(table_name) or {
        col_name: _ARROW_TYPES[dtype]
        for col_name, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    }
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "load_history"
) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, parts: int = 1, **tables: list[dict]) -> str:
    """Write all input tables to a data directory; omitted tables are written empty."""
    for table_name in SCHEMAS:
        for part in range(parts):
            add_file(
                folder / f"{table_name}.parquet",
                table_name,
                tables.get(table_name, [])[part::parts],
            )
    return str(folder)


def add_file(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a new Parquet file in ``folder`` using the named table's schema."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL statement or named SQL definition against a data directory using DuckDB."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table_name)
        return conn.sql(load_sql_definitions().get(query, query)).to_arrow_table()


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def to_records(result: DataFrame | pa.Table, *sort_cols: str) -> list[dict]:
    """Return the rows as dictionaries, with timestamps as naive UTC datetimes."""
    table = _to_normalized_arrow(result)
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def column(result: DataFrame | pa.Table, name: str, *sort_cols: str) -> list:
    """Return one column's values, sorted by ``sort_cols`` or, by default, by the column itself."""
    return [row[name] for row in to_records(result, *(sort_cols or [name]))]


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and using a tolerance for floats."""
    actual, expected = _to_normalized_arrow(actual), _to_normalized_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_cols = [
        field.name
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    for actual_row, expected_row in zip(
        to_records(actual, *sort_cols), to_records(expected, *sort_cols)
    ):
        for name, value in expected_row.items():
            if actual_row[name] != value:
                tolerance = 0.010001 if name in _TWO_DECIMAL_COLUMNS else 1e-8
                are_floats = isinstance(value, float) and actual_row[name] is not None
                is_close = are_floats and math.isclose(
                    actual_row[name], value, abs_tol=tolerance
                )
                assert is_close, f"{name} differs:\n{actual_row}\n{expected_row}"


def list_data_files(folder) -> set[Path]:
    """Recursively list the ``part-*`` data files under a folder."""
    return set(Path(folder.path).rglob("part-*"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_concurrently(tasks: dict) -> dict[object, Future]:
    """Run tasks in a thread pool, since query planning dominates a job's runtime on small data."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(task) for key, task in tasks.items()}
