"""Helpers for building small input tables and comparing results."""

import contextlib
import csv
import io
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelforge.sources import tables
from reelforge.sql import load_job_sql

SOURCES = {
    source.name: source
    for source in (
        tables.WIKI_RECORDS,
        tables.FILM_METADATA,
        tables.FILM_RATINGS,
        tables.WIKI_FILES,
        tables.METADATA_FILES,
        tables.RATING_LINES,
    )
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_rows(data_dir, table_name, rows):
    """Append the given tuples to an input table as one Parquet file."""
    source = SOURCES[table_name]
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in source.types.items()]
    )
    table_dir = Path(source.path_in(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(source.types, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir, **rows_by_table):
    """Write all six input tables, each split across up to three files, and return the directory."""
    for table_name in SOURCES:
        rows = rows_by_table.get(table_name, [])
        for offset in range(min(3, max(len(rows), 1))):
            add_rows(data_dir, table_name, rows[offset::3])
    return str(data_dir)


def film_page(number, **fields):
    """Build a minimal valid film page as a dictionary."""
    link = f"https://titles.example/tt{number:07d}/"
    return {
        "url": f"pages/{number}",
        "imdb_link": link,
        "Director": "Ann Lee",
        **fields,
    }


def make_page_rows(*pages):
    """Build `wiki_records` rows, serializing dictionaries to JSON and keeping strings as is."""
    return [
        (index, json.dumps(page) if isinstance(page, dict) else page)
        for index, page in enumerate(pages)
    ]


def make_metadata_cells(number, **overrides):
    """Build the string values of a default metadata record that matches `film_page(number)`."""
    defaults = {
        "adult": "False",
        "id": str(number),
        "imdb_id": f"tt{number:07d}",
        "title": f"Film {number}",
        "budget": "1000",
    }
    return tuple(
        {**defaults, **overrides}.get(column) for column in tables.METADATA_COLUMNS
    )


def make_metadata_rows(*records):
    """Build `film_metadata` rows from tuples of column values."""
    return [(index, *values) for index, values in enumerate(records)]


def make_csv_text(records, header=tables.METADATA_COLUMNS, **dialect):
    """Serialize records as CSV text with a header row."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *records])
    return buffer.getvalue()


def run_sql(query_name, data_dir, epoch_day_columns=()):
    """Run a bundled SQL query in DuckDB and return its column names and rows.

    Dates in `epoch_day_columns` are returned as days since the Unix epoch.
    """
    with duckdb.connect() as connection:
        for source in SOURCES.values():
            path = source.path_in(data_dir)
            connection.read_parquet(
                f"{path}/*.parquet" if Path(path).is_dir() else path
            ).create_view(source.name)
        result = connection.sql(load_job_sql(query_name))
        for column in epoch_day_columns:
            result = result.select(
                f"* REPLACE ({column} - DATE '1970-01-01' AS {column})"
            )
        return result.columns, result.fetchall()


def fetch_sql_rows(query_name, data_dir, *columns):
    """Return the rows of a bundled SQL query, selecting `columns` if any are given."""
    all_columns, rows = run_sql(query_name, data_dir)
    return [
        tuple(row[all_columns.index(column)] for column in columns or all_columns)
        for row in rows
    ]


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def assert_rows(df, expected):
    """Assert that rows match as multisets, tolerating float error from summation order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df, query_name, data_dir):
    """Assert that a DataFrame matches its reference SQL query and return the row count.

    Dates are compared as epoch days because Python dates cannot exceed year 9999.
    """
    date_columns = [column for column, dtype in df.dtypes if dtype == "date"]
    columns, rows = run_sql(query_name, data_dir, date_columns)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(
        df.withColumns({column: F.unix_date(column) for column in date_columns}), rows
    )
    return len(rows)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row):
    non_float_key = [
        (value is not None, repr(value))
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def evaluate(spark, column_fn, inputs, dtype="string"):
    """Apply `column_fn` to a column of `inputs` and return the results in input order."""
    df = create_df(spark, enumerate(inputs), f"place int, value {dtype}")
    return [row[1] for row in sorted(df.select("place", column_fn(df.value)).collect())]


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_shuffled_rows(spark, action):
    """Run `action` and return its result and the number of rows shuffled (local mode only)."""
    metrics = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    records_written = metrics.metricRegistry().counter("shuffleRecordsWritten")
    initial_count = records_written.getCount()
    return action(), records_written.getCount() - initial_count


def measure_rows_read(spark, action):
    """Run `action` and return its result and the number of rows scanned (local mode only)."""
    metrics = spark._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    records_read = metrics.metricRegistry().counter("recordsRead")
    initial_count = records_read.getCount()
    return action(), records_read.getCount() - initial_count
