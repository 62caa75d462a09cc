"""Full-overwrite targets: a folder of Parquet tables, or a JDBC database.

Each write replaces the entire table, so an interrupted load can be recovered by
rerunning it.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from reelforge.errors import TargetError, summarise_error
from reelforge.functions.columns import quoted
from reelforge.sinks import filesystem
from reelforge.sinks.scratch import new_scratch_path, stage

BATCH_ROWS = 100_000
_WRITE_ATTEMPTS = 3


class Target(Protocol):
    """An output destination for named tables."""

    def check(self) -> None:
        """Raise `TargetError` if the target is unreachable."""

    def replace(
        self, name: str, df: DataFrame, batch_rows: int | None = None
    ) -> DataFrame:
        """Overwrite table `name` with `df` and read it back."""


@dataclass(frozen=True)
class FolderTarget:
    """A target that stores each table as Parquet in a subfolder of `path`."""

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        """Return the folder path of table `name`."""
        return f"{self.path.rstrip('/')}/{name}"

    def check(self) -> None:
        """Create the folder if it is missing; raise `TargetError` if that fails."""
        with _wrap_target_errors(f"Cannot create target folder {self.path}"):
            created = filesystem.make_folder(self.spark, self.path)
        if not created:
            raise TargetError(f"Cannot create target folder {self.path}")

    def replace(
        self,
        name: str,
        df: DataFrame,
        batch_rows: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table, writing at most `batch_rows` rows per file, and read it back."""
        path = self.table_path(name)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if batch_rows:
            writer = writer.option("maxRecordsPerFile", batch_rows)
        with _wrap_target_errors(f"Cannot write table {path}"):
            writer.partitionBy(*partition_by).parquet(path)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return stored_df.select(*map(quoted, df.columns)) if partition_by else stored_df


@dataclass(frozen=True)
class JdbcTarget:
    """A database target. Nested columns are stored as JSON, and any `index` column is indexed.

    `options` are passed to Spark's JDBC source and include the caller's credentials.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    probe_query: str = "SELECT 1 AS ready"

    def check(self) -> None:
        """Check connectivity with `probe_query`; raise `TargetError` if it fails."""
        with _wrap_target_errors("Cannot reach the target database"):
            self._reader().option("query", self.probe_query).load()

    def replace(
        self, name: str, df: DataFrame, batch_rows: int | None = None
    ) -> DataFrame:
        """Recreate a table, inserting in batches of `batch_rows` rows, and read it back."""
        nested_types = {
            column.name: column.dataType
            for column in df.schema
            if isinstance(column.dataType, ArrayType | MapType | StructType)
        }
        # Stage first so that the connection limit does not also cap upstream parallelism.
        staged_df = stage(
            df.withColumns({c: F.to_json(quoted(c)) for c in nested_types}), name
        )
        with _wrap_target_errors(f"Cannot write database table {name}"):
            stored_df = self._write_exactly(name, staged_df, batch_rows or BATCH_ROWS)
        return stored_df.withColumns(
            {c: F.from_json(quoted(c), dtype) for c, dtype in nested_types.items()}
        )

    def _write_exactly(self, name: str, df: DataFrame, batch_rows: int) -> DataFrame:
        """Write, retrying on a row count mismatch: a task lost after commit inserts duplicates."""
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            self._overwrite(name, df, batch_rows)
            count_df = (
                self._reader()
                .option("query", f"SELECT COUNT(*) AS n FROM {name}")
                .load()
            )
            if count_df.first()[0] != expected_count:
                continue
            if "index" not in df.columns:
                return self._read(name, None)
            self._create_index(name)
            return self._read(name, expected_count)
        raise TargetError(
            f"Database table {name} does not hold the {expected_count} rows written to it"
        )

    def _overwrite(self, name: str, df: DataFrame, batch_rows: int) -> None:
        writer = df.write.format("jdbc").options(**self.options).option("url", self.url)
        writer.options(
            dbtable=name, batchsize=batch_rows, numPartitions=self.max_connections
        )
        writer.save(mode="overwrite")

    def _create_index(self, name: str) -> None:
        """Index the `index` column so that partitioned reads avoid full table scans."""
        jvm = self.spark._jvm
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, name, jvm.PythonUtils.toScalaMap(dict(self.options))
        )
        statement = f"CREATE INDEX ix_{name}_index ON {name} ({dialect.quoteIdentifier('index')})"
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.createStatement().executeUpdate(statement)

    def _read(self, name: str, indexed_row_count: int | None) -> DataFrame:
        reader = self._reader().options(
            dbtable=name, preferTimestampNTZ=True, fetchsize=10_000
        )
        if indexed_row_count:
            reader = reader.options(
                partitionColumn="index",
                lowerBound=0,
                upperBound=indexed_row_count,
                numPartitions=self.max_connections,
            )
        return reader.load()

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options)
            .option("url", self.url)
        )


def folder_target(spark: SparkSession, path: str | None) -> FolderTarget:
    """Return a `FolderTarget` for `path`, defaulting to a new scratch folder."""
    return FolderTarget(spark, path or new_scratch_path(spark, "target"))


def resolve_target(spark: SparkSession, target: Target | str | None) -> Target:
    """Resolve a target, folder path or None to a `Target` and check that it is reachable."""
    if target is None or isinstance(target, str):
        target = folder_target(spark, target)
    target.check()
    return target


@contextmanager
def _wrap_target_errors(problem: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise TargetError(f"{problem}: {summarise_error(error)}") from error
