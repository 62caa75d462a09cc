"""The six input tables, each stored in the data folder as a `<name>.parquet` file or folder."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from reelforge.errors import SourceError, summarise_error
from reelforge.session import estimate_size_bytes
from reelforge.sinks import filesystem

# String columns of the metadata export.
METADATA_COLUMNS = (
    "adult",
    "id",
    "imdb_id",
    "title",
    "budget",
    "revenue",
    "runtime",
    "release_date",
    "video",
    "popularity",
    "vote_average",
    "vote_count",
    "original_title",
    "original_language",
    "tagline",
    "overview",
    "belongs_to_collection",
    "genres",
    "spoken_languages",
    "production_companies",
    "production_countries",
)

# Stored types that can be read losslessly as each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("int",),
    "double": ("float", "int"),
    "array<double>": ("array<float>",),
    "timestamp_ntz": ("timestamp",),
}

# Maximum number of files per streaming micro-batch.
FILES_PER_BATCH = 1_000

# The minimum table size worth repartitioning, and the default Parquet row group size.
_SMALL_TABLE_BYTES = 2**19
_ROW_GROUP_BYTES = 2**27


@dataclass(frozen=True)
class SourceTable:
    """A source table's name and declared schema."""

    name: str
    types: dict[str, str]

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `data_dir`."""
        return self.read_path(spark, self.path_in(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns at `path`; raise `SourceError` if any is missing or mistyped."""
        try:
            df = spark.read.parquet(path)
        except (PySparkException, Py4JJavaError) as error:
            raise SourceError(
                f"Cannot read {self.name} at {path}: {summarise_error(error)}"
            ) from error
        actual_types = dict(df.dtypes)
        invalid_columns = [
            f"{name} {dtype}"
            for name, dtype in self.types.items()
            if actual_types.get(name) not in (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
        ]
        if invalid_columns:
            raise SourceError(
                f"{self.name} at {path} lacks the columns {', '.join(invalid_columns)}"
            )
        if df.dtypes == list(self.types.items()):
            return df
        schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())
        return spark.read.schema(schema_ddl).parquet(path)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream that picks up new Parquet files."""
        path = self.path_in(data_dir)
        schema = self.read_path(spark, path).schema
        if filesystem.is_file(spark, path):
            # The streaming file source requires a folder or glob, so wrap a single file in a glob.
            folder, _, file_name = path.rpartition("/")
            path = f"{folder}/{{{file_name}}}"
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", FILES_PER_BATCH
        )
        return reader.parquet(path)


def repartition_for_parsing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition raw text across all cores if it has too few input splits to use them.

    Parsing costs far more than the shuffle. Large tables have enough splits and are returned as is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if (
        _SMALL_TABLE_BYTES < size_bytes < _ROW_GROUP_BYTES * cores / 2
        and len(df.inputFiles()) < cores / 2
    ):
        return df.repartition(cores, *keys)
    return df


# Full-load tables, one row per record. `ord` is the record's position in the source file.
WIKI_RECORDS = SourceTable("wiki_records", {"ord": "bigint", "page_json": "string"})
FILM_METADATA = SourceTable(
    "film_metadata", {"ord": "bigint", **dict.fromkeys(METADATA_COLUMNS, "string")}
)
FILM_RATINGS = SourceTable(
    "film_ratings",
    {
        "ord": "bigint",
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_epoch": "bigint",
    },
)

# Incremental deliveries as raw text: one row per file, or per line of the ratings feed.
_DELIVERED_FILE_SCHEMA = {
    "file_no": "bigint",
    "exported_at": "timestamp_ntz",
    "file_text": "string",
}
WIKI_FILES = SourceTable("wiki_files", _DELIVERED_FILE_SCHEMA)
METADATA_FILES = SourceTable("metadata_files", _DELIVERED_FILE_SCHEMA)
RATING_LINES = SourceTable(
    "rating_lines",
    {"line_no": "bigint", "received_at": "timestamp_ntz", "raw_line": "string"},
)

# Sort keys that order records from delivered files from oldest to newest.
EXPORT_ORDER = ("exported_at", "file_no", "position")
