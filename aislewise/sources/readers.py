"""Batch and streaming table readers with schema validation."""

from collections.abc import Iterable

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.schemas import TABLES, SchemaError, require_columns
from aislewise.sources.files import SharedPath

# Text formats are untyped, so parse them with the declared schema and fail on malformed records.
_TEXT_FORMATS = {
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
    },
    "json": {"mode": "FAILFAST"},
}
FORMATS = ("parquet", "orc", *_TEXT_FORMATS)

# Cap the micro-batch size to limit the work lost to a failure while processing a backlog.
_BATCH_LIMIT = {"maxBytesPerTrigger": 256 * 2**30}

# By default, Spark skips late-arriving files with timestamps over a week older than the newest.
_UNLIMITED_FILE_AGE = {"maxFileAge": "36500d"}

# Exceptions that can be raised when reading a missing or corrupt table.
READ_ERRORS = (SchemaError, PySparkException, Py4JJavaError)


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the columns in `schema` from a file or folder.

    Raises `SchemaError` if there is no table at `path`, or if a column has the wrong type or is
    missing. Spark would otherwise fill a missing column with nulls.
    """
    reader = spark.read.format(file_format)
    if file_format in _TEXT_FORMATS:
        reader = reader.schema(schema).options(**_TEXT_FORMATS[file_format])
    try:
        df = reader.load(path)
    except AnalysisException as error:
        raise SchemaError(f"{path}: table is missing") from error
    require_columns(path, df.schema, schema)
    return df if df.columns == schema.names else df.select(schema.names)


def get_table_path(folder: str, table: str, file_format: str = "parquet") -> str:
    """Return the table path `<folder>/<table>.<format>`, which may be a file or a folder."""
    return f"{folder}/{table}.{file_format}"


def read_table(
    spark: SparkSession, folder: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one of the declared tables from a data folder."""
    return read_files(
        spark, get_table_path(folder, table, file_format), TABLES[table], file_format
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a stream.

    Raises `SchemaError` if the existing files do not match the schema.
    """
    source = SharedPath(spark, path)
    if source.is_file() or source.last_name("*.parquet"):
        read_files(spark, path, schema)
    if source.is_file():
        # The file stream source requires a folder or a glob, so turn the file name into a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else _BATCH_LIMIT
    return (
        spark.readStream.schema(schema)
        .options(**limit, **_UNLIMITED_FILE_AGE)
        .parquet(path)
    )


def stream_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one of the declared tables from a data folder as a stream."""
    return stream_files(spark, get_table_path(folder, table), TABLES[table])


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so that the optimizer knows its size."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
