"""Read and write Parquet and CSV tables with explicit schemas, and save small JSON reports."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, regexp_count, replace, url_decode

from touchline.functions.columns import column
from touchline.operators.frames import conform_to_schema, nullify_non_finite
from touchline.operators.skew import SPLIT_BYTES
from touchline.schemas import TABLE_SCHEMAS, Schema, to_ddl
from touchline.sources.filesystem import Location

logger = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Limits files to tens of megabytes, because a multiline CSV file is read by a single task.
CSV_FILE_CELLS = 5_000_000


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data folder, which may be a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder using its schema in ``TABLE_SCHEMAS``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(str(path))


def save_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and return the saved rows."""
    _overwrite_writer(df, partition_by).parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def max_rows_per_csv_file(df: DataFrame) -> int:
    return CSV_FILE_CELLS // len(df.columns)


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Overwrite a CSV table. Nulls, empty strings and non-finite numbers all become empty cells.

    Each file holds at most ``CSV_FILE_CELLS`` cells, unless overridden by ``maxRecordsPerFile``.
    """
    options = {"maxRecordsPerFile": str(max_rows_per_csv_file(df)), **options}
    # Unlike the writer's timestamp format, a cast omits fractional seconds when they are zero.
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    formatted_rows = nullify_non_finite(df).withColumns(
        {name: column(name).cast("string") for name in timestamp_columns}
    )
    writer = _overwrite_writer(formatted_rows, partition_by).options(
        **CSV_DIALECT, **options, emptyValue=""
    )
    writer.csv(str(path))


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV table that may have multiline values. The header must match the schema."""
    reader = spark.read.schema(to_ddl(schema)).options(
        **CSV_DIALECT,
        multiLine="true",
        lineSep="\n",
        enforceSchema="false",
        mode="FAILFAST",
    )
    return reader.csv(str(path)).select(*schema)


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: Schema,
    source_names: Mapping[str, str],
    deduplicate: bool = False,
) -> DataFrame:
    """Read a CSV table from any tool, matching columns by name and applying ``conform_to_schema``.

    Spark cannot split files in multiline mode, so large files are scanned for multiline values
    first and read in input splits if they have none.

    With ``deduplicate``, rows with identical raw values in the schema's columns are deduplicated
    before casting.
    """
    location = Location(spark, path)
    file_count = location.file_count()
    has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
    has_large_files = location.size() > file_count * SPLIT_BYTES
    use_splits = (
        has_large_files
        and spark.read.text(location.path).filter(has_unbalanced_quotes).isEmpty()
    )
    # Multiple files must share the same header. Spark's header check fails on an unnamed column.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=not use_splits, enforceSchema=file_count == 1
    )
    raw_rows = reader.csv(location.path)
    if deduplicate:
        selected_columns = {*schema, *map(source_names.get, schema)}
        raw_rows = raw_rows.select(
            [column(name) for name in raw_rows.columns if name in selected_columns]
        ).distinct()
    return conform_to_schema(raw_rows, schema, source_names)


def save_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite a CSV table and read it back."""
    write_csv(df, path, partition_by, **options)
    return read_csv(df.sparkSession, path, dict(df.dtypes))


def save_report(spark: SparkSession, folder: str, name: str, content: object) -> None:
    """Log a job's report and save it as ``<name>.json`` next to the job's tables."""
    logger.info("%s: %s", name, json.dumps(content))
    Location(spark, f"{folder}/{name}.json").write_text(
        json.dumps(content, indent=2) + "\n"
    )


def source_file_path() -> Column:
    """Return the full, URL-decoded path of each row's source file."""
    # Escape plus signs, which url_decode would otherwise decode as spaces.
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def _overwrite_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)
