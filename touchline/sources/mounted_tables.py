"""Write table files from Arrow batches directly to a mounted disk within Spark tasks.

Each task attempt writes to its own hidden staging folder. Once all tasks finish, only the output
of attempts that Spark accepted is committed, so task retries cannot produce duplicate rows.
"""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import unquote, urlsplit
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from touchline.operators.frames import create_empty_df, create_small_df
from touchline.operators.skew import get_task_count
from touchline.schemas import Schema
from touchline.sources.filesystem import PlainLocation, TempFolder

Batches = Iterator[pa.RecordBatch]

_BATCH_ROWS = 20_000
_ROW_GROUP_BATCHES = 16

# Match Spark's partition folder naming so that later Spark writes find the same partitions.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def list_row_groups(
    spark: SparkSession, files: Sequence[str], schema: Schema
) -> DataFrame | None:
    """List the ``path`` and ``number`` of each Parquet row group, distributed across tasks.

    Return ``None`` unless every file is on a mounted disk and has all declared columns with
    matching types. In that case, callers must fall back to Spark's reader.
    """
    uris = [urlsplit(file) for file in files]
    if {uri.scheme for uri in uris} != {"file"}:
        return None
    expected_fields = {
        (field.name, field.type)
        for field in create_empty_df(spark, schema).toArrow().schema
    }

    def read_footers(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with pq.ParquetFile(path) as file:
                matches_schema = expected_fields <= {
                    (field.name, field.type) for field in file.schema_arrow
                }
                yield pa.record_batch(
                    {
                        "path": [path],
                        "n": [file.num_row_groups],
                        "fits": [matches_schema],
                    }
                )

    paths = create_small_df(
        spark, ([unquote(uri.path)] for uri in uris), {"path": "string"}
    )
    footers = paths.mapInArrow(
        read_footers, "path string, n bigint, fits boolean"
    ).collect()
    row_groups = [
        (footer.path, index) for footer in footers for index in range(footer.n)
    ]
    if not row_groups or not all(footer.fits for footer in footers):
        return None
    row_groups_df = create_small_df(
        spark, row_groups, {"path": "string", "number": "int"}
    )
    return row_groups_df.repartition(min(len(row_groups), get_task_count(spark)))


def append_csv_files(
    row_groups: DataFrame, names: list[str], folder: PlainLocation, limit: int
) -> None:
    """Append the row groups from ``list_row_groups`` as CSV files of at most ``limit`` rows.

    Supports numeric and string columns. Quoting and empty values match ``write_csv``, but
    formatting is vectorized by column.
    """

    def read_row_groups(batches: Batches) -> Batches:
        for group in (group for batch in batches for group in batch.to_pylist()):
            with pq.ParquetFile(group["path"]) as file:
                chunks = file.iter_batches(
                    _BATCH_ROWS, [group["number"]], names, use_threads=False
                )
                yield from (chunk.select(names) for chunk in chunks)

    def write(batches: Batches, attempt_dir: str, prefix: str) -> None:
        header = _format_csv_lines(pa.record_batch([[name] for name in names], names))
        for file_index, chunks in groupby(
            _chunk_batches(read_row_groups(batches), limit), itemgetter(0)
        ):
            with open(f"{attempt_dir}/{prefix}-c{file_index:03}.csv", "wb") as file:
                file.write(header)
                file.writelines(_format_csv_lines(chunk) for _, chunk in chunks)

    _append_files(row_groups, folder, write)


def append_partitions(df: DataFrame, by: Sequence[str], folder: PlainLocation) -> None:
    """Append rows to a Parquet table partitioned by string or integer columns.

    Bypasses Hadoop, which spawns three processes per partition folder without its native library.
    """
    by = list(by)

    def write(batches: Batches, attempt_dir: str, prefix: str) -> None:
        for partition_path, runs in groupby(
            _partition_runs(batches, by), itemgetter(0)
        ):
            os.makedirs(f"{attempt_dir}/{partition_path}")
            chunks = map(itemgetter(1), runs)
            row_group = list(islice(chunks, _ROW_GROUP_BATCHES))
            with (
                open(
                    f"{attempt_dir}/{partition_path}/{prefix}.snappy.parquet", "xb"
                ) as file,
                pq.ParquetWriter(
                    file, row_group[0].schema, write_page_checksum=True
                ) as writer,
            ):
                while row_group:
                    writer.write_table(pa.Table.from_batches(row_group))
                    row_group = list(islice(chunks, _ROW_GROUP_BATCHES))

    _append_files(df.sortWithinPartitions(*by), folder, write)


def _append_files(
    df: DataFrame, folder: PlainLocation, write: Callable[[Batches, str, str], None]
) -> None:
    """Run ``write`` in each task, then commit the staged files to ``folder``.

    ``write`` receives the task's batches, an empty attempt folder and a unique file name prefix.
    """
    temp_folder = TempFolder(df.sparkSession, folder.path, "_drafts")
    staging = PlainLocation(df.sparkSession, temp_folder.path)
    staging_dir = staging.mounted

    def run_attempt(batches: Batches) -> Batches:
        prefix = f"part-{TaskContext.get().partitionId():05}-{uuid4().hex}"
        os.mkdir(f"{staging_dir}/{prefix}")
        write(batches, f"{staging_dir}/{prefix}", prefix)
        yield pa.record_batch([[prefix]], ["stem"])

    try:
        for attempt in df.mapInArrow(run_attempt, "stem string").collect():
            (staging / attempt.stem).move_into(folder)
    finally:
        temp_folder.remove()


def _partition_runs(
    batches: Batches, by: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield (partition path, data columns) for each run of equal partition keys in a batch."""

    def format_segment(name: str, value: str | int | None) -> str:
        text = _HIVE_DEFAULT_PARTITION if value in (None, "") else str(value)
        return f"{name}=" + re.sub(
            _PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", text
        )

    for batch in batches:
        run_ends = {
            end
            for name in by
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        data_batch = batch.drop_columns(by)
        for start, end in pairwise([0, *sorted(run_ends)]):
            yield "/".join(
                format_segment(name, batch[name][start].as_py()) for name in by
            ), data_batch[start:end]


def _chunk_batches(
    batches: Batches, count: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (file index, chunk) pairs, splitting batches so no file exceeds ``count`` rows."""
    offset = 0
    for batch in batches:
        while len(batch):
            chunk = batch[: count - offset % count]
            yield offset // count, chunk
            batch = batch[len(chunk) :]
            offset = offset + len(chunk)


def _format_csv_lines(batch: pa.RecordBatch) -> pa.Buffer:
    *leading_cols, last_col = (
        _format_csv_cells(values).fill_null("") for values in batch.columns
    )
    lines = pc.binary_join_element_wise(
        *leading_cols, _concat_strings(last_col, "\n"), ","
    )
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "")[
        0
    ].as_buffer()


def _format_csv_cells(values: pa.Array) -> pa.Array:
    if pa.types.is_integer(values.type):
        return values.cast(pa.string())
    # Dictionary-encode so that each distinct value in the batch is formatted only once.
    encoded = values.dictionary_encode()
    strings = encoded.dictionary.cast(pa.string())
    if pa.types.is_floating(values.type):
        needs_decimal = pc.ascii_is_decimal(pc.ascii_ltrim(strings, "-"))
        strings = pc.if_else(needs_decimal, _concat_strings(strings, ".0"), strings)
        strings = pc.if_else(pc.is_finite(encoded.dictionary), strings, "")
    else:
        quoted = _concat_strings('"', pc.replace_substring(strings, '"', '""'), '"')
        strings = pc.if_else(
            pc.match_substring_regex(strings, '[,"\r\n]'), quoted, strings
        )
    return strings.take(encoded.indices)


def _concat_strings(*strings: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*strings, "")
