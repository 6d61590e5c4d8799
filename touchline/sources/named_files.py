"""Read and write text files with explicit file names using Spark.

Tasks write to a staging folder, and each completed file is then moved to its final path. As in any
Spark read or commit, only file names pass through the driver. Every ``file_path`` is relative to
a ``root``, which can be on any file system that Spark supports.
"""

import os
import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from touchline.functions.columns import ColumnOrName
from touchline.operators.skew import get_task_count
from touchline.sources.filesystem import RAW_LOCAL_FS_OPTIONS, PlainLocation, TempFolder
from touchline.sources.tables import source_file_path

STAGING, SUPERSEDED = "_staging", "_superseded"
BYTE_ORDER_MARK = "\ufeff"

_INTERNAL_FOLDER_PATTERN = re.compile(rf"(?:{STAGING}|{SUPERSEDED})-[0-9a-f]{{32}}")
_STAGED, _SETTLED = "_STAGED", "_SETTLED"
_PATH_TRAVERSAL_PATTERN = r"(?:^|/)\.{0,2}(?:/|\z)"
_MAX_CONCURRENT_MOVES = 8

# Staging subfolder in which files are stored under their final relative paths.
_NAMED_FILES_DIR = "named"

# Estimated cost of opening a file. Spark's 4 MB default starts a task per 32 files, however small.
_OPEN_COST_BYTES = 128 << 10


def sanitize_path_segment(text: ColumnOrName) -> Column:
    """Replace slashes and the values "", "." and ".." with "_" to form a safe path segment."""
    return regexp_replace(text, r"/|^\.{0,2}\z", "_")


def folder_names(spark: SparkSession, root: str) -> list[str]:
    """List non-internal folders directly under ``root``, including those Spark treats as hidden."""
    names = PlainLocation(spark, root).folder_names()
    return [name for name in names if not _INTERNAL_FOLDER_PATTERN.fullmatch(name)]


def read_whole_files(
    spark: SparkSession, root: str, folders: Sequence[str], pattern: str
) -> DataFrame:
    """Read the ``file_path``, ``file_size`` and ``body`` of files in ``folders`` matching a glob.

    Files are opened only if ``body`` is used. Empty files produce no rows.
    """
    text = col("content").cast("string")
    without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    body = make_valid_utf8(without_bom).alias("body")
    return _scan_files(
        spark, root, folders, [body], format="binaryFile", pathGlobFilter=pattern
    )


def read_file_lines(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    pattern: str,
    file_filter: Column,
    ending: str | None = None,
) -> DataFrame:
    """Read matching files in splits, one row per ``line``, with sort keys ``split`` and ``place``.

    ``file_filter`` selects files by path and size. The line separator is CR, LF or CRLF unless
    ``ending`` is given. Line bytes are preserved, except that a byte order mark is stripped.
    """
    line_cols = [
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    ]
    lines = _scan_files(
        spark,
        root,
        folders,
        line_cols,
        format="text",
        pathGlobFilter=pattern,
        lineSep=ending,
    )
    return lines.filter(file_filter).withColumn("place", monotonically_increasing_id())


def write_files(lines: DataFrame, root: str, order: Sequence[str] = ()) -> set[str]:
    """Overwrite each ``file_path`` with its ``line`` values, in order, and return the paths.

    Partially written files are never visible. Each file has a single writer, so all its lines
    stream through one task, whose sort spills to disk if needed.
    """
    spark = lines.sparkSession
    path = col("file_path")
    path_error = raise_error(concat(lit("not a path inside the folder: "), path))
    validated_path = when(path.rlike(_PATH_TRAVERSAL_PATTERN), path_error).otherwise(
        path
    )

    temp_folder = TempFolder(spark, root, STAGING)
    staged = PlainLocation(spark, temp_folder.path)
    root_folder = PlainLocation(spark, root)
    stage_files = _stage_with_arrow if staged.mounted else _stage_with_spark_writer
    try:
        stage_files(lines.withColumn("file_path", validated_path), staged, order)
    except Exception:
        temp_folder.remove()
        raise
    (staged / _STAGED).write_text("")

    def commit_file(entry: tuple[str, PlainLocation]) -> str:
        relative_path, file = entry
        file.replace(root_folder / relative_path)
        return relative_path

    if staged.mounted and (staged / _NAMED_FILES_DIR).exists():
        written_paths = set(_iter_relative_paths(staged / _NAMED_FILES_DIR))
        (staged / _NAMED_FILES_DIR).move_into(root_folder)
    else:
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            written_paths = set(pool.map(commit_file, _iter_staged_files(staged)))
    temp_folder.remove()
    return written_paths


def recover_staged_files(spark: SparkSession, root: str) -> None:
    """Commit files fully staged by an interrupted ``write_files``, skipping existing targets.

    Object stores replace a file in two steps, between which only the staged copy exists.
    """
    root_folder = PlainLocation(spark, root)
    for staged in (
        root_folder / name
        for name in root_folder.folder_names()
        if name.startswith(STAGING)
    ):
        if (staged / _STAGED).exists():
            for relative_path, file in _iter_staged_files(staged):
                if not (root_folder / relative_path).exists():
                    file.replace(root_folder / relative_path)
            (staged / _STAGED).rename_to(staged / _SETTLED)


def archive_superseded_files(
    spark: SparkSession, root: str, moves: Iterable[tuple[str, str]]
) -> None:
    """Move outdated files to a new ``SUPERSEDED`` folder, given (path, archive path) pairs."""
    root_folder = PlainLocation(spark, root)
    archive = None
    for path, archive_path in moves:
        archive = archive or PlainLocation(
            spark, TempFolder(spark, root, SUPERSEDED).path
        )
        (archive / posixpath.dirname(archive_path)).make_folder()
        (root_folder / path).rename_to(archive / archive_path)


def _scan_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    content_cols: list[Column],
    **options,
) -> DataFrame:
    prefix = PlainLocation(spark, root).qualified().rstrip("/") + "/"
    # Disable glob expansion and partition discovery so folder names are treated literally.
    path_options = {"__globPaths__": False, "recursiveFileLookup": True}
    reader_options = {
        name: value for name, value in options.items() if value is not None
    }
    paths = [prefix + name for name in folders]
    scan = _create_small_files_session(spark).read.load(
        paths, **reader_options, **path_options, **RAW_LOCAL_FS_OPTIONS
    )
    file_path = substr(source_file_path(), lit(len(prefix) + 1)).alias("file_path")
    view_name = f"files_{uuid4().hex}"
    scan.select(file_path, "_metadata.file_size", *content_cols).createGlobalTempView(
        view_name
    )
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session, tuned for many small files. Its scans keep that tuning in any session."""
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    small_files_conf = {
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        # Cap listing parallelism to avoid launching one task per folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4 * parallelism,
    }
    for key, value in (inherited_conf | small_files_conf).items():
        session.conf.set(key, value)
    return session


def _stage_with_spark_writer(
    lines: DataFrame, staged: PlainLocation, order: Sequence[str]
) -> None:
    """Stage files on any file system with Spark's writer, which needs one partition per file."""
    parent_dir = regexp_extract(concat(lit("/"), "file_path"), "(?s).*/", 0)
    partition_cols = {"in": parent_dir, "as": substring_index("file_path", "/", -1)}
    by_file = lines.withColumns(partition_cols).repartition(
        get_task_count(lines.sparkSession), *partition_cols
    )
    writer = (
        by_file.sortWithinPartitions(*partition_cols, *order)
        .select(*partition_cols, "line")
        .write
    )
    writer.option("maxRecordsPerFile", 0).partitionBy(*partition_cols).mode(
        "append"
    ).text(staged.path)


def _stage_with_arrow(
    lines: DataFrame, staged: PlainLocation, order: Sequence[str]
) -> None:
    """Stage files on a mounted disk by writing Arrow buffers directly from each task.

    Bypasses Hadoop, which spawns a process per local file and folder without its native library.
    """
    staging_dir = staged.mounted

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each attempt writes to its own temp file, so task retries never leave partial output.
        temp_path = f"{staging_dir}/draft-{uuid4().hex}"
        for relative_path, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            with open(temp_path, "wb") as file:
                file.writelines(chunk for _, chunk in chunks)
            target_path = os.path.join(staging_dir, _NAMED_FILES_DIR, relative_path)
            os.makedirs(os.path.dirname(target_path), exist_ok=True)
            os.replace(temp_path, target_path)
        return iter(())

    line = concat_ws("", "line", lit("\n")).cast("binary").alias("line")
    by_file = lines.repartition("file_path").sortWithinPartitions("file_path", *order)
    by_file.select("file_path", line).mapInArrow(write, "file_path string").collect()


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield (path, bytes) for each run of lines with the same ``file_path`` in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"])
        chunks = pc.binary_join(lines, pa.scalar(b"", batch["line"].type))
        yield from zip(runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks))


def _iter_relative_paths(root: PlainLocation) -> Iterator[str]:
    for folder, _, names in os.walk(root.mounted):
        yield from (f"{folder}/{name}"[len(root.mounted) + 1 :] for name in names)


def _iter_staged_files(staged: PlainLocation) -> Iterator[tuple[str, PlainLocation]]:
    """Yield (relative target path, staged location) for each file in a staging folder."""
    named_files = staged / _NAMED_FILES_DIR
    if named_files.mounted and named_files.exists():
        yield from (
            (path, named_files / path) for path in _iter_relative_paths(named_files)
        )
        return
    for dir_partition in staged.folder_names():
        for file_partition in (staged / dir_partition).folder_names():
            path = "".join(
                unquote(segment.partition("=")[2])
                for segment in (dir_partition, file_partition)
            )
            partition_folder = staged / f"{dir_partition}/{file_partition}"
            yield from (
                (path[1:], partition_folder / name)
                for name in partition_folder.data_names()
            )
