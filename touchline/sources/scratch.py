"""Scratch space in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.filesystem import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_folder:
        return shared_folder
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _run_folders:
        folder = TempFolder(spark, shared_folder, "touchline")
        folder.remove_at_exit()
        _run_folders[shared_folder] = folder.path
    return _run_folders[shared_folder]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder, which is deleted on application exit."""
    return f"{_step_folder.get() or _get_run_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, to limit storage use in long-running jobs."""
    folder = TempFolder(spark, _get_run_folder(spark), "step")
    token = _step_folder.set(folder.path)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a scratch path if none is given."""
    return scratch_path(spark, "output") if output_dir is None else str(output_dir)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space and read it back to truncate lineage."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
