"""Staged writes to a plain Parquet table that can be interrupted at any point and resumed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, count, lit, regexp_replace

from touchline.operators.frames import create_empty_df, union_by_name
from touchline.operators.skew import (
    repartition_for_write,
    is_small,
    join_lookup,
    semi_join,
)
from touchline.schemas import Schema
from touchline.sources.filesystem import Location, PlainLocation, TempFolder
from touchline.sources.mounted_tables import append_partitions
from touchline.sources.tables import read_parquet, source_file_path

# Change types, in alphabetical order, which is the order interrupted changes are recovered in.
_APPEND = "append"
_CREATE = "create"
_OVERWRITE = "overwrite"
_REPLACE = "replace"
_STAGED, _PUBLISHED = "_STAGED", "_PUBLISHED"

_CODEC_SETTING = "spark.sql.parquet.compression.codec"

# Truncating a partition takes one Spark job. Above this limit, rewrite the table in a single job.
_MAX_INDIVIDUAL_PARTITION_DELETES = 16


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A single-writer Parquet table. Partition columns must not be null.

    Every change is first fully staged in a hidden folder next to the table. A new table is then
    published by renaming that folder, and any other change by a Spark write. ``recover`` publishes
    changes staged by an interrupted run, so a job that calls it first never sees a partial write.

    The table does not exist until its first change. Until then, reads return the ``initial`` rows,
    if any, and the first change copies them into the table.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()
    initial: DataFrame | None = None

    def exists(self) -> bool:
        return (self._folder / "_SUCCESS").exists() or bool(self._folder.data_names())

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        if self.exists():
            return self._stored_rows().select(*self.schema)
        return (
            create_empty_df(self.spark, self.schema)
            if self.initial is None
            else self.initial
        )

    def recover(self) -> None:
        """Publish any fully staged changes left by an interrupted run."""
        for name in self._staging.names():
            change_folder = self._staging / name
            if (change_folder / _STAGED).exists() and not (
                change_folder / _PUBLISHED
            ).exists():
                self._publish(
                    change_folder, kind=name.partition("-")[0], is_resumed=True
                )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not be derived from this table."""
        self._writer(df).mode("overwrite").parquet(str(self.path))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, leaving existing ones intact. It must not repeat stored rows."""
        new_rows = df if self.exists() else union_by_name(self.read(), df)
        self._change(
            _APPEND if self._folder.exists() else _CREATE, new_rows.select(*self.schema)
        )

    def replace_partitions(self, partitions: DataFrame, df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``. Other partitions keep their rows."""
        target_partitions = partitions.select(*self.partition_by).distinct()
        if self.exists():
            data_rows = df.select(*self.schema, lit(True).alias("_is_row"))
            self._change(_REPLACE, union_by_name(data_rows, target_partitions))
        else:
            unchanged_rows = join_lookup(
                self.read(), target_partitions, self.partition_by, "left_anti"
            )
            self._change(
                _OVERWRITE if self._folder.exists() else _CREATE,
                union_by_name(unchanged_rows, df),
            )

    def upsert(
        self, updates: DataFrame, keys: Sequence[str], among: DataFrame | None = None
    ) -> None:
        """Upsert rows by key, rewriting only the affected partitions.

        ``among`` restricts the upsert to a subset of ``read()`` and must contain whole partitions.
        """
        existing_rows = self.read() if among is None else among
        matched_rows = existing_rows.join(updates, list(keys), "left_semi")
        partitions = union_by_name(
            *(df.select(*self.partition_by) for df in (updates, matched_rows))
        )
        unchanged_rows = semi_join(existing_rows, partitions, self.partition_by).join(
            updates, list(keys), "left_anti"
        )
        self.replace_partitions(partitions, union_by_name(unchanged_rows, updates))

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @property
    def _staging(self) -> Location:
        parent, _, name = self._folder.qualified().rpartition("/")
        return Location(self.spark, f"{parent}/_staging/{name}")

    def _stored_rows(self) -> DataFrame:
        df = read_parquet(self.spark, self.path, self.schema)
        # Partition folder names do not distinguish an empty string from null.
        string_columns = [
            name for name in self.partition_by if self.schema[name] == "string"
        ]
        return df.withColumns(
            {name: coalesce(name, lit("")) for name in string_columns}
        )

    def _writer(self, df: DataFrame, overwrite_mode: str = "static") -> DataFrameWriter:
        df = df.select(*self.schema)
        if self.partition_by:
            df = repartition_for_write(df, self.partition_by)
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        return writer.partitionBy(*self.partition_by)

    def _add(self, df: DataFrame, path: str) -> None:
        """Append files in the table's layout. A large table may have thousands of partitions."""
        folder = PlainLocation(self.spark, path)
        partition_types = {self.schema[name] for name in self.partition_by}
        supports_direct_write = (
            partition_types <= {"string", "int", "bigint"}
            and self.spark.conf.get(_CODEC_SETTING) == "snappy"
        )
        if (
            self.partition_by
            and folder.mounted
            and supports_direct_write
            and not is_small(df)
        ):
            repartitioned = repartition_for_write(
                df.select(*self.schema), self.partition_by
            )
            append_partitions(repartitioned, self.partition_by, folder)
        else:
            self._writer(df).mode("append").parquet(folder.path)

    def _change(self, kind: str, df: DataFrame) -> None:
        self._check_layout()
        change_folder = TempFolder(self.spark, self._staging.path, kind)
        data_folder = TempFolder(self.spark, change_folder.path, "rows")
        if kind == _CREATE:
            self._add(df, data_folder.path)
        else:
            df.write.mode("append").parquet(data_folder.path)
        (change_folder / _STAGED).write_text("")
        self._publish(change_folder, kind)
        # Delete the data first, so the _PUBLISHED marker exists as long as any staged rows remain.
        data_folder.remove()
        change_folder.remove()

    def _check_layout(self) -> None:
        prefix = f"{self.partition_by[0]}=" if self.partition_by else None
        if prefix and not all(
            name.startswith(prefix) for name in self._folder.data_names()
        ):
            raise ValueError(
                f"{self.path} is not divided by {', '.join(self.partition_by)}"
            )

    def _publish(
        self, change_folder: Location, kind: str, is_resumed: bool = False
    ) -> None:
        """Apply a staged change to the table. A resumed change may already be partially applied."""
        for name in change_folder.data_names():
            data_folder = change_folder / name
            if kind == _CREATE:
                data_folder.rename_to(self._folder)
                continue
            staged_rows = read_parquet(
                self.spark, data_folder.path, {**self.schema, "_is_row": "boolean"}
            )
            if kind == _OVERWRITE:
                self.overwrite(staged_rows)
            elif kind == _REPLACE:
                self._replace_from(staged_rows)
            else:
                pending_rows = staged_rows.drop("_is_row")
                if is_resumed and self.exists():
                    pending_rows = pending_rows.exceptAll(self.read())
                self._add(pending_rows, self.path)
        (self._folder / "_SUCCESS").write_text("")
        (change_folder / _PUBLISHED).write_text("")

    def _replace_from(self, staged_rows: DataFrame) -> None:
        self._writer(staged_rows.filter("_is_row"), "dynamic").mode(
            "overwrite"
        ).parquet(str(self.path))

        # Dynamic overwrite skips partitions with no new rows, so truncate those with an empty file.
        row_counts = staged_rows.groupBy(*self.partition_by).agg(
            count("_is_row").alias("n_rows")
        )
        empty_partitions = row_counts.filter("n_rows = 0")
        if empty_partitions.isEmpty():
            return
        folder = regexp_replace(source_file_path(), r"/[^/]*\z", "").alias("folder")
        stale_rows = semi_join(
            self._stored_rows().select("*", folder), empty_partitions, self.partition_by
        )
        stale_folders = (
            stale_rows.select("folder")
            .distinct()
            .take(_MAX_INDIVIDUAL_PARTITION_DELETES + 1)
        )
        if len(stale_folders) > _MAX_INDIVIDUAL_PARTITION_DELETES:
            self._change(
                _OVERWRITE,
                join_lookup(
                    self.read(), empty_partitions, self.partition_by, "left_anti"
                ),
            )
            return
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        for row in stale_folders:
            empty_df.write.mode("overwrite").parquet(row.folder)
