"""File system operations using Spark's Hadoop client, so any path Spark can read is supported."""

import os
from contextlib import suppress
from copy import copy
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Reader options that bypass checksums for local files, matching ``PlainLocation``.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, without percent-encoding."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def folder_names(self) -> list[str]:
        """Return the sorted names of direct subfolders."""
        entries = self._system.listStatus(self._path) if self.exists() else ()
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def data_names(self) -> list[str]:
        """Return the names of direct children, excluding those Spark treats as hidden."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def file_count(self) -> int:
        return self._system.getContentSummary(self._path).getFileCount()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class PlainLocation(Location):
    """A location without checksum files, for data shared with users and external tools.

    On local disk, Hadoop writes a checksum sidecar for each file, which prevents colons in file
    names and later manual edits. This class uses the raw file system to avoid those sidecars.

    ``mounted`` is the OS path for a location on a local or network disk, and ``None`` otherwise.
    It allows files to be listed and moved without a JVM call per file.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        gateway = spark.sparkContext._gateway
        self._make_path = getattr(gateway.jvm, "org.apache.hadoop.fs.Path")
        if is_instance_of(
            gateway, self._system, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            self._system = self._system.getRawFileSystem()
        uri = self._system.makeQualified(self._path).toUri()
        self.mounted = uri.getPath() if uri.getScheme() == "file" else None

    @cached_property
    def _path(self) -> JavaObject:
        return self._make_path(self.path)

    def __truediv__(self, name: str) -> "PlainLocation":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child.mounted = self.mounted and f"{self.mounted}/{name}"
        vars(child).pop("_path", None)
        return child

    def exists(self) -> bool:
        return os.path.exists(self.mounted) if self.mounted else super().exists()

    def folder_names(self) -> list[str]:
        if not (self.mounted and os.path.isdir(self.mounted)):
            return super().folder_names()
        with os.scandir(self.mounted) as entries:
            return sorted(entry.name for entry in entries if entry.is_dir())

    def replace(self, target: "PlainLocation") -> None:
        """Move this file to ``target``, overwriting it if it exists."""
        if self.mounted:
            # Fall back to the Hadoop client on failure, e.g. for a symlink to another disk.
            with suppress(OSError):
                os.makedirs(os.path.dirname(target.mounted), exist_ok=True)
                os.replace(self.mounted, target.mounted)
                return
        self._system.mkdirs(target._path.getParent())
        # A local rename overwrites atomically. Other file systems raise or return false instead.
        with suppress(Py4JJavaError):
            if self._system.rename(self._path, target._path):
                return
        gateway = self.spark.sparkContext._gateway
        rename_enum = getattr(gateway.jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_util = getattr(gateway.jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.rename(self._system, self._path, target._path, rename_options)

    def move_into(self, target: "PlainLocation") -> None:
        """Merge this mounted folder into ``target``, moving each new subfolder in one rename."""
        for name in os.listdir(self.mounted):
            source, destination = self / name, target / name
            if os.path.isdir(source.mounted) and destination.exists():
                source.move_into(destination)
            else:
                source.replace(destination)


class ManagedFolder(Location):
    """A folder created by this run at an unused path. Only these locations support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


class TempFolder(ManagedFolder):
    """A managed folder with a unique, generated name."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
