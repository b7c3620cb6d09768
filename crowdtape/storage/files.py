"""File operations missing from the DataFrame API, for any file system accessible to the session."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Parquet writer options for forum data. zstd compresses the text much better than the default codec.
COMPRESSION_OPTIONS = {"compression": "zstd"}


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Location:
        """The parent folder of this path."""
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        return (
            sorted(
                entry.getPath().getName() for entry in self._fs.listStatus(self._path)
            )
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: Location, *, replace: bool = False) -> None:
        """Atomically rename this path to `target`, creating its parent folder.

        Raises FileExistsError if the target exists and `replace` is false.
        """
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        self._fs.mkdirs(target.parent._path)
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        try:
            file_context.rename(self._path, target._path, options)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                == "FileAlreadyExistsException"
            ):
                raise FileExistsError(target.path) from error
            raise


class WorkFolder(Location):
    """A new, uniquely named folder. Only work folders support deletion, so a job never deletes its inputs."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Schedule the folder for deletion when the application exits. The folder must already exist."""
        self._fs.deleteOnExit(self._path)
