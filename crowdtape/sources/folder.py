"""Batch and streaming readers for a folder of input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crowdtape.sources.schemas import INPUT_SCHEMAS, validate_schema


@dataclass(frozen=True)
class DataFolder:
    """Reader for Parquet or JSON Lines input tables, each a file or folder named `<table>.<file_format>`."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def _location(self, name: str) -> str:
        return f"{self.path}/{name}.{self.file_format}"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. A JSON record that does not match the schema fails the job."""
        return self.spark.read.load(
            self._location(name), self.file_format, INPUT_SCHEMAS[name], mode="FAILFAST"
        )

    def read_checked(self, name: str) -> DataFrame:
        """Like `read`, but for Parquet first validate the merged file schema against the expected schema."""
        if self.file_format == "parquet":
            validate_schema(
                name,
                self.spark.read.option("mergeSchema", True).parquet(
                    self._location(name)
                ),
            )
        return self.read(name)

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read a table as a file stream, passing `options` to Spark's file source."""
        # The file source requires a directory unless given a glob pattern, which can also match a single file.
        glob_pattern = f"{self.path}/{{{name}.{self.file_format}}}"
        return self.spark.readStream.load(
            glob_pattern,
            self.file_format,
            INPUT_SCHEMAS[name],
            mode="FAILFAST",
            **options,
        )
