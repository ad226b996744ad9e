"""The output folder for a job's named datasets."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradecast.sources import folders
from gradecast.sources.csv_files import export_csv

logger = logging.getLogger(__name__)


class OutputFolder:
    """An output folder with one subfolder per dataset, replaced on each rerun.

    Replaced data is archived in ``_replaced`` rather than deleted, so a wrong output path or a
    failed rerun causes no data loss.
    """

    def __init__(self, spark: SparkSession, path: str, archive_dir: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._shelf = archive_dir or self.path_of("_replaced")

    @classmethod
    def for_job(
        cls, spark: SparkSession, path: str | None, job_name: str
    ) -> "OutputFolder":
        """Return the folder at ``path``, defaulting to a new folder on shared storage."""
        if path:
            folders.require_shared_storage(spark, path)
        folder = cls(spark, path or folders.new_shared_folder(spark, job_name))
        logger.info("%s writes to %s", job_name, folder.path)
        return folder

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path_of(name), f"{self._shelf}/{name}")

    def _vacate(self, name: str) -> str:
        folders.archive_path(self.spark, self.path_of(name), self._shelf)
        return self.path_of(name)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path_of(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that later steps do not recompute it."""
        df.write.partitionBy(*partition_by).parquet(self._vacate(name))
        stored = self.read(name, df.schema)
        return stored.select(df.columns) if partition_by else stored

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compress: bool = False,
    ) -> None:
        export_csv(df, self._vacate(name), partition_by, compress)

    def write_text(self, name: str, lines: DataFrame) -> None:
        lines.write.text(self._vacate(name))
