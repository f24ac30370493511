"""Parquet tables partitioned by batch ID for idempotent writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewell.runtime import create_local_dataframe
from tidewell.sources.files import glob_paths, write_table


class BatchTable:
    """An append-only table with one directory per batch. A ``_SUCCESS`` file marks a batch as committed."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = (
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and read it back."""
        write_table(df.to(self.schema), f"{self.path}/batch={batch_id}")
        return self.read_batches([batch_id])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self.read_batches(self.batches(before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the rows of the given batches."""
        if not batch_ids:
            return create_local_dataframe(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        )
