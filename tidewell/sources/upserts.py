"""Upserts into a plain partitioned Parquet table, compatible with any Parquet reader.

Each batch first stages the new contents of the affected partitions, then overwrites only those partitions. A retry
repeats only the overwrite, so failures and replays never lose or duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.joins import semi_join
from tidewell.runtime import (
    collect_bounded,
    drop_materialized,
    create_local_dataframe,
    materialize,
)
from tidewell.sources.batches import BatchTable
from tidewell.sources.files import glob_paths, read_table, write_table

MAX_PARTITIONS = 50_000
N_ID_PARTITIONS = 1_024


def partition_by_id_range(id_col: str, ids_per_partition: int = 1 << 20) -> Column:
    """Partition by ID range, modulo ``N_ID_PARTITIONS``, so that recent IDs fall into few partitions."""
    return F.expr(f"pmod(`{id_col}` div {ids_per_partition}, {N_ID_PARTITIONS})")


def partition_by_quarter(date_col: str) -> Column:
    """Partition by the calendar quarter of a date."""
    return F.year(date_col) * 4 + F.quarter(date_col)


class PartitionedTable:
    """A table with primary key ``keys``, partitioned by ``part``, an expression over the key columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: Column,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.part = part.cast("int")
        self._schema = f"{schema}, part int"
        self._staged = BatchTable(
            spark, f"{path}_staged", f"{self._schema}, is_deleted boolean"
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose keys occur in ``keys_df``, using partition pruning."""
        if keys_df is None:
            return self._stored().drop("part")
        return semi_join(self._stored_beside(keys_df), keys_df, keys_df.columns).drop(
            "part"
        )

    def upsert(
        self, batch_id: int, df: DataFrame, delete_where: Column | bool = False
    ) -> None:
        """Upsert ``df`` (at most one row per key), deleting the keys of rows that match ``delete_where``."""
        # A stateful stream expects each micro-batch to be evaluated exactly once, even on replay.
        changes_df = materialize(
            df.withColumns({"part": self.part, "is_deleted": F.lit(delete_where)})
        )
        if not self.redo(batch_id):
            existing_df = self._stored_beside(changes_df)
            unchanged_df = existing_df.join(
                changes_df,
                [existing_df[key].eqNullSafe(changes_df[key]) for key in self.keys],
                "left_anti",
            )
            self._replace(
                batch_id, changes_df.unionByName(unchanged_df, allowMissingColumns=True)
            )
        drop_materialized(changes_df)

    def accumulate(self, batch_id: int, df: DataFrame, *aggregates: Column) -> None:
        """Merge ``df`` with the existing rows by key using ``aggregates``, one per non-key column."""
        if not self.redo(batch_id):
            new_df = materialize(df.withColumn("part", self.part))
            merged_df = (
                new_df.unionByName(self._stored_beside(new_df))
                .groupBy(*self.keys, "part")
                .agg(*aggregates)
            )
            self._replace(batch_id, merged_df.withColumn("is_deleted", F.lit(False)))
            drop_materialized(new_df)

    def redo(self, batch_id: int) -> bool:
        """Return whether a batch is already staged, republishing it if it is the latest. Raise if out of order."""
        staged_ids = self._staged.batches()
        if staged_ids[-1:] == [batch_id]:
            self._publish(self._staged.read_batches([batch_id]))
        elif (
            batch_id < max(staged_ids, default=batch_id) and batch_id not in staged_ids
        ):
            raise ValueError(
                f"Batch {batch_id} arrived after batch {staged_ids[-1]} of {self.path}."
            )
        return batch_id in staged_ids

    def _stored(self) -> DataFrame:
        exists = glob_paths(self.spark, self.path)
        return (
            read_table(self.spark, self.path, self._schema)
            if exists
            else create_local_dataframe(self.spark, [], self._schema)
        )

    def _stored_beside(self, df: DataFrame) -> DataFrame:
        partitions = collect_bounded(
            df.select(self.part).distinct(), MAX_PARTITIONS, "partitions"
        )
        return self._stored().filter(
            F.col("part").isin([part for (part,) in partitions])
        )

    def _replace(self, batch_id: int, partitions_df: DataFrame) -> None:
        self._publish(
            self._staged.write(batch_id, partitions_df.hint("rebalance", "part"))
        )
        for previous_id in self._staged.batches(before=batch_id)[-1:]:
            self._staged.write(previous_id, partitions_df.limit(0))

    def _publish(self, staged_df: DataFrame) -> None:
        is_retained = ~F.col("is_deleted").eqNullSafe(True)
        retained_df = staged_df.filter(is_retained).drop("is_deleted")
        retained_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("part").parquet(self.path)
        # Dynamic partition overwrite skips partitions with no remaining rows, so clear those explicitly.
        for part, _ in (
            staged_df.groupBy("part")
            .agg(F.max(is_retained).alias("has_rows"))
            .filter("not has_rows")
            .collect()
        ):
            write_table(retained_df.drop("part").limit(0), f"{self.path}/part={part}")
