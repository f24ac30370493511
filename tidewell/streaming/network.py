"""Incremental updates to the co-star edge table from batches of film credits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators.graph.memberships import cooccurrence_edges
from tidewell.operators.joins import SaltedTable, semi_join
from tidewell.runtime import drop_materialized, materialize
from tidewell.sources.batches import BatchTable
from tidewell.sources.upserts import PartitionedTable, partition_by_id_range

EDGE_SCHEMA = "src bigint, dst bigint, shared bigint"
NODES_PER_PARTITION = 1 << 14


class StoredNetwork:
    """A persisted co-occurrence graph: the memberships seen so far and the number of shared groups per edge."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.members = BatchTable(spark, f"{out_dir}/credits", "id bigint, grp bigint")
        partition_expr = partition_by_id_range("src", NODES_PER_PARTITION)
        self.edges = PartitionedTable(
            spark, f"{out_dir}/edges", EDGE_SCHEMA, ["src", "dst"], partition_expr
        )

    def merge(self, batch_id: int, members_df: DataFrame) -> None:
        """Pair only new memberships with the other members of their groups, and increment those edge counts.

        Edges are written last, so on replay an interrupted batch is reprocessed and a completed one is skipped.
        """
        if self.edges.redo(batch_id):
            return
        existing_df = semi_join(
            self.members.read(before=batch_id), members_df, ["grp"]
        ).withColumn("known", F.lit(True))
        combined_df = members_df.select("id", "grp").unionByName(
            existing_df, allowMissingColumns=True
        )
        salted_members = SaltedTable.of(
            combined_df.groupBy("id", "grp").agg(
                (F.count("known") == 0).alias("is_new")
            )
        )
        group_sizes_df = salted_members.rows.groupBy("grp").agg(
            F.count("*").alias("size"), F.lit(1).alias("weight")
        )
        edge_deltas_df = materialize(
            cooccurrence_edges(
                salted_members.join(group_sizes_df, ["grp"]), F.col("is_new")
            ).drop("weight")
        )

        self.members.write(batch_id, salted_members.rows.filter("is_new"))
        self.edges.accumulate(batch_id, edge_deltas_df, F.sum("shared").alias("shared"))
        drop_materialized(salted_members.rows, edge_deltas_df)
