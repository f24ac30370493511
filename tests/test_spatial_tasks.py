"""Tests for how spatial join cells are partitioned across tasks."""

import pyarrow as pa
from pyspark import TaskContext

from tidewell.operators.learning import spatial


def test_spatial_join_spreads_cells_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(spatial, "POINTS_PER_TASK", 10)
    query_df, candidate_df = (
        spark.range(160).selectExpr("id", "id % 16 as cell") for _ in range(2)
    )

    def get_cell_stats(queries, candidates):
        return pa.table(
            {
                "task": [TaskContext.get().partitionId()],
                "n_pairs": [len(queries) * len(candidates)],
            }
        )

    tasks, n_pairs = zip(
        *spatial.meet(
            query_df, candidate_df, 160, get_cell_stats, "task long, n_pairs long"
        ).collect()
    )
    assert n_pairs == (100,) * 16 and len(set(tasks)) >= 13
