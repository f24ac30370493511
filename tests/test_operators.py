"""Tests for the general-purpose table operators, using inputs that can be verified by hand."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan
from tidewell.operators import joins, metrics, ordering, splits, tables
from tidewell.runtime import create_local_dataframe

NAN = float("nan")


def test_binarize_maps_threshold_to_zero_and_missing_values_to_null(spark):
    df = create_local_dataframe(
        spark, enumerate([2.322, 2.323, None, NAN]), "id int, x double"
    )
    assert_rows(
        tables.binarize(df, "x", 2.322).drop("x"),
        [(0, 0), (1, 1), (2, None), (3, None)],
    )


def test_minmax_scale_fits_on_subset_and_maps_constants_to_zero(spark):
    df = create_local_dataframe(
        spark, [(2.0, 5.0), (4.0, 5.0), (6.0, None)], "a double, b double"
    )
    assert_rows(
        tables.minmax_scale(df, ["a", "b"]), [(0.0, 0.0), (0.5, 0.0), (1.0, None)]
    )
    assert_rows(
        tables.minmax_scale(df, ["a"], fit_on=df.filter("a < 5")).drop("b"),
        [(0.0,), (1.0,), (2.0,)],
    )


def test_exclude_filter_keeps_nulls_and_include_filter_drops_them(spark):
    df = create_local_dataframe(
        spark,
        [("World", 1), ("Bree", 2), (None, 3), ("Bree", 9)],
        "country string, year int",
    )
    assert_rows(
        tables.filter_rows(df, {"year": (1, 3)}, exclude={"country": ["World"]}),
        [("Bree", 2), (None, 3)],
    )
    assert_rows(tables.filter_rows(df, include={"country": ["World"]}), [("World", 1)])


def test_label_encoding_round_trips(spark):
    df = create_local_dataframe(
        spark, [("b",), ("B",), (None,), ("it's",)], "label string"
    )
    labels = tables.get_distinct_labels(df)
    decoded_df = tables.decode_labels(
        tables.encode_labels(df, labels), labels, "label_index"
    )
    assert labels == ["B", "b", "it's"]
    assert_rows(decoded_df, [(label, label) for label in [*labels, None]])


def test_null_safe_join_is_opt_in(spark):
    left = create_local_dataframe(spark, [(None,), (1,)], "key int")
    right = create_local_dataframe(
        spark, [(None, "none"), (2, "two")], "key int, name string"
    )
    assert_rows(joins.enrich(left, right, ["key"]), [(None, None), (1, None)])
    assert_rows(
        joins.enrich(left, right, ["key"], match_nulls=True),
        [(None, "none"), (1, None)],
    )


def test_row_numbering_salts_hot_and_null_keys_without_window(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", None, f"cold {i % 9}"]), i) for i in range(900)]
    group_sizes = Counter(key for key, _ in rows)
    positions = Counter()
    expected = []
    for key, row_id in reversed(rows):
        positions[key] += 1
        expected.append((key, row_id, positions[key], group_sizes[key]))
    ranked_df = ordering.with_position(
        create_local_dataframe(spark, rows, "key string, i int"),
        [F.desc("i")],
        ["key"],
        size="n",
    )
    assert_rows(ranked_df, expected)
    assert "Window" not in get_physical_plan(
        ranked_df
    ) and "_salt" in get_physical_plan(ranked_df)


def test_running_totals_span_range_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "id % 2 as key", "id", "xxhash64(id) as filler"
    )
    totals = ordering.running_totals(df, ["key"], ["id"], {"total": F.col("id")})
    expected = list(accumulate(range(1, 400_000, 2)))[49_999::50_000]
    assert_rows(totals.filter("id % 100000 = 99999").select("total"), zip(expected))


def test_forward_fill_spans_empty_and_all_null_chunks(spark):
    rows = [(1, 0, None), (1, 1, "a"), (1, 15, None), (1, 47, None), (2, 48, None)]
    df = create_local_dataframe(spark, rows, "k int, t int, v string")
    filled_df = ordering.forward_fill(
        df, ["k"], ["t"], F.expr("t div 10"), {"last": F.col("v")}
    )
    assert_rows(
        filled_df.select("t", "last"),
        [(0, None), (1, "a"), (15, "a"), (47, "a"), (48, None)],
    )


def test_skewed_period_is_split_into_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "CHUNK_ROWS", 50)
    df = spark.range(1_200).selectExpr(
        "int(id % 100 = 0) as k", "id as t", "if(id % 170 = 1, id, null) as v"
    )
    period = F.expr("case when t < 30 then 0 when t < 1170 then 1 else 2 end")
    chunk_sizes = (
        ordering.with_chunks(df, ["k"], ["t"], period, "chunk")
        .groupBy("k", "chunk")
        .count()
    )
    assert_rows(chunk_sizes.agg(F.max("count"), F.sum("count")), [(50, 1_200)])
    filled_df = ordering.forward_fill(df, ["k"], ["t"], period, {"last": F.col("v")})
    assert_rows(
        filled_df.select("t", "last"),
        [(t, t - (t - 1) % 170 if t % 100 else None) for t in range(1_200)],
    )


def test_splits_are_exact_and_independent_of_partitioning(spark):
    df = spark.range(90).withColumn("label", F.expr("id < 9"))
    baseline, shuffled = (
        dict(
            splits.random_split(input_df, "id", splits.HOLDOUT_70_15_15)
            .select("id", "split")
            .collect()
        )
        for input_df in (df, df.repartition(5).sortWithinPartitions(F.desc("id")))
    )
    assert baseline == shuffled and Counter(baseline.values()) == {
        "train": 63,
        "validation": 13,
        "test": 14,
    }
    ordered_split_df = splits.ordered_split(df, ["id"], splits.HOLDOUT_80_20, ["label"])
    assert_rows(
        ordered_split_df.filter("label and split = 'test'").select("id"), [(7,), (8,)]
    )


def test_auc_and_average_precision_with_and_without_negatives(spark):
    rows = [
        ("m", 0.9, 1),
        ("m", 0.7, 0),
        ("m", 0.6, 1),
        ("m", 0.2, 0),
        ("lone", 0.5, 1),
    ]
    curve = metrics.threshold_curve(
        create_local_dataframe(
            spark, rows, "model string, probability double, label int"
        ),
        ["model"],
    )
    assert_rows(
        curve.select("model", "auc", "average_precision").distinct(),
        [("m", 0.75, 5 / 6), ("lone", None, 1.0)],
    )


def test_class_with_no_predictions_scores_zero(spark):
    scored_df = create_local_dataframe(
        spark,
        [("a", "a"), ("a", "a"), ("a", "a"), ("b", "a")],
        "label string, prediction string",
    )
    report = {
        row.entry: row[1:]
        for row in metrics.class_report(
            metrics.confusion(scored_df, ["a", "b"])
        ).collect()
    }
    assert report["b"] == (0, 0, 0, 1, 0.75)
    assert report["weighted"] == pytest.approx((9 / 16, 0.75, 9 / 14, 4, 0.75))


def test_fold_accuracies_use_population_stddev(spark):
    rows = [("m", 0, 1, 1), ("m", 1, 1, 1), ("m", 1, 1, 0)]
    scored_df = create_local_dataframe(
        spark, rows, "model string, fold int, label int, prediction int"
    )
    accuracies = metrics.fold_accuracies(scored_df, ["model"])
    assert_rows(
        accuracies, [("m", 0, 1, 1.0, 0.75, 0.25), ("m", 1, 2, 0.5, 0.75, 0.25)]
    )
