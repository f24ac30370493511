"""Tests for jobs whose task count scales with the input row count."""

from datetime import date

from tests.support import get_physical_plan, write_inputs
from tidewell import runtime
from tidewell.plans import load


def test_reading_average_task_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 5, raising=False)
    plans = []
    original_materialize = load.materialize
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        load,
        "materialize",
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_materialize(df, *args),
    )
    readings = [
        (1, f"2019-01-07 00:{n:02}:00", float(n * n % 17), date(2019, 1, 8))
        for n in range(55)
    ]
    result = load.load_reading_diagnostics(
        spark, write_inputs(tmp_path, load_readings=readings)
    )
    assert [row.n_values for row in result.collect()] == [55]
    assert any(
        "time#" in plan and ", 11), ENSURE_REQUIREMENTS" in plan for plan in plans
    )
    assert spark.conf.getAll == original_conf
