"""Physical plan checks: no Python evaluation, pruned scans, and the shared cleaning shuffle."""

import inspect

import pytest

from headcount.plans import jobs



def _is_query(f) -> bool:
    params = list(inspect.signature(f).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "tables_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


BATCH_JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_") and _is_query(f)
              and n not in ("clean_rows", "fenced_rows", "latest_ts")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Fences of a look-back that slides week by week can't be stated with Spark's own functions.
IN_PYTHON = {"lookback_backtest"}


@pytest.mark.parametrize("name", [n for n in BATCH_JOBS if n not in IN_PYTHON])
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.site_slot_totals(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "received_at" not in scan and "entries" not in scan


def test_cleaning_shuffles_twice(spark, data_dir):
    # One exchange for the latest-row aggregation, one shared by the fence and closed-day windows.
    plan = _plan(jobs.remove_outliers(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 2, plan


@pytest.mark.parametrize("name", ["normalize_snapshots", "complete_snapshots", "complete_readings"])
def test_snapshots_are_parsed_and_shuffled_once(spark, data_dir, name):
    from headcount.sources import snapshots as snaps, tables

    tables_dir = f"{data_dir}/sf0.001"
    plan = _plan(getattr(snaps, name)(tables.snapshots(spark, tables_dir), tables.places(spark, tables_dir)))
    assert plan.count("snapshots.parquet]") == 1
    assert plan.count("Exchange hashpartitioning(seq") == 1


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_readings_scanned_once(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("readings.parquet]") <= 1, f"{name} scans readings more than once"


@pytest.mark.parametrize("name", ["annual_report", "calendar_report", "monthly_trend", "daily_max_mean"])
def test_reports_by_place_shuffle_twice(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 2, plan


def test_chosen_years_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.temporal_report_selected_years(spark, f"{data_dir}/sf0.001", years=[2023]))
    assert "GreaterThanOrEqual(ts,2023-01-01" in plan and "LessThan(ts,2024-01-01" in plan


@pytest.mark.parametrize("name", ["dedup_keep_last", "clean_readings", "dead_days", "year_markers", "annual_report_filtered"])
def test_readings_are_dealt_before_they_are_held(spark, data_dir, name):
    # Hash tables and sorts grow with a task's rows: neither whole input splits nor joined partitions may feed them.
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("REPARTITION_BY_NUM" in line for line in exchanges), plan
    assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning"):], plan


@pytest.mark.parametrize("name", ["dedup_keep_last", "dead_days", "year_markers", "annual_report_filtered"])
def test_longer_histories_are_dealt_over_more_tasks(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr("headcount.session.ROWS_PER_TASK", 100)
    tables_dir = f"{data_dir}/sf0.001"
    tasks = -(-spark.read.parquet(f"{tables_dir}/readings.parquet").count() // 100)
    plan = _plan(getattr(jobs, name)(spark, tables_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert tasks > 8 and exchanges and all(f", {tasks})" in line for line in exchanges), plan
