"""Experiment history: best grid point per run and the latest successful run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def metric_name(k: int = 10) -> str:
    """Selection metric named after k, e.g. ``recall_at_10``."""
    return f"recall_at_{k}"


def select_best_run(runs: DataFrame, metric: str | None = None, k: int = 10) -> DataFrame:
    """Per completed run, the grid point with the best metric (ties: smaller grid_index)."""
    metric = metric or metric_name(k)
    value = F.col("metric_value")
    candidates = runs.where((F.lower("status") == "completed") & (F.col("metric_name") == metric)
                            & value.isNotNull() & ~F.isnan(value))
    w = Window.partitionBy("run_id").orderBy(value.desc(), F.col("grid_index").asc())
    best = candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select("run_id", "grid_index", "params_json", "metric_value", "model_path")


def successful_runs(runs: DataFrame, flow: str = "RecsysFlow") -> DataFrame:
    """Runs of ``flow`` completed on all their rows, with their start time."""
    per_run = runs.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.bool_and(F.lower("status") == "completed").alias("_ok"),
        F.bool_and(F.col("flow_name") == flow).alias("_flow"))
    return per_run.where(F.col("_ok") & F.col("_flow")).select("run_id", "started_at")


def latest_run_pick(runs: DataFrame, flow: str = "RecsysFlow") -> DataFrame:
    """The successful run with the latest start (ties: greater run_id); none gives no row."""
    return (successful_runs(runs, flow)
            .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1))
