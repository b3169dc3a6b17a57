"""Resumable end-to-end pipeline from source CSV files to exported reports."""

from pyspark.sql import SparkSession

from authpulse.plans.build import build_warehouse, read_marts
from authpulse.plans.export import export_tables
from authpulse.plans.load import load_raw_tables
from authpulse.scaling.scratch import scratch_scope
from authpulse.sources.tables import CoreTables
from authpulse.sources.warehouse import Warehouse

STEPS = ("load", "build", "export")

_PROGRESS = "run_progress"


@scratch_scope()
def run_reports(
    spark: SparkSession,
    source: str,
    target: str,
    until: str = "export",
    resume: bool = True,
) -> list[str]:
    """Load, validate and build, then export, stopping after the ``until`` step. Return the steps that ran.

    If ``resume`` is set and the last run of the same source did not finish, its completed steps are skipped.
    Every step fully overwrites its output, so an interrupted step is safe to rerun.
    """
    warehouse = Warehouse(spark, target)
    actions = {
        "load": lambda: load_raw_tables(source, warehouse),
        "build": lambda: build_warehouse(
            CoreTables.read(warehouse.snapshot().read), warehouse
        ),
        "export": lambda: export_tables(read_marts(warehouse), warehouse),
    }
    progress = warehouse.snapshot().notes.get(_PROGRESS)
    should_resume = (
        resume
        and progress
        and progress["source"] == source
        and progress["reached"] != STEPS[-1]
    )
    start_index = STEPS.index(progress["reached"]) + 1 if should_resume else 0
    steps = list(STEPS[start_index : STEPS.index(until) + 1])
    for step in steps:
        actions[step]()
        with warehouse.release() as txn:
            txn.notes[_PROGRESS] = {"source": source, "reached": step}
    return steps
