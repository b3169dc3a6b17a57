"""CLI commands. Each takes a Spark session and directory paths; those that can fail validation return an exit code.

``tables`` is the input directory: either a warehouse populated by ``load``, or one ``<table>.parquet`` per table.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from authpulse.ml.bundle import Bundle
from authpulse.operators import marts, profiling
from authpulse.operators import monitor as views
from authpulse.plans import build as building
from authpulse.plans import (
    checks,
    full_run,
    incremental,
    promotion,
    scoring,
    serving,
    training,
)
from authpulse.plans.export import export_tables, verify_exports
from authpulse.plans.load import (
    RAW_REQUESTS,
    load_raw_tables,
    build_load_report,
    load_request_files,
)
from authpulse.queries.catalog import run_query
from authpulse.queries.inputs import Inputs
from authpulse.session import current_session_time
from authpulse.sources import schemas
from authpulse.sources.tables import create_small_dataframe
from authpulse.sources.warehouse import Warehouse
from authpulse.streaming import (
    alerts,
    compliance,
    current_state,
    denial_windows,
    form_outcomes,
    form_scoring,
    ingest,
)
from authpulse.streaming.monitor import refresh_monitor, start_monitor
from authpulse.streaming.runner import create_clock_stream, read_parquet_stream

_MAX_DISPLAY_ROWS = 50


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df)


def run(
    spark: SparkSession, source: str, warehouse: str, *, afresh: bool = False
) -> None:
    """Load and validate a CSV batch, then build and export the marts. Resumes an incomplete run by default."""
    steps = full_run.run_reports(spark, source, warehouse, resume=not afresh)
    print(f"finished: {', '.join(steps)}")


def load(
    spark: SparkSession, source: str, warehouse: str, *, requests_only: bool = False
) -> None:
    """Overwrite the raw tables, or only the requests, from a directory of CSV files. Quarantines malformed rows."""
    target = Warehouse(spark, warehouse)
    if requests_only:
        load_request_files(source, target)
    else:
        load_raw_tables(source, target)
        _show(build_load_report(target))
    requests_df = target.read(RAW_REQUESTS)
    for report_df in profiling.compute_validation_metrics(
        requests_df
    ), profiling.status_breakdown(requests_df):
        _show(report_df)


def check(spark: SparkSession, tables: str, *, failing_rows: str | None = None) -> int:
    """Run the data quality checks and optionally publish the failing rows. Exits with 1 if a declared check fails."""
    staged = Inputs(spark, tables).staged()
    result = checks.run_checks(staged)
    _show(result.report)
    if failing_rows:
        checks.publish_failing_rows(
            result.failed, staged, Warehouse(spark, failing_rows)
        )
    return 1 if result.failed_declared else 0


def quarantine(spark: SparkSession, tables: str, warehouse: str) -> None:
    """Publish the requests that pass every check and quarantine the rest."""
    checks.quarantine_invalid_requests(
        Inputs(spark, tables).staged(), Warehouse(spark, warehouse)
    )


def deduplicate(spark: SparkSession, tables: str, warehouse: str) -> None:
    """Publish the latest row for each request. Older rows and rows without an ID are published separately."""
    checks.resolve_repeated_requests(
        Inputs(spark, tables).requests, Warehouse(spark, warehouse)
    )


def build(
    spark: SparkSession, tables: str, warehouse: str, *, gated: bool = False
) -> int:
    """Validate inputs and rebuild the five marts. With --gated, a failed check keeps the old marts and exits with 1."""
    target = Warehouse(spark, warehouse)
    result = building.build_warehouse(Inputs(spark, tables).raw(), target, gated)
    _show(
        marts.reconcile_marts(building.read_marts(target))
        if result.built
        else result.checks.report
    )
    return 0 if result.built else 1


def dashboard(
    spark: SparkSession, tables: str, warehouse: str, *, payer_ids: Sequence[str] = ()
) -> None:
    """Publish chart data for every single-payer filter, or the chart tables for the given payers."""
    staged = Inputs(spark, tables).staged()
    target = Warehouse(spark, warehouse)
    if payer_ids:
        building.publish_charts(staged, payer_ids, target)
    else:
        building.publish_dashboard(
            staged.requests, staged.payers, staged.procedures, target
        )


def export(
    spark: SparkSession, warehouse: str, exports: str, *, verify: bool = False
) -> None:
    """Export the published marts as CSV and optionally verify the files against the marts."""
    mart_dfs = building.read_marts(Warehouse(spark, warehouse))
    target = Warehouse(spark, exports)
    for name, path in export_tables(mart_dfs, target).items():
        print(f"{name}: {path}")
    _show(
        verify_exports(mart_dfs, target)
        if verify
        else profiling.compute_table_sizes(mart_dfs)
    )


def merge(
    spark: SparkSession,
    tables: str,
    messages: str,
    warehouse: str,
    *,
    as_of: datetime | None = None,
) -> None:
    """Upsert status messages from Parquet and rewrite the affected month partitions of the published fact table."""
    raw_tables = Inputs(spark, tables).raw()
    messages_df = spark.read.schema(schemas.MESSAGES).parquet(messages)
    months = incremental.apply_status_messages(
        raw_tables,
        messages_df,
        Warehouse(spark, warehouse),
        as_of or current_session_time(spark),
    )
    print(f"months rewritten: {len(months)}")


def refresh(
    spark: SparkSession,
    warehouse: str,
    messages: str,
    exports: str,
    *,
    as_of: datetime | None = None,
) -> None:
    """Apply status messages from Parquet to a loaded warehouse, refreshing its five marts and their exports."""
    messages_df = spark.read.schema(schemas.MESSAGES).parquet(messages)
    refresh_time = as_of or current_session_time(spark)
    paths = incremental.refresh_reports(
        Warehouse(spark, warehouse),
        messages_df,
        refresh_time,
        Warehouse(spark, exports),
    )
    print(*paths.values(), sep="\n")


def page(
    spark: SparkSession,
    panel: Literal["all", "headline", "watch", "payers", "procedures", "trend"],
    warehouse: str,
    *,
    output: str | None = None,
) -> None:
    """Show one monitor panel in full, or the key metrics of all panels, from the published marts."""
    source = Warehouse(spark, warehouse)
    _write_or_show(
        (
            serving.read_monitor_page(source)
            if panel == "all"
            else serving.read_monitor_panels(source)[panel]
        ),
        output,
    )


def monitor(
    spark: SparkSession,
    tables: str,
    warehouse: str,
    *,
    every: str = "5 minutes",
    as_of: datetime | None = None,
) -> None:
    """Refresh the watch list, headline metrics and alert counts at a fixed interval, or once as of a given time."""
    inputs = Inputs(spark, tables)
    target = Warehouse(spark, warehouse)
    if as_of is None:
        start_monitor(inputs.raw, target, every).awaitTermination()
        return
    with target.release() as release:
        refresh_monitor(release, inputs.raw(), as_of)


def watch(
    spark: SparkSession,
    warehouse: str,
    *,
    payers: Sequence[str] = (),
    urgencies: Sequence[str] = (),
    standings: Sequence[str] = (),
) -> None:
    """Show alert counts and the top of the watch list, optionally filtered by payer name, urgency or SLA status."""
    watch_list_df = Warehouse(spark, warehouse).read(marts.SLA_WATCH)
    filtered_df = views.filter_watch_list(
        watch_list_df, views.WatchFilter(payers, urgencies, standings)
    )
    _show(views.count_alerts(filtered_df))
    _show(
        views.build_display_view(
            marts.SLA_WATCH, marts.sort_for_serving(marts.SLA_WATCH, filtered_df)
        )
    )


def train(spark: SparkSession, tables: str, models: str) -> None:
    """Train and evaluate the approval and denial-reason models, and publish them as one bundle."""
    target = Warehouse(spark, models)
    _show(training.train_bundle(Inputs(spark, tables).training_job(), target))
    for report_name in (training.APPROVAL_REPORT, training.FEATURE_IMPORTANCES):
        _show(target.read(report_name))


def review(spark: SparkSession, tables: str, month: str, models: str) -> None:
    """Retrain the approval model on data up to a month (YYYY-MM) and promote it if it performs better on that month."""
    target = Warehouse(spark, models)
    promotion.review_month(
        Inputs(spark, tables).training_job(), datetime.strptime(month, "%Y-%m"), target
    )
    _show(target.read(promotion.REVIEWS).orderBy("review_month", ascending=False))


def score(
    spark: SparkSession,
    models: str,
    forms: str,
    warehouse: str,
    *,
    reasons: str | None = None,
    as_of: datetime | None = None,
) -> None:
    """Score draft requests from Parquet with a saved model bundle. A Parquet --reasons table labels the risks."""
    forms_df = spark.read.schema(schemas.FORMS).parquet(forms)
    reasons_schema = schemas.SCHEMAS_BY_TABLE["denial_reasons"]
    reasons_df = (
        spark.read.schema(reasons_schema).parquet(reasons)
        if reasons
        else create_small_dataframe(spark, [], reasons_schema)
    )
    scoring.publish_scored_forms(
        forms_df,
        reasons_df,
        Warehouse(spark, models),
        Warehouse(spark, warehouse),
        as_of,
    )


def audit(
    spark: SparkSession,
    models: str,
    tables: str,
    warehouse: str,
    *,
    as_of: datetime | None = None,
) -> None:
    """Compare a saved model bundle's verdicts and denial risks for draft requests with the actual payer decisions."""
    inputs = Inputs(spark, tables)
    target = Warehouse(spark, warehouse)
    input_dfs = map(
        inputs.table, ("request_forms", "request_updates", "denial_reasons")
    )
    scoring.publish_form_audit(*input_dfs, Warehouse(spark, models), target, as_of)
    for report_name in (scoring.APPROVALS_BY_VERDICT, scoring.PREDICTED_DENIALS):
        _show(target.read(report_name))


def stream(
    spark: SparkSession,
    job: Literal[
        "ingest", "requests", "compliance", "alerts", "windows", "outcomes", "scores"
    ],
    inbox: str,
    warehouse: str,
    *,
    every: str | None = None,
    models: str | None = None,
) -> None:
    """Run a streaming job over the Parquet files in INBOX/<table>/, on a trigger interval or until caught up."""
    if job == "scores" and models is None:
        raise ValueError(
            "scoring a stream needs the folder of a saved bundle: pass --models"
        )
    target = Warehouse(spark, warehouse)

    def read_stream(table: str = "request_updates") -> DataFrame:
        return read_parquet_stream(
            spark, f"{inbox}/{table}", schemas.SCHEMAS_BY_TABLE[table]
        )

    job_launchers = {
        "ingest": lambda: ingest.start_ingest(
            read_stream("request_csv_lines"), target, every
        ),
        "requests": lambda: current_state.start_current_requests(
            read_stream(), target, every
        ),
        "compliance": lambda: compliance.start_payer_compliance(
            read_stream(), target, every
        ),
        "alerts": lambda: alerts.start_breach_alerts(
            read_stream(), create_clock_stream(spark), target, every
        ),
        "windows": lambda: denial_windows.start_denial_windows(
            read_stream(), target, every
        ),
        "outcomes": lambda: form_outcomes.start_form_outcomes(
            read_stream("request_forms"), read_stream(), target, every
        ),
        "scores": lambda: form_scoring.start_form_scoring(
            read_stream("request_forms"),
            Bundle.load(Warehouse(spark, models).snapshot()),
            target,
            every,
        ),
    }
    job_launchers[job]().awaitTermination()


def query(
    spark: SparkSession,
    name: str,
    tables: str,
    *,
    using: Sequence[str] = (),
    output: str | None = None,
    labels: bool = False,
) -> None:
    """Run a predefined query with settings such as models=FOLDER or as_of=TIME; show the result or write Parquet."""
    result_df = run_query(spark, name, tables, using)
    _write_or_show(
        views.with_display_labels(result_df) if labels else result_df, output
    )


def sql(
    spark: SparkSession, warehouse: str, statement: str, *, output: str | None = None
) -> None:
    """Run Spark SQL over the published tables; show the result or write Parquet."""
    Warehouse(spark, warehouse).snapshot().create_views()
    _write_or_show(spark.sql(statement), output)


def show(
    spark: SparkSession,
    warehouse: str,
    *,
    table: str | None = None,
    labels: bool = False,
    superseded: bool = False,
) -> None:
    """List published table paths, show one table (marts optionally with display labels), or list superseded paths."""
    source = Warehouse(spark, warehouse)
    if table:
        df = building.serve_mart(source, table)
        _show(
            views.build_display_view(table, df)
            if labels and table in views.DISPLAY_LABELS
            else df
        )
    elif superseded:
        print(*source.superseded_folders(), sep="\n")
    else:
        snapshot = source.snapshot()
        for name in sorted(snapshot.entries):
            print(name, *snapshot.folders(name), sep="\n    ")


COMMANDS = (
    run,
    load,
    check,
    quarantine,
    deduplicate,
    build,
    dashboard,
    export,
    merge,
    refresh,
    page,
    monitor,
    watch,
    train,
    review,
    score,
    audit,
    stream,
    query,
    sql,
    show,
)
