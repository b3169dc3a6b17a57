"""Payer trends over time. Windows run on per-period aggregates, so the number of periods bounds their size."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from authpulse.functions import times
from authpulse.functions.deadlines import DEFAULT_POLICY, SlaPolicy
from authpulse.functions.measures import counts, decision_turnaround_hours, sum_columns
from authpulse.functions.numbers import is_true, percent
from authpulse.functions.records import explode_records, make_struct
from authpulse.functions.status import is_decided, is_pending
from authpulse.operators.enrichment import join_payers

_PERIOD_STARTS = {"month": times.month_start, "week": times.week_start}

# Tolerance that prevents floating-point error from pushing a rate over its control limit.
_SHIFT_MARGIN = 1e-9


def _aggregate_by_payer_week(requests: DataFrame, *measures: str) -> DataFrame:
    decided = requests.filter(is_decided() & F.col("submitted_at").isNotNull())
    return decided.groupBy(
        "payer_id", times.week_start("submitted_at").alias("submission_week")
    ).agg(*counts(*measures))


def _trailing_weeks_window(start_weeks_ago: int, end_weeks_ago: int) -> WindowSpec:
    """Return a per-payer range window over calendar weeks. Bounds are inclusive, and weeks without rows still count."""
    payer_window = Window.partitionBy("payer_id").orderBy(
        F.unix_date("submission_week")
    )
    return payer_window.rangeBetween(-7 * start_weeks_ago, -7 * end_weeks_ago)


def compliance_trend_by_payer(requests: DataFrame) -> DataFrame:
    """Compute weekly SLA compliance per payer, along with the previous-week and trailing four-week rates."""

    def compliance_pct(window: WindowSpec) -> Column:
        return percent(
            F.sum("within_sla").over(window), F.sum("total_decided").over(window)
        )

    return _aggregate_by_payer_week(
        requests, "total_decided", "within_sla"
    ).withColumns(
        {
            "compliance_pct": percent("within_sla", "total_decided"),
            "previous_week_pct": compliance_pct(_trailing_weeks_window(1, 1)),
            "trailing_4_week_pct": compliance_pct(_trailing_weeks_window(3, 0)),
        }
    )


def payer_rate_shifts(
    requests: DataFrame, baseline_weeks: int = 8, sigmas: float = 3.0
) -> DataFrame:
    """Build a control chart of each payer's weekly denial and SLA breach rates.

    A week is flagged as ``shifted`` when its rate is more than ``sigmas`` standard errors above the payer's
    rate over the preceding ``baseline_weeks``.
    """
    numerator_columns = {"denial": "total_denied", "breach": "breached_sla"}
    baseline_window = _trailing_weeks_window(baseline_weeks, 1)
    rates = [
        make_struct(
            measure_name=measure,
            week_rate=F.col(column) / F.col("total_decided"),
            baseline_rate=F.sum(column).over(baseline_window)
            / F.sum("total_decided").over(baseline_window),
        )
        for measure, column in numerator_columns.items()
    ]
    baseline = F.col("baseline_rate")
    upper_limit = baseline + sigmas * F.sqrt(
        baseline * (1 - baseline) / F.col("total_decided")
    )
    return (
        _aggregate_by_payer_week(
            requests.dropna(subset=["payer_id"]),
            "total_decided",
            *numerator_columns.values(),
        )
        .withColumn("rates", F.array(*rates))
        .select("*", F.inline("rates"))
        .select(
            "payer_id",
            "submission_week",
            "measure_name",
            "total_decided",
            "week_rate",
            "baseline_rate",
            upper_limit.alias("upper_limit"),
            is_true(F.col("week_rate") - upper_limit > _SHIFT_MARGIN).alias("shifted"),
        )
    )


def approval_trend_by_payer(
    requests: DataFrame, payers: DataFrame, grains: Sequence[str] = ("month", "week")
) -> DataFrame:
    """Compute the approval rate per payer and submission period. All grains are rolled up from one daily aggregate."""
    measures = ("total_decided", "total_approved")
    daily_groups = requests.filter(is_decided()).groupBy(
        "payer_id", F.to_date("submitted_at").alias("day")
    )
    period_totals = (
        daily_groups.agg(*counts(*measures))
        .select(
            "*",
            explode_records(
                make_struct(grain=grain, period_start=_PERIOD_STARTS[grain]("day"))
                for grain in grains
            ),
        )
        .groupBy("grain", "payer_id", "period_start")
        .agg(*sum_columns(*measures))
    )
    rate = percent("total_approved", "total_decided", 2).alias("approval_rate_pct")
    return join_payers(period_totals, payers).select(
        "grain", "payer_id", "period_start", "payer_name", *measures, rate
    )


def submission_time_profile(requests: DataFrame) -> DataFrame:
    """Summarize volume by submission weekday and hour, with denial, breach and turnaround stats of decided requests."""
    decided_count = F.count_if(is_decided())
    (denied_count,) = counts("total_denied")
    return (
        requests.dropna(subset=["submitted_at"])
        .groupBy(
            times.weekday_from_sunday("submitted_at").alias("submission_dow"),
            F.hour("submitted_at").alias("hour_of_day"),
        )
        .agg(
            *counts("total_requests", "total_decided"),
            percent(denied_count, decided_count).alias("denial_rate_pct"),
            percent(
                F.count_if(is_decided() & F.col("sla_breach_flag")), decided_count
            ).alias("breach_rate_pct"),
            F.avg(decision_turnaround_hours()).alias("avg_elapsed_hrs"),
        )
    )


def daily_open_backlog(
    requests: DataFrame,
    start_date: date,
    end_date: date,
    policy: SlaPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each payer's open count, overdue count and mean age at every midnight with a non-empty backlog.

    To avoid exploding each request into one row per open day, the backlog is a running sum of deltas on
    the days that requests are submitted, become overdue and are decided.
    """
    start_ts = times.timestamp_ntz_literal(datetime.combine(start_date, time()))
    num_days = (end_date - start_date).days + 1

    def ceil_to_day(offset_secs: Column) -> Column:
        return F.least(
            F.greatest(F.ceil(offset_secs / times.SECONDS_PER_DAY), F.lit(0)),
            F.lit(num_days),
        ).cast("int")

    submit_secs = times.seconds_between(start_ts, "submitted_at")
    close_day = F.when(is_pending(), num_days).otherwise(
        ceil_to_day(times.seconds_between(start_ts, "decided_at"))
    )
    overdue_day = F.least(
        ceil_to_day(submit_secs + policy.limit_hours() * times.SECONDS_PER_HOUR),
        close_day,
    )
    cohorts = (
        requests.filter(
            F.col("submitted_at").isNotNull()
            & (is_pending() | is_decided() & F.isnotnull("decided_at"))
        )
        .groupBy(
            "payer_id",
            ceil_to_day(submit_secs).alias("enters"),
            overdue_day.alias("turns"),
            close_day.alias("leaves"),
        )
        .agg(
            F.count("*").alias("size"),
            F.sum(submit_secs.cast("decimal(18,0)")).alias("submitted"),
        )
        .filter(F.col("enters") < F.col("leaves"))
    )

    cohort_size = F.col("size")
    total_submit_secs = F.col("submitted")
    deltas = explode_records(
        [
            make_struct(
                day=F.col("enters"),
                open=cohort_size,
                overdue=0 * cohort_size,
                seconds=total_submit_secs,
            ),
            make_struct(
                day=F.col("turns"),
                open=0 * cohort_size,
                overdue=cohort_size,
                seconds=0 * total_submit_secs,
            ),
            make_struct(
                day=F.col("leaves"),
                open=-cohort_size,
                overdue=-cohort_size,
                seconds=-total_submit_secs,
            ),
        ]
    )
    payer_window = Window.partitionBy("payer_id").orderBy("day")
    backlog = (
        cohorts.select("payer_id", deltas)
        .groupBy("payer_id", "day")
        .agg(*sum_columns("open", "overdue", "seconds"))
        .withColumns(
            {
                name: F.sum(name).over(payer_window)
                for name in ("open", "overdue", "seconds")
            }
        )
        .withColumn("next_change", F.lead("day").over(payer_window))
        .filter(F.col("open") > 0)
        .withColumn("day", F.explode(F.sequence("day", F.col("next_change") - 1)))
    )
    total_age_secs = F.col("open").cast("decimal(18,0)") * F.col(
        "day"
    ) * times.SECONDS_PER_DAY - F.col("seconds")
    return backlog.select(
        "payer_id",
        F.date_add(F.lit(start_date), "day").alias("backlog_date"),
        F.col("open").alias("open_requests"),
        F.col("overdue").alias("overdue_requests"),
        (total_age_secs.cast("double") / F.col("open") / times.SECONDS_PER_HOUR).alias(
            "mean_age_hours"
        ),
    )
