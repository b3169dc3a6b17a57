"""Decision turnaround distributions and affected-patient estimates, complementing the averages in the marts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.deadlines import urgency_type
from authpulse.functions.numbers import sum_or_zero
from authpulse.functions.records import make_struct
from authpulse.functions.status import is_decided, is_denied, is_pending
from authpulse.functions.times import month_start
from authpulse.operators.rollups import rollup
from authpulse.scaling.running import OrderedGroups, total
from authpulse.scaling.scratch import materialize

HORIZON_HOURS = (12, 24, 48, 72, 168, 336)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# An HLL sketch with 2**14 registers has a standard error of 0.8% and is nearly exact at low cardinalities.
_SKETCH_SIZE_LOG2 = 14


def time_to_decision_curve(
    requests: DataFrame, horizons: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Estimate the share of requests decided within each horizon, per payer and urgency (Kaplan-Meier).

    Pending requests are right-censored at their current age. Excluding them, as a plain average does,
    would understate turnaround for the slowest payers.
    """
    group_keys = ["payer_id", "urgency_type"]
    duration = F.when(is_decided(), F.col("elapsed_hours")).when(
        is_pending(), F.col("days_pending")
    )
    # Only the request count matters beyond the last horizon, so cap longer durations into a single step.
    capped_duration = F.least(duration, F.lit(max(horizons) + 1.0))
    event_table = (
        requests.filter(duration >= 0)
        .groupBy(
            "payer_id",
            urgency_type().alias("urgency_type"),
            capped_duration.alias("hours"),
        )
        .agg(F.count("*").alias("ended"), F.count_if(is_decided()).alias("answered"))
    )
    by_duration = OrderedGroups(group_keys, ["hours"])
    event_table = by_duration.after(
        by_duration.prepare(materialize(event_table)), longer=total("ended")
    )
    hazard = F.col("answered") / (F.col("ended") + F.col("longer"))

    def build_curve_point(horizon: int) -> Column:
        within_horizon = F.col("hours") <= horizon
        # log1p(-hazard) is null when the hazard is 1 (all remaining requests are decided), so handle that case first.
        decided_share = F.when(
            F.bool_or(within_horizon & (hazard == 1)), 1.0
        ).otherwise(
            0.0 - F.expm1(sum_or_zero(F.when(within_horizon, F.log1p(-hazard))))
        )
        return make_struct(
            horizon_hours=horizon,
            decided_by=sum_or_zero(F.when(within_horizon, F.col("answered"))),
            still_waiting=sum_or_zero(F.when(~within_horizon, F.col("ended"))),
            decided_share=decided_share,
        )

    curves = event_table.groupBy(*group_keys).agg(
        F.array(*map(build_curve_point, horizons)).alias("points")
    )
    return curves.select(*group_keys, F.inline("points"))


def estimate_turnaround_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of decision turnaround in hours, per payer and urgency, using mergeable sketches."""
    quantiles = F.percentile_approx(
        "elapsed_hours", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        requests.filter(is_decided() & F.col("elapsed_hours").isNotNull())
        .groupBy("payer_id", urgency_type().alias("urgency_type"))
        .agg(
            F.count("*").alias("timed_decisions"),
            *[
                quantiles[index].alias(f"p{pct}_hours")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def estimate_affected_patients(requests: DataFrame) -> DataFrame:
    """Estimate distinct patients with a request, a denial or an SLA breach, by payer and month, by payer, and overall.

    HyperLogLog sketches are built once per payer and month, then merged for the coarser levels.
    """
    population_filters = {
        "patients": F.lit(True),
        "denied_patients": is_denied(),
        "delayed_patients": F.col("sla_breach_flag"),
    }
    # Hash the ID because the sketch ignores empty strings.
    patient_hash = F.xxhash64("patient_id")
    sketches = (
        requests.dropna(subset=["patient_id"])
        .groupBy("payer_id", month_start("submitted_at").alias("submission_month"))
        .agg(
            F.count("*").alias("total_requests"),
            *[
                F.hll_sketch_agg(
                    F.when(condition, patient_hash), _SKETCH_SIZE_LOG2
                ).alias(name)
                for name, condition in population_filters.items()
            ],
        )
    )
    return rollup(
        sketches,
        {"payer": "payer_id", "payer_month": "submission_month"},
        F.sum("total_requests").alias("total_requests"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in population_filters
        ],
    )
