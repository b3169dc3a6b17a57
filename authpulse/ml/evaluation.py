"""Evaluation metrics for binary classifiers. Inputs have a 0/1 ``target`` and a score column, from any source."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authpulse.functions.measures import sum_columns
from authpulse.functions.numbers import indicator, sum_or_zero
from authpulse.functions.records import explode_records, make_struct
from authpulse.functions.status import is_approved, is_decided
from authpulse.scaling.running import OrderedGroups, total
from authpulse.scaling.scratch import materialize
from authpulse.sources.tables import create_small_dataframe

STORED_SCORE = "auto_approve_score"

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def stored_score_outcomes(requests: DataFrame) -> DataFrame:
    """Return decided requests that have a source-system score, with ``target`` set to 1 for approvals."""
    scored = requests.filter(is_decided() & F.col(STORED_SCORE).isNotNull())
    return scored.select(
        "payer_id", STORED_SCORE, indicator(is_approved()).alias("target")
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
    ]


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def classification_report(scored: DataFrame, predicts_approval: Column) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and the macro and weighted averages.

    A metric with a zero denominator is reported as 0.
    """

    def build_class_metrics(actual: Column, predicted: Column) -> Column:
        true_positives = F.count_if(actual & predicted)
        support = F.count_if(actual)
        predicted_count = F.count_if(predicted)
        return make_struct(
            precision_score=_ratio_or_zero(true_positives, predicted_count),
            recall_score=_ratio_or_zero(true_positives, support),
            f1_score=_ratio_or_zero(2 * true_positives, support + predicted_count),
            support=support,
        )

    was_approved = F.col("target") == 1
    summary = scored.agg(
        build_class_metrics(~was_approved, ~predicts_approval).alias("denied"),
        build_class_metrics(was_approved, predicts_approval).alias("approved"),
        _ratio_or_zero(
            F.count_if(was_approved == predicts_approval), F.count("*")
        ).alias("accuracy"),
        F.count("*").alias("rows"),
    )
    denied = F.col("denied")
    approved = F.col("approved")
    row_count = F.col("rows")

    def build_report_row(
        label: str, get_metric: Callable[[str], Column], support: Column
    ) -> Column:
        return make_struct(
            row_label=label,
            **{name: get_metric(name) for name in _METRIC_COLUMNS},
            support=support
        )

    def weighted_average(name: str) -> Column:
        return _ratio_or_zero(
            denied[name] * denied["support"] + approved[name] * approved["support"],
            row_count,
        )

    report_rows = [
        build_report_row("Denied", denied.getField, denied["support"]),
        build_report_row("Approved", approved.getField, approved["support"]),
        build_report_row("accuracy", lambda _: F.col("accuracy"), row_count),
        build_report_row(
            "macro avg", lambda name: (denied[name] + approved[name]) / 2, row_count
        ),
        build_report_row("weighted avg", weighted_average, row_count),
    ]
    return summary.select(explode_records(report_rows))


def count_labels_by_score(
    scored: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and score."""
    return scored.groupBy(*by, score_col).agg(*_class_counts())


def roc_auc(scored: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half. The AUC is null for a single-class group."""
    return roc_auc_from_counts(
        count_labels_by_score(scored, score_col, by), score_col, by
    )


def roc_auc_from_counts(
    label_counts: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``roc_auc`` from the output of ``count_labels_by_score``.

    Each positive outranks all negatives with a lower score, so a cumulative count replaces pairwise comparison.
    """
    by_score = OrderedGroups(by, [score_col])
    ranked = by_score.before(
        by_score.prepare(materialize(label_counts)), lower_negatives=total("negatives")
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("lower_negatives") + F.col("negatives") / 2)
    )
    return ranked.groupBy(*by).agg(
        sum_or_zero("positives").alias("positives"),
        sum_or_zero("negatives").alias("negatives"),
        F.try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("roc_auc"),
    )


def roc_auc_by_payer(scored: DataFrame, score_col: str) -> DataFrame:
    """Compute ``roc_auc`` overall (``group_level`` 'all') and per payer ('payer') in a single scan."""
    group_cols = ["group_level", "payer_id"]
    levels = [
        make_struct(group_level="all", payer_id=F.lit(None).cast("string")),
        make_struct(group_level="payer", payer_id=F.col("payer_id")),
    ]
    overall_placeholder = create_small_dataframe(
        scored.sparkSession, [("all",)], "group_level string"
    )
    label_counts = (
        count_labels_by_score(scored, score_col, ["payer_id"])
        .select(explode_records(levels), score_col, "positives", "negatives")
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy(*group_cols, score_col)
        .agg(*sum_columns("positives", "negatives"))
    )
    return roc_auc_from_counts(label_counts, score_col, group_cols)


def threshold_sweep(scored: DataFrame, score_col: str) -> DataFrame:
    """Compute the confusion matrix and metrics for the rule score >= k/100, for k from 0 to 100."""
    clipped_score = F.least(F.greatest(score_col, F.lit(-0.01)), F.lit(1.0))
    # Truncating score * 100 would map 0.29 to 28, so round to the nearest threshold and compare it with the score.
    nearest_threshold = F.rint(clipped_score * 100).cast("int")
    max_passed_threshold = nearest_threshold - (
        clipped_score < nearest_threshold / 100
    ).cast("int")
    label_counts = scored.groupBy(max_passed_threshold.alias("threshold_pct")).agg(
        *_class_counts()
    )
    thresholds = create_small_dataframe(
        scored.sparkSession, [(pct,) for pct in range(-1, 101)], "threshold_pct int"
    )

    threshold_window = Window.orderBy("threshold_pct")
    passing_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    failing_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    confusion_counts = (
        thresholds.join(label_counts, "threshold_pct", "left")
        .fillna(0)
        .select(
            "threshold_pct",
            F.sum("positives").over(passing_window).alias("true_positives"),
            F.sum("negatives").over(passing_window).alias("false_positives"),
            F.sum("positives").over(failing_window).alias("false_negatives"),
            F.sum("negatives").over(failing_window).alias("true_negatives"),
        )
        .filter(F.col("threshold_pct") >= 0)
    )
    true_positives = F.col("true_positives")
    false_negatives = F.col("false_negatives")
    predicted_positives = true_positives + F.col("false_positives")
    return confusion_counts.withColumns(
        {
            "pass_rate": F.try_divide(
                predicted_positives,
                predicted_positives + false_negatives + F.col("true_negatives"),
            ),
            "precision_score": F.try_divide(true_positives, predicted_positives),
            "recall_score": F.try_divide(
                true_positives, true_positives + false_negatives
            ),
        }
    )


def calibration(scored: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean score, observed approval rate and Brier score for each of ten score bands."""
    band = F.least(F.greatest(F.col(score_col) * 10, F.lit(0.0)), F.lit(9.0)).cast(
        "int"
    )
    error = F.col(score_col) - F.col("target")
    return scored.groupBy(*by, band.alias("score_band")).agg(
        F.count("*").alias("scored_requests"),
        F.avg(score_col).alias("mean_score"),
        F.avg("target").alias("approval_rate"),
        F.avg(error * error).alias("brier_score"),
    )


def feature_drift(requests: DataFrame, forms: DataFrame) -> DataFrame:
    """Measure drift in each model input between the decided requests and the forms being scored.

    ``stability_index`` is the population stability index (PSI). Counts in both datasets are smoothed by adding 0.5,
    so it stays finite when a value appears in only one. A PSI above about 0.25 usually calls for retraining.
    """
    key_inputs = {
        "payer_id": F.col("payer_id"),
        "procedure_code": F.col("procedure_code"),
        "is_urgent": F.col("is_urgent"),
    }
    time_inputs = {
        "hour_of_day": F.hour("submitted_at"),
        "day_of_week": F.weekday("submitted_at"),
    }
    baseline = requests.filter(is_decided())
    value_counts = _value_counts(baseline, forms, key_inputs).union(
        _value_counts(baseline, forms, time_inputs)
    )
    expected = F.col("past_rows") + 0.5
    actual = F.col("new_rows") + 0.5
    # The dataset sizes cancel out of the log term, so no extra pass is needed to normalize the counts.
    log_ratio = F.log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    drift = value_counts.groupBy("feature_name").agg(
        F.count("*").alias("distinct_values"),
        F.sum(F.when(F.col("past_rows") == 0, F.col("new_rows"))).alias("unseen_forms"),
        F.greatest(psi, F.lit(0.0)).alias("stability_index"),
    )
    names = create_small_dataframe(
        requests.sparkSession,
        [(name,) for name in key_inputs | time_inputs],
        "feature_name string",
    )
    return names.join(drift, "feature_name", "left").fillna(0)


def _value_counts(
    baseline: DataFrame, forms: DataFrame, inputs: Mapping[str, Column]
) -> DataFrame:
    """Count rows per input value in both datasets, pre-aggregating by the inputs' low-cardinality combinations."""
    columns = [expr.alias(name) for name, expr in inputs.items()]
    baseline_counts = baseline.groupBy(*columns).agg(F.count("*").alias("past_rows"))
    form_counts = forms.groupBy(*columns).agg(F.count("*").alias("new_rows"))
    return (
        baseline_counts.unionByName(form_counts, allowMissingColumns=True)
        .groupingSets([[name] for name in inputs], *inputs)
        .agg(
            F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in inputs]).alias(
                "feature_name"
            ),
            sum_or_zero("past_rows").alias("past_rows"),
            sum_or_zero("new_rows").alias("new_rows"),
        )
        .drop(*inputs)
    )
