"""Compare payers using regressions that adjust for each payer's case mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.deadlines import urgency_type
from authpulse.functions.status import is_approved, is_decided, is_denied
from authpulse.functions.times import is_weekend
from authpulse.ml.logistic import fit_log_odds
from authpulse.ml.ridge import fit_adjusted_means


def _term(factor: str, level: Column | str) -> Column:
    return F.concat(F.lit(f"{factor}="), level)


def case_mix_adjusted_turnaround(
    requests: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return the raw and case-mix-adjusted mean hours to a decision per payer, procedure, provider and urgency.

    Hours are modelled as the overall mean plus one effect per factor. The ridge ``penalty`` shrinks effects towards
    zero, as if that many average requests were added, which avoids extreme estimates for low-volume providers.
    """
    keys = {
        "payer": "payer_id",
        "procedure": "procedure_code",
        "provider": "provider_npi",
    }
    terms = [
        _term(factor, level).alias(factor)
        for factor, level in {**keys, "urgency": urgency_type()}.items()
    ]
    decided_df = requests.filter(is_decided() & (F.col("elapsed_hours") >= 0)).dropna(
        subset=list(keys.values())
    )
    means_df = fit_adjusted_means(
        decided_df.select("elapsed_hours", *terms),
        "elapsed_hours",
        ["payer", "procedure", "urgency"],
        "provider",
        penalty,
    )
    factor_and_level = F.split("term", "=", 2)
    return means_df.select(
        factor_and_level[0].alias("factor_name"),
        factor_and_level[1].alias("level_value"),
        F.col("rows").alias("timed_decisions"),
        F.col("raw_mean").alias("raw_mean_hours"),
        F.col("adjusted_mean").alias("adjusted_hours"),
    )


def denial_odds_ratios(requests: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return the adjusted odds ratio of denial for each payer, procedure, urgency and weekend submission.

    The ``penalty`` shrinks ratios towards 1, which keeps the estimate finite for a procedure that is never denied.
    """
    terms = {
        "intercept": F.lit("intercept"),
        "payer": _term("payer", "payer_id"),
        "procedure": _term("procedure", "procedure_code"),
        "urgent": F.when(F.col("is_urgent"), "urgent"),
        "weekend": F.when(is_weekend("submitted_at"), "weekend"),
    }
    decided_df = requests.filter(is_approved() | is_denied()).dropna(
        subset=["payer_id", "procedure_code", "submitted_at"]
    )
    effects_df = fit_log_odds(
        decided_df.withColumns({**terms, "denied": is_denied()}),
        "denied",
        list(terms),
        penalty,
    )
    return effects_df.select(
        "term",
        F.col("rows").alias("decided_rows"),
        F.col("hits").alias("denied_rows"),
        F.exp("effect").alias("odds_ratio"),
    )
