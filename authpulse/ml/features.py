"""Training examples and the ten model features. Training and scoring share the same feature engineering code."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.numbers import indicator
from authpulse.functions.records import explode_records, make_struct
from authpulse.functions.status import is_approved, is_decided, is_denied
from authpulse.functions.times import is_weekend, timestamp_ntz_literal
from authpulse.operators.enrichment import join_payers, join_procedures
from authpulse.scaling.copies import DUPLICATE_COUNT_COLUMN
from authpulse.scaling.joins import join_lookup
from authpulse.scaling.running import OrderedGroups, total
from authpulse.scaling.scratch import materialize
from authpulse.session import current_session_time
from authpulse.sources.warehouse import Transaction, Snapshot

# Model features, in vector order. The stored auto_approve_score is excluded because it leaks the target.
FEATURES = (
    "payer_encoded",
    "procedure_encoded",
    "specialty_encoded",
    "is_urgent",
    "high_denial",
    "avg_response_hrs",
    "base_denial_rate",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
)

# Scoring defaults for payers and procedures missing from the lookup tables.
DEFAULT_RESPONSE_HOURS = 72.0
DEFAULT_DENIAL_RATE = 0.20
DEFAULT_SPECIALTY = "Primary Care"

UNKNOWN_REASON = "UNKNOWN"

_REQUIRED_TRAINING_COLUMNS = (
    "submitted_at",
    "is_urgent",
    "payer_avg_response_hrs",
    "payer_base_denial_rate",
    "procedure_specialty",
    "high_denial_flag",
)


def _enrich_decided_requests(
    requests: DataFrame, payers: DataFrame, procedures: DataFrame
) -> DataFrame:
    return join_procedures(
        join_payers(requests.filter(is_decided()), payers), procedures
    )


def training_examples(
    requests: DataFrame, payers: DataFrame, procedures: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return decided requests with no missing features, along with their labels and any ``extra_cols``.

    ``target`` is 1 for an approval and 0 for any other decision. ``reason_code`` is set on denials only.
    """
    return (
        _enrich_decided_requests(requests, payers, procedures)
        .dropna(subset=list(_REQUIRED_TRAINING_COLUMNS))
        .select(
            "request_id",
            "payer_id",
            "procedure_code",
            "submitted_at",
            "is_urgent",
            indicator(is_approved()).alias("target"),
            F.when(
                is_denied(), F.coalesce("denial_reason_code", F.lit(UNKNOWN_REASON))
            ).alias("reason_code"),
            *extra_cols,
        )
    )


def denied_examples(examples: DataFrame) -> DataFrame:
    """Return the training examples for the denial-reason model."""
    return examples.dropna(subset=["reason_code"])


def group_by_feature_inputs(examples: DataFrame, label_col: str) -> DataFrame:
    """Aggregate to one row per payer, procedure, urgency and hour of week, sorted by those keys within partitions.

    Examples in a group have identical features in any feature space. ``labels`` lists the group's ``label_col``
    values with their row counts.
    """
    keys = ["payer_id", "procedure_code", "is_urgent", "hour"]
    min_submitted_at = F.min("submitted_at").alias("submitted_at")
    return (
        examples.withColumn(
            "hour", F.weekday("submitted_at") * 24 + F.hour("submitted_at")
        )
        .groupBy(*keys, label_col)
        .agg(min_submitted_at, F.count("*").alias(DUPLICATE_COUNT_COLUMN))
        # Set the partition count explicitly: AQE coalesces by size, and this data is small but expensive to process.
        .repartition(examples.sparkSession.sparkContext.defaultParallelism, *keys)
        .groupBy(*keys)
        .agg(
            min_submitted_at,
            F.collect_list(F.struct(label_col, DUPLICATE_COUNT_COLUMN)).alias("labels"),
        )
        .sortWithinPartitions(*keys)
        .drop("hour")
    )


def count_dropped_examples(
    requests: DataFrame, payers: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Return one row counting the decided requests dropped from training due to nulls, in total and per column."""
    null_checks = [F.isnull(name) for name in _REQUIRED_TRAINING_COLUMNS]
    is_dropped = F.greatest(*null_checks)
    return _enrich_decided_requests(requests, payers, procedures).agg(
        F.count("*").alias("decided_rows"),
        F.count_if(is_dropped).alias("dropped_rows"),
        F.count_if(is_dropped & is_denied()).alias("dropped_denials"),
        *[
            F.count_if(is_null).alias(f"no_{name}")
            for name, is_null in zip(
                _REQUIRED_TRAINING_COLUMNS, null_checks, strict=True
            )
        ],
    )


def fit_encodings(examples: DataFrame, procedures: DataFrame) -> DataFrame:
    """Fit zero-based ordinal encodings for payers, procedures, specialties and denial reasons, in sorted order."""
    columns = {
        "payer": "payer_id",
        "procedure": "procedure_code",
        "specialty": "procedure_specialty",
        "reason": "reason_code",
    }
    combinations = join_procedures(
        examples.groupBy("payer_id", "procedure_code", "reason_code").count(),
        procedures,
    )
    categories = explode_records(
        make_struct(encoder_name=name, category=F.col(column))
        for name, column in columns.items()
    )
    category_counts = (
        combinations.select("count", categories)
        .dropna(subset=["category"])
        .groupBy("encoder_name", "category")
        .agg(F.sum("count").alias("row_count"))
    )
    ordered_groups = OrderedGroups(["encoder_name"], ["category"])
    indexed = ordered_groups.before(
        ordered_groups.prepare(materialize(category_counts)), encoded=total(F.lit(1))
    )
    return indexed.select(
        "encoder_name", "category", F.col("encoded").cast("int"), "row_count"
    )


@dataclass(frozen=True)
class FeatureSpace:
    """The encodings and lookup tables needed to compute features without the training data."""

    encodings: DataFrame
    payers: DataFrame
    procedures: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, payers: DataFrame, procedures: DataFrame
    ) -> "FeatureSpace":
        """Fit the encodings on all examples, before any train/test split."""
        return cls(materialize(fit_encodings(examples, procedures)), payers, procedures)

    @classmethod
    def load(cls, snapshot: Snapshot) -> "FeatureSpace":
        """Load a saved feature space. Raise ``ValueError`` if its feature list differs from ``FEATURES``."""
        feature_space = cls(
            *map(snapshot.read, ("model_encodings", "model_payers", "model_procedures"))
        )
        if tuple(snapshot.notes["model_features"]) != FEATURES:
            raise ValueError(
                f"{snapshot.root} was trained on other features; train it again"
            )
        return feature_space

    def save(self, transaction: Transaction) -> None:
        """Write the encodings, both lookup tables and the feature order."""
        transaction.replace("model_encodings", self.encodings)
        transaction.replace("model_payers", self.payers)
        transaction.replace("model_procedures", self.procedures)
        transaction.notes["model_features"] = FEATURES

    def with_features(self, df: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Add the payer and procedure columns and ``features``, a struct of the ten features.

        Requires ``payer_id``, ``procedure_code``, ``is_urgent`` and ``submitted_at``. Unknown keys and nulls get
        defaults, and a missing timestamp falls back to ``as_of`` (by default, now), so every row can be scored.
        """
        enriched = join_procedures(join_payers(df, self.payers), self.procedures)
        encoded = (
            enriched.transform(self._encode, "payer", F.col("payer_id"))
            .transform(self._encode, "procedure", F.col("procedure_code"))
            .transform(
                self._encode,
                "specialty",
                F.coalesce("procedure_specialty", F.lit(DEFAULT_SPECIALTY)),
            )
        )
        submitted_at = F.coalesce(
            "submitted_at",
            timestamp_ntz_literal(as_of or current_session_time(df.sparkSession)),
        )
        features = make_struct(
            payer_encoded=F.col("payer_encoded"),
            procedure_encoded=F.col("procedure_encoded"),
            specialty_encoded=F.col("specialty_encoded"),
            is_urgent=indicator("is_urgent"),
            high_denial=indicator("high_denial_flag"),
            avg_response_hrs=F.coalesce(
                "payer_avg_response_hrs", F.lit(DEFAULT_RESPONSE_HOURS)
            ),
            base_denial_rate=F.coalesce(
                "payer_base_denial_rate", F.lit(DEFAULT_DENIAL_RATE)
            ),
            hour_of_day=F.hour(submitted_at),
            day_of_week=F.weekday(submitted_at),
            is_weekend=indicator(is_weekend(submitted_at)),
        )
        return encoded.select(*enriched.columns, features.alias("features"))

    def with_encoded_reason(self, denials: DataFrame) -> DataFrame:
        """Add ``reason_encoded``, the ordinal encoding of ``reason_code``."""
        return self._encode(denials, "reason", F.col("reason_code"))

    def _encode(self, df: DataFrame, encoder: str, category: Column) -> DataFrame:
        """Add ``<encoder>_encoded``, the category's index. Null and unseen categories are encoded as 0."""
        lookup = self.encodings.filter(F.col("encoder_name") == encoder).select(
            "category", "encoded"
        )
        encoded = join_lookup(df.withColumn("category", category), lookup, ["category"])
        return encoded.select(
            *df.columns, F.coalesce("encoded", F.lit(0)).alias(f"{encoder}_encoded")
        )
