"""Save and load trained models and their feature space as one bundle, without the training data."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame

from authpulse.ml.features import FeatureSpace
from authpulse.ml.instances import with_probability
from authpulse.ml.reasons import ReasonModel
from authpulse.scaling.threads import run_concurrently
from authpulse.sources.warehouse import Transaction, Snapshot

# All bundle artifacts, including reports, are published under this prefix.
PREFIX = "model_"
APPROVAL_MODEL = "model_approval"
REASON_MODEL = "model_reasons"
BREACH_MODEL = "model_breach"


@dataclass(frozen=True)
class Bundle:
    """A feature space and any models fitted on it. Scoring methods require a ``features`` column."""

    space: FeatureSpace
    approval: RandomForestClassificationModel | None = None
    reasons: ReasonModel | None = None
    breach: RandomForestClassificationModel | None = None

    @classmethod
    def load(cls, snapshot: Snapshot) -> "Bundle":
        """Load the bundle from a snapshot."""

        def load_forest(name: str) -> RandomForestClassificationModel | None:
            return (
                RandomForestClassificationModel.load(snapshot.folders(name)[0])
                if name in snapshot
                else None
            )

        reasons = (
            ReasonModel.load(snapshot, REASON_MODEL)
            if REASON_MODEL in snapshot
            else None
        )
        return cls(
            FeatureSpace.load(snapshot),
            load_forest(APPROVAL_MODEL),
            reasons,
            load_forest(BREACH_MODEL),
        )

    def save(self, transaction: Transaction) -> None:
        """Overwrite the entire previous bundle, since its models would be incompatible with the new encodings.

        Raises ``ValueError`` if this would remove a published model that the bundle has no replacement for.
        """
        models = {
            APPROVAL_MODEL: self.approval,
            REASON_MODEL: self.reasons,
            BREACH_MODEL: self.breach,
        }
        if missing := [
            name
            for name, model in models.items()
            if model is None and name in transaction
        ]:
            raise ValueError(
                f"saving to {transaction.root} would unpublish {', '.join(missing)}; use another folder"
            )
        transaction.withdraw(PREFIX)
        writes = [partial(self.space.save, transaction)]
        for name, forest in (
            (APPROVAL_MODEL, self.approval),
            (BREACH_MODEL, self.breach),
        ):
            if forest is not None:
                writes.append(partial(forest.save, transaction.artifact_folder(name)))
        if self.reasons is not None:
            writes.append(partial(self.reasons.save, transaction, REASON_MODEL))
        run_concurrently(transaction.spark, *writes)

    def with_approval_probability(self, df: DataFrame) -> DataFrame:
        """Add ``approval_probability``."""
        return with_probability(
            df, _require_model(self.approval, APPROVAL_MODEL), "approval_probability"
        )

    def with_breach_probability(self, df: DataFrame) -> DataFrame:
        """Add ``breach_probability``, the probability that the decision misses the deadline."""
        return with_probability(
            df, _require_model(self.breach, BREACH_MODEL), "breach_probability"
        )

    def with_risks(self, df: DataFrame) -> DataFrame:
        """Add ``risks``, the denial reasons and their probabilities, sorted by descending probability."""
        return _require_model(self.reasons, REASON_MODEL).with_risks(df)

    def rank_reasons(self, distinct_df: DataFrame) -> DataFrame:
        """Like ``with_risks``, for rows that are already deduplicated by features."""
        return _require_model(self.reasons, REASON_MODEL).rank_reasons(distinct_df)


def _require_model[Model](model: Model | None, name: str) -> Model:
    if model is None:
        raise ValueError(f"the bundle holds no {name}; train it first")
    return model
