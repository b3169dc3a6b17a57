"""SLA deadline rules.

Note that ``days_pending`` holds hours, despite its name. The breach boundary also differs by status: a decided
request is late only if it exceeds its limit (``>``), whereas a pending one is overdue on reaching it (``>=``).
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from authpulse.functions.status import is_pending
from authpulse.functions.times import hours_between

EXPEDITED = "Expedited"
STANDARD = "Standard"

BREACHED = "Breached"
AT_RISK = "At Risk"
ON_TRACK = "On Track"
WITHIN_SLA = "Within SLA"


@dataclass(frozen=True)
class SlaPolicy:
    """Payer response time limits and the at-risk warning window before the deadline, in hours."""

    standard_hours: int = 72
    expedited_hours: int = 24
    warning_hours: int = 12

    def limit_hours(self) -> Column:
        """Return the SLA limit based on ``is_urgent``. Null urgency is treated as standard."""
        return F.when(F.col("is_urgent"), self.expedited_hours).otherwise(
            self.standard_hours
        )

    def is_approaching(self, age_hours: Column, limit_hours: Column) -> Column:
        """Return whether a pending request has reached the warning threshold. Remains true once it is overdue."""
        return age_hours >= limit_hours - self.warning_hours


DEFAULT_POLICY = SlaPolicy()


def urgency_type() -> Column:
    """Return the label for ``is_urgent``. Null urgency is treated as standard."""
    return F.when(F.col("is_urgent"), EXPEDITED).otherwise(STANDARD)


def hours_since_submission(as_of: Column | str) -> Column:
    """Return the request's age in hours at ``as_of``, rounded to the two decimals used for storage and SLA checks."""
    return F.round(hours_between("submitted_at", as_of), 2)


def is_overdue() -> Column:
    """Return whether a pending request's age has reached its SLA limit."""
    return F.col("days_pending") >= F.col("sla_limit_hours")


def is_at_risk_or_overdue() -> Column:
    """Return whether the request is pending and either approaching or past its deadline."""
    return is_pending() & (F.col("approaching_breach") | is_overdue())


def open_sla_status(overdue: Column, approaching: Column) -> Column:
    """Return the SLA status of a pending request. Null conditions are treated as false."""
    return F.when(overdue, BREACHED).when(approaching, AT_RISK).otherwise(ON_TRACK)


def sla_status() -> Column:
    """Return the SLA status, based on age for pending requests and on the breach flag for all others."""
    decided_status = F.when(F.col("sla_breach_flag"), BREACHED).otherwise(WITHIN_SLA)
    return F.when(
        is_pending(), open_sla_status(is_overdue(), F.col("approaching_breach"))
    ).otherwise(decided_status)


def hours_until_breach() -> Column:
    """Return the hours until a pending request's deadline (negative if overdue), or null for other requests."""
    return F.when(is_pending(), F.col("sla_limit_hours") - F.col("days_pending"))


def count_with_sla_status(label: str) -> Column:
    """Return an aggregate that counts the rows whose ``sla_status`` equals ``label``."""
    return F.count_if(F.col("sla_status") == label)
