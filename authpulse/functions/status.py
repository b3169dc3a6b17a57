"""Request status helpers. The predicates expect a normalized ``status`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from authpulse.functions.text import trim_spaces

APPROVED = "approved"
DENIED = "denied"
PENDING = "pending"
ACCEPTED_STATUSES = (APPROVED, DENIED, PENDING)


def normalize_status() -> Column:
    """Trim and lowercase the status. Nearly all rows are already normalized and skip the string operations."""
    status = F.col("status")
    return F.when(status.isin(*ACCEPTED_STATUSES), status).otherwise(
        F.lower(trim_spaces(status))
    )


def is_approved() -> Column:
    """Return whether the payer approved the request."""
    return F.col("status") == APPROVED


def is_denied() -> Column:
    """Return whether the payer denied the request."""
    return F.col("status") == DENIED


def is_pending() -> Column:
    """Return whether the request is awaiting a decision."""
    return F.col("status") == PENDING


def is_decided() -> Column:
    """Return whether the request has any status other than pending, including withdrawn or cancelled."""
    return F.col("status") != PENDING
