"""Helpers for building structs and exploding them into rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_struct(**fields: object) -> Column:
    """Build a struct from columns or literals. Strings are treated as literals, not column names."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Column]) -> Column:
    """Return a generator for ``select`` that emits one row per struct, with its fields as columns."""
    return F.inline(F.array(*records))
