"""String cleaning helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode category Zs (space separators). Excludes tabs and line breaks.
UNICODE_SPACES = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def trim_spaces(text: Column | str) -> Column:
    """Strip leading and trailing Unicode spaces. Spark's built-in ``trim`` leaves non-breaking spaces."""
    return F.btrim(text, F.lit(UNICODE_SPACES))


def is_padded(text: Column) -> Column:
    """Return whether the text starts or ends with a Unicode space."""
    spaces = list(UNICODE_SPACES)
    return F.substring(text, 1, 1).isin(spaces) | F.substring(text, -1, 1).isin(spaces)


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def map_code_to_label(code: Column, labels: dict[str, Column | str]) -> Column:
    """Look up a code's label in a small static mapping, returning null for unknown codes."""
    return F.coalesce(*[F.when(code == key, label) for key, label in labels.items()])
