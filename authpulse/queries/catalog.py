"""Look up and run predefined queries by name."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from authpulse.queries import (
    denials,
    intake,
    marts,
    monitor,
    payers,
    providers,
    quality,
    score_quality,
    scoring,
    training,
    updates,
)

_QUERY_MODULES = (
    intake,
    quality,
    marts,
    monitor,
    payers,
    denials,
    providers,
    updates,
    training,
    score_quality,
    scoring,
)
_PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name and ordered by module."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, folder: str, settings: Sequence[str] = ()
) -> DataFrame:
    """Run a query by name. Each setting is ``parameter=value`` for a string, numeric, date or datetime parameter."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from: {', '.join(queries)}"
        )
    parsers = {
        parameter.name: _PARAMETER_PARSERS[parameter_type]
        for parameter in list(inspect.signature(queries[name]).parameters.values())[2:]
        for parameter_type in _PARAMETER_PARSERS
        if parameter.annotation in (parameter_type, parameter_type | None)
    }
    kwargs = {}
    for parameter, _, value in (setting.partition("=") for setting in settings):
        if parameter not in parsers:
            raise ValueError(
                f"{name} has no setting {parameter!r}; it has: {', '.join(parsers) or 'none'}"
            )
        kwargs[parameter] = parsers[parameter](value)
    return queries[name](spark, folder, **kwargs)
