"""Data quality checks on the staged tables.

A delivery must pass the declared checks. The remaining checks report data issues that the marts tolerate.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authpulse.functions.numbers import sum_or_zero
from authpulse.functions.records import make_struct
from authpulse.functions.status import ACCEPTED_STATUSES, is_pending
from authpulse.scaling.joins import join_lookup, join_summary
from authpulse.sources.tables import CoreTables


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values in a column, each with its ``row_count``."""
    value_counts = (
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias("row_count"))
    )
    return value_counts.filter(F.col("row_count") > 1)


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on a single table column."""

    name: ClassVar[str]
    declared: ClassVar[bool] = True

    table: str
    column: str

    @abstractmethod
    def failing_rows(self, tables: CoreTables) -> DataFrame:
        """Return the rows that fail the check, with all their columns."""

    def rows(self, tables: CoreTables) -> DataFrame:
        """Return the table being checked."""
        return tables.by_name()[self.table]

    def result(self, failure_count: Column) -> Column:
        """Build the check's report row as a struct, given an aggregate expression that counts its failures."""
        return make_struct(
            table_name=self.table,
            column_name=self.column,
            check_name=self.name,
            declared=self.declared,
            failures=failure_count,
        )


class RowCheck(Check):
    """A check evaluated on each row independently. All row checks on a table share one scan."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def failing_rows(self, tables: CoreTables) -> DataFrame:
        return self.rows(tables).filter(self.fails())


class KeyCheck(Check):
    """A check that compares a row's key with other rows or another table."""

    @abstractmethod
    def failures_by_value(self, tables: CoreTables) -> DataFrame:
        """Return one row per failing value, with its ``failures`` count."""


class NotNull(RowCheck):
    """Check that the column is not null. Empty strings pass."""

    name = "not_null"

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that the column is null or one of ``values``."""

    name = "accepted_values"

    values: Sequence[str]

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


class PendingNotBreached(RowCheck):
    """Check that pending requests do not have the SLA breach flag set."""

    name = "pending_not_breached"
    declared = False

    def fails(self) -> Column:
        return is_pending() & F.col(self.column)


class Unique(KeyCheck):
    """Check that non-null values are unique. Each duplicated value is one failure, regardless of its row count."""

    name = "unique"

    def failures_by_value(self, tables: CoreTables) -> DataFrame:
        return find_duplicate_values(self.rows(tables), self.column).select(
            self.column, F.lit(1).alias("failures")
        )

    def failing_rows(self, tables: CoreTables) -> DataFrame:
        return join_summary(
            self.rows(tables), self.failures_by_value(tables), [self.column], "semi"
        )


@dataclass(frozen=True)
class Relationship(KeyCheck):
    """Check that every non-null foreign key has an exact match in ``lookup``. Each unmatched row is one failure."""

    name = "relationships"
    declared = False

    lookup: str

    def known_keys(self, tables: CoreTables) -> DataFrame:
        """Return the keys in the lookup table."""
        return tables.by_name()[self.lookup].select(self.column)

    def unknown_keys(self, tables: CoreTables, *measures: Column) -> DataFrame:
        """Compute ``measures`` for each key missing from the lookup. Aggregating before the join avoids key skew."""
        key_stats = (
            self.rows(tables)
            .dropna(subset=[self.column])
            .groupBy(self.column)
            .agg(*measures)
        )
        return key_stats.join(self.known_keys(tables), self.column, "anti")

    def failures_by_value(self, tables: CoreTables) -> DataFrame:
        return self.unknown_keys(tables, F.count("*").alias("failures"))

    def failing_rows(self, tables: CoreTables) -> DataFrame:
        df = self.rows(tables).dropna(subset=[self.column])
        return join_lookup(df, self.known_keys(tables), [self.column], "anti").select(
            df.columns
        )


KNOWN_PAYER = Relationship("pa_requests", "payer_id", "payers")
KNOWN_PROCEDURE = Relationship("pa_requests", "procedure_code", "procedure_codes")
KNOWN_PROVIDER = Relationship("pa_requests", "provider_npi", "providers")
ACCEPTED_STATUS = AcceptedValues("pa_requests", "status", ACCEPTED_STATUSES)
PENDING_NOT_BREACHED = PendingNotBreached("pa_requests", "sla_breach_flag")

CHECKS = (
    Unique("pa_requests", "request_id"),
    NotNull("pa_requests", "request_id"),
    NotNull("pa_requests", "status"),
    ACCEPTED_STATUS,
    NotNull("pa_requests", "payer_id"),
    NotNull("pa_requests", "procedure_code"),
    NotNull("pa_requests", "submitted_at"),
    Unique("payers", "payer_id"),
    NotNull("payers", "payer_id"),
    NotNull("payers", "payer_name"),
    Unique("procedure_codes", "procedure_code"),
    NotNull("procedure_codes", "procedure_code"),
    Unique("providers", "provider_npi"),
    NotNull("providers", "provider_npi"),
    KNOWN_PAYER,
    KNOWN_PROCEDURE,
    KNOWN_PROVIDER,
    PENDING_NOT_BREACHED,
)


def build_quality_report(
    tables: CoreTables, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return one row per check, with its ``failures`` count and ``passed`` flag."""
    results, row_check_exprs = [], defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            row_check_exprs[check.table].append(check.result(F.count_if(check.fails())))
        else:
            results.append(
                check.failures_by_value(tables).agg(
                    F.array(check.result(sum_or_zero("failures")))
                )
            )
    results += [
        tables.by_name()[table].agg(F.array(*exprs))
        for table, exprs in row_check_exprs.items()
    ]
    report = reduce(DataFrame.union, results).toDF("lines").select(F.inline("lines"))
    return report.withColumn("passed", F.col("failures") == 0)


def find_orphan_keys(tables: CoreTables) -> DataFrame:
    """Find orphan payer, procedure and provider keys, with request counts and first and last submission times."""
    measures = [
        F.count("*").alias("request_rows"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
    ]
    orphans = [
        check.unknown_keys(tables, *measures)
        .withColumnRenamed(check.column, "key_value")
        .select(F.lit(check.column).alias("column_name"), "*")
        for check in (KNOWN_PAYER, KNOWN_PROCEDURE, KNOWN_PROVIDER)
    ]
    return reduce(DataFrame.unionByName, orphans)
