"""Query input tables, lazily read from a directory and staged."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from authpulse.operators import staging
from authpulse.plans.training import TrainingJob
from authpulse.scaling.scratch import create_scratch_folder
from authpulse.sources.tables import CoreTables, read_table
from authpulse.sources.warehouse import Warehouse

# End of the period covered by the status messages and forms. Queries use it as the default as-of time.
AS_OF = datetime(2025, 4, 1)


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one ``<table>.parquet`` per input, or a warehouse the inputs were loaded into."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw table, raising ``FileNotFoundError`` if it does not exist."""
        try:
            return read_table(self.spark, self.folder, name)
        except FileNotFoundError:
            snapshot = Warehouse(self.spark, self.folder).snapshot()
            if name not in snapshot:
                raise
            return snapshot.read(name)

    def raw(self) -> CoreTables:
        """Return the raw request and lookup tables, rereading them on every call."""
        return CoreTables.read(self.table)

    def staged(self) -> CoreTables:
        """Return the staged request and lookup tables."""
        return staging.stage_tables(self.raw())

    @cached_property
    def requests(self) -> DataFrame:
        """The staged requests."""
        return staging.stage_requests(self.table("pa_requests"))

    @cached_property
    def payers(self) -> DataFrame:
        """The staged payers."""
        return staging.stage_payers(self.table("payers"))

    @cached_property
    def procedures(self) -> DataFrame:
        """The staged procedures."""
        return staging.stage_procedures(self.table("procedure_codes"))

    @cached_property
    def providers(self) -> DataFrame:
        """The staged providers."""
        return staging.stage_providers(self.table("providers"))

    def training_job(self, **settings: object) -> TrainingJob:
        """Create a ``TrainingJob`` for these inputs, passing ``settings`` as its optional fields."""
        return TrainingJob(self.requests, self.payers, self.procedures, **settings)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory, kept for the lifetime of the application."""
    return Warehouse(spark, create_scratch_folder(spark))
