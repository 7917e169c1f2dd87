"""Helpers for running the statement sets that ship in ``sensorloom/declarations``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sensorloom.declarations import DECLARATIONS, PLATFORM_TABLES
from sensorloom.plans.declarations import Declarations
from sensorloom.plans.deployment import WriteListener, deploy
from sensorloom.sources.topics import read_table
from sensorloom.streaming.job import RunOptions
from sensorloom.workspace import generate_unique_path


class PackagedJob:
    """The statement sets of one packaged YAML file, bound to a data folder and a job folder."""

    def __init__(
        self, spark: SparkSession, file: str, data_dir: str, options: RunOptions
    ):
        self.spark = spark
        self.options = ensure_job_folder(spark, options, file)
        self.declarations = Declarations.load(
            [PLATFORM_TABLES, DECLARATIONS / f"{file}.yaml"],
            **get_path_variables(data_dir, self.options),
        )

    def run(self, statement_set: str, on_write: WriteListener | None = None) -> None:
        """Deploy a statement set into the job's folder, and wait for it to terminate."""
        statements = self.declarations.statement_set(statement_set)
        deploy(self.spark, statements, self.options, on_write).wait()

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.declarations.table(table))


def ensure_job_folder(
    spark: SparkSession, options: RunOptions, label: str
) -> RunOptions:
    """Return a copy of ``options``, generating a unique ``folder`` path if none is set."""
    return replace(options, folder=options.folder or generate_unique_path(spark, label))


def get_path_variables(data_dir: str, options: RunOptions) -> dict[str, str]:
    """Return the input (``${data}``) and output (``${out}``) paths for packaged declarations."""
    return {"data": data_dir, "out": f"{options.folder}/tables"}
