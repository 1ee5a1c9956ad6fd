"""Folders of tables that appear as a whole.

A job writes its rows beside the tables and moves them in with one rename, so
readers see all of them or none.  What was published is left as it is: a run
repeated after a failure adds only what was missing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def staging_folder(beside: str) -> str:
    """A new folder for rows to be written to before ``beside`` is published."""
    return f"{os.path.dirname(beside)}/_staged/{uuid.uuid4().hex}"


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Move a written folder to ``path``, where nothing may be yet."""
    fs, target = _file_system(spark, path)
    fs.mkdirs(target.getParent())
    if not fs.rename(_file_system(spark, staged)[1], target):
        raise OSError(f"could not publish {path}")


def numbered_folders(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers ``n`` of the folders ``name=n`` in a folder, in order."""
    if not exists(spark, folder):
        return []
    fs, path = _file_system(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))


class SavedRuns:
    """Tables written by successive runs of a job, which each start from what the last one saved.

    All tables of a run are published together, so its results and the state for
    the next run never disagree.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def numbers(self) -> list[int]:
        """Numbers of the runs saved so far, from 1."""
        return numbered_folders(self.spark, self.folder, "run")

    def path(self, number: int, table: str) -> str:
        return f"{self.folder}/run={number}/{table}"

    def save(self, tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> int:
        """Publish the tables of a new run, each with the columns it is partitioned by; returns its number."""
        number = max(self.numbers(), default=0) + 1
        staged = staging_folder(f"{self.folder}/run={number}")
        for name, (rows, partitions) in tables.items():
            rows.write.partitionBy(*partitions).parquet(f"{staged}/{name}")
        publish(self.spark, staged, f"{self.folder}/run={number}")
        return number

    def read(self, table: str, schema: str, numbers: Sequence[int] | None = None) -> DataFrame:
        """A table's rows of the given runs, or of all."""
        paths = [self.path(n, table) for n in (self.numbers() if numbers is None else numbers)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


class PartedTable(SavedRuns):
    """A table kept in parts, of which each run writes anew only those it changes.

    Rows have a column ``part`` when they are saved.  Parts that a run leaves as they are
    stay in the run that wrote them, and readers who started earlier keep their files.
    """

    PARTS_SCHEMA = "part string, run int"

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder)
        self.schema = schema

    def parts(self) -> dict[str, int]:
        """The run that last wrote each part."""
        return {row.part: row.run for row in self.read("parts", self.PARTS_SCHEMA, self.numbers()[-1:]).collect()}

    def rows(self, only: Collection[str] | None = None) -> DataFrame:
        """The table as of the last run, or some parts of it."""
        folders = [self.path(run, f"table/part={part}") for part, run in self.parts().items() if only is None or part in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, rows: DataFrame, touched: Collection[str], tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
        """Save all rows of the ``touched`` parts, with other tables of the run.

        Rebalancing gathers each part in few files and splits large ones.
        """
        run = max(self.numbers(), default=0) + 1
        parts = self.spark.createDataFrame(list((self.parts() | dict.fromkeys(touched, run)).items()), self.PARTS_SCHEMA)
        self.save({"table": (rows.hint("rebalance", F.col("part")), ["part"]), "parts": (parts, []), **tables})
