"""A folder store for batch-by-batch maintenance that survives stops and retries.

Layout under ``root``::

    <kind>/batch=<n>/attempt=<id>/   data written by one attempt of batch n
    commits/batch=<n>/attempt=<id>/  one row marking that attempt as the batch

An attempt writes its data first and its commit row last.  Readers only use
committed attempts, so a batch stopped halfway is invisible and simply runs
again under a new attempt id; a batch already committed is skipped.  Nothing
is ever overwritten or deleted, which keeps the store safe on object stores
and against executor loss.

A read opens only the folders of the batches it asks for.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sinks.files import path_exists

COMMITS = "commits"


@dataclass(frozen=True)
class Commit:
    batch: int
    attempt: str
    cutoff: str | None
    snapshot: bool


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, kind: str, batch: int, attempt: str) -> str:
        return f"{self.root}/{kind}/batch={batch:09d}/attempt={attempt}"

    @staticmethod
    def new_attempt() -> str:
        # The letter keeps partition discovery from reading the id as a number.
        return "a" + uuid.uuid4().hex

    def commits(self) -> list[Commit]:
        """Committed batches in order (one attempt per batch)."""
        base = f"{self.root}/{COMMITS}"
        if not path_exists(self.spark, base):
            return []
        rows = (
            self.spark.read.schema("cutoff string, snapshot boolean, batch int, attempt string")
            .parquet(base)
            .groupBy("batch")
            .agg(F.min_by(F.struct("attempt", "cutoff", "snapshot"), "attempt").alias("c"))
            .select("batch", "c.attempt", "c.cutoff", "c.snapshot")
            .orderBy("batch")
            .collect()
        )
        return [Commit(int(r["batch"]), r["attempt"], r["cutoff"], bool(r["snapshot"])) for r in rows]

    def commit(self, batch: int, attempt: str, cutoff: str | None = None, snapshot: bool = False) -> None:
        row = self.spark.createDataFrame([(cutoff, snapshot)], "cutoff string, snapshot boolean")
        row.coalesce(1).write.mode("errorifexists").parquet(self.path(COMMITS, batch, attempt))

    def read(
        self, kind: str, schema: str, commits: list[Commit], current: tuple[int, str] | None = None
    ) -> DataFrame:
        """Rows of ``kind`` written by the given commits (and by the current,
        not yet committed attempt).  ``schema`` may name partition columns, the
        batch included; filters on them skip files."""
        keys = [(c.batch, c.attempt) for c in commits] + ([current] if current else [])
        base = f"{self.root}/{kind}"
        columns = StructType.fromDDL(schema).names
        if not keys or not path_exists(self.spark, base):
            return self.spark.createDataFrame([], schema)
        folders = [part for part in ("batch int", "attempt string") if part.split()[0] not in columns]
        reader = self.spark.read.schema(", ".join([schema, *folders])).option("basePath", base)
        return reader.parquet(*(self.path(kind, batch, attempt) for batch, attempt in keys)).select(*columns)
