"""Store previously seen line hashes as LSM-style sorted runs in a shared directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators.frames import union_all
from postloom.sources import files

HASH_COLUMNS = ["high", "low"]

_RUN_NAME_PATTERN = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-buckets-(\d+)-\w+")


@dataclass(frozen=True)
class Run:
    """A Parquet directory holding the hashes added by batches ``first`` through ``last``."""

    folder: str
    level: int
    first: int
    last: int
    n_buckets: int


class LineRuns:
    """A persistent set of 128-bit line hashes, each mapped to the document that owns the line.

    Each batch adds a level-0 run, and ``fanout`` runs at one level are compacted into a single run
    at the next. Both the run count and the write amplification are therefore logarithmic. Runs are
    bucketed and sorted by hash, so a batch can be sort-merge joined against them without
    reshuffling them. The first run takes its bucket count from ``spark.sql.shuffle.partitions``.

    All state lives in ``folder``, which supports only one writer at a time. Incomplete runs are
    ignored. Runs superseded by compaction remain on disk but are no longer read.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 2) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fanout = fanout

    def runs(self) -> list[Run]:
        """List the active runs, oldest first. Each hash appears in only one of them."""
        matches = filter(
            None,
            map(_RUN_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.folder)),
        )
        all_runs = [
            Run(f"{self.folder}/{match[0]}", *map(int, match.groups()))
            for match in matches
        ]
        active_runs: list[Run] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            is_compacted = active_runs and run.last <= active_runs[-1].last
            if not is_compacted and files.exists(self.spark, f"{run.folder}/_SUCCESS"):
                active_runs.append(run)
        return active_runs

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Return the new hashes in a ``high, low, doc`` batch, each with its maximum ``doc``."""
        hashes = batch.groupBy(*HASH_COLUMNS).agg(F.max("doc").alias("doc"))
        for run in self.runs():
            hashes = hashes.join(
                self.read(run).hint("merge"), HASH_COLUMNS, "left_anti"
            )
        return hashes

    def admit(self, batch: DataFrame) -> DataFrame:
        """Compact full levels, then write the ``unseen`` hashes as a new run and return them."""
        runs = self._compact()
        if runs:
            batch_id = runs[-1].last + 1
            n_buckets = runs[-1].n_buckets
        else:
            batch_id = 0
            n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self.read(
            self._write(self.unseen(batch), 0, batch_id, batch_id, n_buckets)
        )

    def read(self, run: Run) -> DataFrame:
        """Read a run as a table so that the planner can use its bucketing and sort order."""
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} (high BIGINT, low BIGINT, doc BIGINT) USING parquet"
                f" CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.n_buckets} BUCKETS"
                " LOCATION {folder}",
                folder=run.folder,
            )
            return self.spark.table(table_name)

    def _compact(self) -> list[Run]:
        runs = self.runs()
        while len(runs) >= self.fanout and runs[-self.fanout].level == runs[-1].level:
            runs, to_compact = runs[: -self.fanout], runs[-self.fanout :]
            oldest, newest = to_compact[0], to_compact[-1]
            merged = union_all(map(self.read, to_compact)).repartition(
                oldest.n_buckets, *HASH_COLUMNS
            )
            runs.append(
                self._write(
                    merged,
                    oldest.level + 1,
                    oldest.first,
                    newest.last,
                    oldest.n_buckets,
                )
            )
        return runs

    def _write(
        self,
        df: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        n_buckets: int,
    ) -> Run:
        run_name = f"level-{level}-batches-{first_batch}-{last_batch}-buckets-{n_buckets}-{uuid.uuid4().hex}"
        run = Run(
            f"{self.folder}/{run_name}", level, first_batch, last_batch, n_buckets
        )
        with self._table_name() as table_name:
            writer = df.write.bucketBy(n_buckets, *HASH_COLUMNS).sortBy(*HASH_COLUMNS)
            writer.saveAsTable(table_name, "parquet", path=run.folder)
        return run

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires a catalog table.

        The table is dropped on exit, but its data files are retained.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
