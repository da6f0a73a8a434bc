"""The score history store: one Parquet table partitioned by run day, run time and attempt.

Layout under the store path::

    runs/run_day=YYYY-MM-DD/run_time=HHMMSSffffff/attempt=.../part-*.parquet   score rows
    runlog/part-*.parquet                                                      recorded runs

A run is published in two steps: its rows are written to a partition of their
own attempt, and only then is that attempt recorded in the run log.  Of each run
time, readers take the attempt recorded last.  So an attempt that stops half way
is never visible and never counted, and the run it was to replace stays whole.
Nothing is overwritten or removed; files of replaced attempts remain.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["userid", "total_tickets", "total_outages", "total_activities", "total_calls",
                   "predicted_score", "score_category", "run_date"]


def _stored_fields() -> list[tuple[str, str]]:
    """Every score column a run stores, in published order, with its type."""
    fields = [("userid", "STRING")]
    fields += [(c, "BIGINT") for c in ("total_tickets", "total_outages", "total_activities", "total_calls",
                                       "total_interactions")]
    fields += [("distress_duration", "DOUBLE"), ("complaint_ratio", "DOUBLE"), ("customer_problem_indicator", "INT"),
               ("customer_ticket_duration", "DOUBLE"), ("outage_events", "BIGINT"), ("outage_duration", "DOUBLE"),
               ("activity_count", "BIGINT"), ("activity_completion", "DOUBLE"), ("activity_average", "DOUBLE"),
               ("total_call_duration", "DOUBLE"), ("avg_call_duration", "DOUBLE")]
    for n in (7, 30, 90, 180):
        fields += [(f"total_tickets_last_{n}d", "BIGINT"), (f"total_outages_last_{n}d", "BIGINT"),
                   (f"total_calls_last_{n}d", "BIGINT"), (f"total_activities_last_{n}d", "BIGINT"),
                   (f"distress_duration_last_{n}d", "DOUBLE"), (f"complaint_ratio_last_{n}d", "DOUBLE")]
    fields += [("predicted_score", "DOUBLE"), ("score_category", "STRING"), ("run_date", "TIMESTAMP_NTZ")]
    return fields


PARTITION_COLUMNS = ["run_day", "run_time", "attempt"]
STORED_FIELDS = _stored_fields()
STORED_DDL = ", ".join(f"{n} {t}" for n, t in STORED_FIELDS)


def _run_day():
    return F.date_format(F.col("run_date"), "yyyy-MM-dd")


def _run_time():
    return F.date_format(F.col("run_date"), "HHmmssSSSSSS")


def newest(times: list[datetime]) -> list[datetime]:
    """Picks the newest run."""
    return times[-1:]


class HistoryStore:
    """A partitioned score history at ``path`` (any Hadoop-compatible folder)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def runs_path(self) -> str:
        return f"{self.path}/runs"

    @property
    def log_path(self) -> str:
        return f"{self.path}/runlog"

    def _read(self, path: str, ddl: str, **options) -> DataFrame | None:
        """The Parquet data at ``path`` with schema ``ddl``, or None when nothing was written there yet."""
        try:
            return self.spark.read.options(**options).schema(ddl).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def _write_rows(self, rows: DataFrame) -> str:
        """Write score rows as a new attempt, which readers do not see yet; returns its name."""
        attempt = uuid.uuid4().hex
        have = set(rows.columns)
        rows = rows.select(*[F.col(n) if n in have else F.lit(None).cast(t).alias(n) for n, t in STORED_FIELDS])
        (rows.withColumns({"run_day": _run_day(), "run_time": _run_time(), "attempt": F.lit(attempt)})
         .write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(self.runs_path))
        return attempt

    def _record(self, attempt: str) -> int:
        """Record every run that the attempt wrote rows for; returns the number of those rows."""
        written = self._stored_rows().where(F.col("attempt") == attempt)
        runs = written.groupBy("run_date", "attempt").agg(F.count(F.lit(1)).alias("rows"))
        runs.withColumn("recorded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.log_path)
        return self._log().where(F.col("attempt") == attempt).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    def _log(self) -> DataFrame:
        ddl = "run_date TIMESTAMP_NTZ, attempt STRING, rows BIGINT, recorded_at TIMESTAMP"
        log = self._read(self.log_path, ddl)
        return self.spark.createDataFrame([], ddl) if log is None else log

    def _recorded(self) -> DataFrame:
        """The attempt that counts for each run."""
        last = self._log().groupBy("run_date").agg(F.max(F.struct("recorded_at", "attempt", "rows")).alias("last"))
        return last.select("run_date", "last.attempt", "last.rows")

    def recorded_runs(self) -> DataFrame:
        """The recorded runs: run_date and row count."""
        return self._recorded().select("run_date", "rows")

    def _stored_rows(self) -> DataFrame:
        """The rows of all attempts, recorded or not, with their partition columns."""
        ddl = STORED_DDL + "".join(f", {c} STRING" for c in PARTITION_COLUMNS)
        rows = self._read(self.runs_path, ddl, basePath=self.runs_path)
        return self.spark.createDataFrame([], ddl) if rows is None else rows

    def read(self, all_columns: bool = False, pick: Callable[[list[datetime]], Iterable[datetime]] | None = None) -> DataFrame:
        """History rows of recorded runs only: the eight history columns, or every stored score column.

        ``pick`` chooses among the recorded run times, in ascending order; by default all
        are read.  The run log is looked up now, so the scan names its partitions, reads no
        others, and goes on reading the same runs whatever is published meanwhile.
        """
        cols = [n for n, _ in STORED_FIELDS] if all_columns else HISTORY_COLUMNS
        recorded = {r["run_date"]: r["attempt"] for r in self._recorded().orderBy("run_date").collect()}
        chosen = recorded if pick is None else set(pick(list(recorded)))
        places = [f"{t:%Y-%m-%d/%H%M%S%f}/{attempt}" for t, attempt in recorded.items() if t in chosen]
        return self._stored_rows().where(F.concat_ws("/", *PARTITION_COLUMNS).isin(places)).select(*cols)

    def run_rows(self, run_date) -> DataFrame:
        """The rows of one recorded run."""
        return self.read(pick=lambda times: [t for t in times if t == datetime.fromisoformat(str(run_date))])

    def import_history(self, history: DataFrame) -> None:
        """Bring an existing flat history table into the store, each run recorded.

        Score columns the table lacks are stored as NULL for those runs.
        """
        self._record(self._write_rows(history))

    def publish(self, scores: DataFrame) -> int:
        """Write the rows of one or more runs, then record them; returns the rows written (0: nothing recorded).

        ``scores`` carries the run time in ``run_date``; every score column it has is
        stored.  A rerun with the same run time takes the place of the earlier one.
        """
        return self._record(self._write_rows(scores))


def write_snapshot(snapshot: DataFrame, path: str) -> DataFrame:
    """Publish one run as the current snapshot table and read it back."""
    snapshot.select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(path)
    return snapshot.sparkSession.read.parquet(path)
