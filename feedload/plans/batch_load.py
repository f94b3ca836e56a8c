"""The batch load: every listed daily file into the report table in one run, then reconcile.

Steps, all as Spark jobs whose number does not grow with the number of files:

1. List the daily files in the landing folder and read each name's service window.
2. Read every file once, matching columns by each file's header, and conform the
   rows (parse times, give refused rows a reason).  The conformed batch is written once
   to a run folder below ``spark.checkpoint.dir`` and read back, so every later step
   reads a compact columnar copy and a lost executor costs a re-read, not a re-parse.
3. Count data lines per file; append refused rows to the reject table; append the
   start rows of each attempt to the audit table.
4. Keep one row per key (least file name, then the other columns), drop keys the report
   table holds in the batch's dates, stage the new rows and append them partitioned by
   ``report_date``.
5. Count the stored reports in each file's window from a fresh read of the report table,
   compare with the lines read, and append the finish rows of each attempt.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload import session
from feedload.operators import audit, conform, keys, windows
from feedload.schemas import AUDIT_METRICS, FEED_COLUMNS, LANDING_DIR, REJECT_TEXTS, REPORT_COLUMNS, WINDOW_LENGTH_HOURS, WINDOW_OFFSET_HOURS
from feedload.sinks import tables as sinks
from feedload.sources.landing import discover_files, parse_files, without_headers

Clock = Callable[[], dt.datetime]


@dataclass(frozen=True)
class Window:
    """When a file's service window starts on its day, and how long it is, in whole hours."""

    offset_hours: int = WINDOW_OFFSET_HOURS
    length_hours: int = WINDOW_LENGTH_HOURS

    def bounds(self, file_name: str) -> tuple[str, str] | None:
        """The first hour of a file's window and the one after its last; none if the name gives no date."""
        day = file_name.split(".")[0]
        try:
            start = dt.datetime.strptime(day, "%Y-%m-%d") + dt.timedelta(hours=self.offset_hours)
        except ValueError:
            return None
        return (str(start), str(start + dt.timedelta(hours=self.length_hours))) if len(day) == 10 and day.isascii() else None


@dataclass(frozen=True)
class LoadTargets:
    """Where a load writes: the report table, the audit table and the reject table."""

    store: str
    audit: str
    rejects: str


@dataclass(frozen=True)
class StoreOps:
    """How a load reads, appends to and counts in the report table.

    The default works on Parquet folders; a database target supplies its own.  ``window_counts`` takes the
    first hour of each file's window and the hour after its last, as text.  ``append_audit`` takes rows of
    run_date, file_name, metric and value, in order, and the next free id if the caller knows it; it returns
    the next one.
    """

    read: Callable[[SparkSession, str], DataFrame]
    append: Callable[[DataFrame, str], None]
    window_counts: Callable[[SparkSession, str, dict[str, tuple[str, str]]], dict[str, int]]
    append_audit: Callable[[SparkSession, list[tuple], str, int | None], int | None]


def _parquet_window_counts(spark: SparkSession, store: str, bounds: dict[str, tuple[str, str]]) -> dict[str, int]:
    date = F.col("report_date")
    near = (date >= min(lo for lo, _ in bounds.values())[:10]) & (date <= max(hi for _, hi in bounds.values())[:10])
    hours = windows.hourly_counts(sinks.read_store(spark, store).where(near | date.isNull()))
    return windows.counts_within(hours, bounds)


PARQUET = StoreOps(
    read=sinks.read_store,
    append=sinks.append_reports,
    window_counts=_parquet_window_counts,
    append_audit=sinks.append_audit_rows,
)


def _now() -> dt.datetime:
    return dt.datetime.now()


def load_files(
    spark: SparkSession,
    landing_root: str,
    targets: LoadTargets,
    *,
    landing: str = LANDING_DIR,
    attempt: Callable[[DataFrame], DataFrame] | None = None,
    run_folder: str | None = None,
    window: Window = Window(),
    null_text: str | None = None,
    **options,
) -> DataFrame:
    """Load the listed daily files and reconcile each; returns one row per listed file.

    ``attempt`` narrows the files to load: it receives the valid service windows
    (``file_name``, ``service_day``, ...) and returns those to attempt.  Files with an
    invalid name are always reported (status ``invalid_name``) and never loaded.
    Cells that hold ``null_text`` are read as null.

    Result columns: file_name, status, attempted, rows_read, rows_written, reconciled,
    inserted (new rows stored from the file).
    """
    folder = run_folder or session.new_run_folder(spark, "load")
    uris = {r["file_name"]: r["uri"] for r in discover_files(spark, landing_root, landing).collect()}
    if attempt is not None:
        wins = windows.service_windows(spark.createDataFrame([(n,) for n in uris], "file_name string"), window.offset_hours, window.length_hours)
        chosen = {r[0] for r in attempt(windows.valid_windows(wins)).select("file_name").collect()}
        # Files with an invalid name are refused by a load of everything; a narrowed load leaves them alone.
        uris = {name: uri for name, uri in uris.items() if name in chosen}
    rows = parse_files(spark, list(uris.values()), null_text)
    outcome = load_rows(spark, rows, list(uris), targets, folder=folder, window=window, **options)
    if run_folder is None:
        session.remove_own_folder(spark, folder)
    return outcome_table(spark, outcome)


@dataclass
class FileOutcome:
    """What became of one file."""

    file_name: str
    valid: bool
    rows_read: int = 0
    inserted: int = 0
    rows_written: int | None = None

    @property
    def status(self) -> str:
        return "invalid_name" if not self.valid else "processed" if self.rows_read == self.rows_written else "pending"


def outcome_table(spark: SparkSession, outcomes: list[FileOutcome]) -> DataFrame:
    schema = "file_name string, status string, attempted boolean, rows_read bigint, rows_written bigint, reconciled boolean, inserted bigint"
    rows = [(o.file_name, o.status, o.valid, o.rows_read, o.rows_written, o.status == "processed", o.inserted) for o in outcomes]
    return spark.createDataFrame(rows, schema)


def load_rows(
    spark: SparkSession,
    rows: DataFrame,
    names: list[str],
    targets: LoadTargets,
    *,
    clock: Clock = _now,
    ops: StoreOps = PARQUET,
    folder: str,
    window: Window = Window(),
    rejects_epoch: int | None = None,
    count_inserted: bool = True,
    loaded_before: bool = False,
) -> list[FileOutcome]:
    """Load parsed lines, as ``parse_files`` gives them, of the files called ``names``.

    Facts about whole files, a few numbers each, are held on the driver; rows never are.  With
    ``rejects_epoch`` the refused rows replace that epoch's part of the reject table, so
    a replayed micro-batch writes them once.  Without ``count_inserted`` the new rows go to the report table
    directly, and how many there were isn't known.  ``loaded_before`` says that the table probably holds every key
    already; then keys alone are compared first, and whole rows are only shuffled if one of them is new.
    """
    run_date = clock()
    bounds = {n: b for n in names if (b := window.bounds(n))}
    outcomes = {n: FileOutcome(n, n in bounds) for n in names}
    loaded = {n: o for n, o in outcomes.items() if o.valid}
    reason = F.when(~F.col("header_ok"), F.lit("bad_header")).otherwise(F.col("reject_reason"))
    conformed = conform.conform_rows(rows).withColumn("reject_reason", reason)
    staged = session.stage_table(conformed.select("file_name", *FEED_COLUMNS, *REJECT_TEXTS, "reject_reason", "header_line"), folder, "batch")

    accepted = F.col("reject_reason").isNull() & ~F.col("header_line")
    facts = staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("header_line").alias("like_header"), F.count_if(accepted).alias("accepted"),
        F.collect_set(F.when(accepted, F.substring("time_received", 1, 10))).alias("dates"),
    )
    dates, refused, repeated = set(), 0, False
    for name, lines, like_header, good, days in facts.collect():
        outcomes[name].rows_read = lines - 1  # less the header
        refused += lines - 1 - (good if name in loaded else 0)
        dates |= set(days) if name in loaded else set()
        repeated |= like_header > 1
    if refused:
        bad = conform.refused_rows(without_headers(staged, repeated), [n for n in names if n not in loaded])
        if rejects_epoch is None:
            sinks.append_rejects(bad, targets.rejects, run_date)
        else:
            sinks.replace_epoch_rejects(bad, targets.rejects, run_date, rejects_epoch)
    if not loaded:
        return list(outcomes.values())

    def record(finished: bool, next_id: int | None = None) -> int | None:
        now = clock()
        rows = [
            (run_date, o.file_name, metric, value)
            for o in sorted(loaded.values(), key=lambda o: o.file_name)
            for metric, value in zip(AUDIT_METRICS[2 * finished :], (str(o.rows_written if finished else o.rows_read), audit.clock_text(now)))
        ]
        return ops.append_audit(spark, rows, targets.audit, next_id)

    next_id = record(finished=False)
    if dates:
        batch = staged.where(accepted & F.col("file_name").isin(list(loaded)))
        # A stored row without a date label may hold any key.
        stored = ops.read(spark, targets.store).where(F.col("report_date").isin(sorted(dates)) | F.col("report_date").isNull())
        if not (loaded_before and keys.new_keys(batch, stored).isEmpty()):
            fresh = keys.new_rows(keys.dedupe_by_key(batch), stored)
            if count_inserted:
                fresh = session.stage_table(fresh, folder, "new_rows")
                for name, n in fresh.groupBy("file_name").count().collect():
                    outcomes[name].inserted = n
            ops.append(fresh.select(*REPORT_COLUMNS), targets.store)
    for name, n in ops.window_counts(spark, targets.store, bounds).items():
        outcomes[name].rows_written = n
    record(True, next_id)
    return list(outcomes.values())


def batch_load_reports(spark: SparkSession, landing_root: str, targets: LoadTargets, **kw) -> DataFrame:
    """Load every listed daily file and report per file whether it is stored in full."""
    return load_files(spark, landing_root, targets, **{"count_inserted": False} | kw).select(
        "file_name", "status", "rows_read", "rows_written", "reconciled"
    )


def load_date_range(
    spark: SparkSession, landing_root: str, targets: LoadTargets, lo: dt.date, hi: dt.date, **kw
) -> DataFrame:
    """Backfill: load only listed files whose service day lies in ``[lo, hi]``."""

    def in_range(valid: DataFrame) -> DataFrame:
        return valid.where((F.col("service_day") >= F.lit(lo)) & (F.col("service_day") <= F.lit(hi)))

    result = load_files(spark, landing_root, targets, attempt=in_range, **kw)
    return result.where("attempted").select("file_name", "status", "rows_read", "rows_written", "reconciled")


def reload_files(spark: SparkSession, landing_root: str, targets: LoadTargets, **kw) -> DataFrame:
    """Load the same files twice; the second load must add nothing and give the same counts."""
    first = load_files(spark, landing_root, targets, **kw)
    second = load_files(spark, landing_root, targets, loaded_before=True, **kw)
    a = first.select(
        "file_name",
        F.col("inserted").alias("inserted_first"),
        F.col("rows_written").alias("written_first"),
    )
    b = second.select(
        "file_name",
        F.col("inserted").alias("inserted_second"),
        F.col("rows_written").alias("written_second"),
    )
    return a.join(b, "file_name", "full").select(
        "file_name", "inserted_first", "inserted_second", "written_first", "written_second"
    )


def _file_windows(spark: SparkSession, landing_root: str, landing: str) -> DataFrame:
    return windows.service_windows(discover_files(spark, landing_root, landing).select("file_name"))


def polling_passes(
    spark: SparkSession,
    landing_root: str,
    targets: LoadTargets,
    max_passes: int = 5,
    landing: str = LANDING_DIR,
    **kw,
) -> DataFrame:
    """Repeat the load over files not yet processed, ``max_passes`` times, busy or idle.

    Each pass attempts every listed, valid-named file whose latest attempt did not
    reconcile.  The loop runs on the driver, one load job per pass; the number of passes
    is the parameter, not the number of files.
    """
    last = None
    for done_before in range(max_passes):
        done = audit.latest_attempts(audit.attempts(sinks.read_audit(spark, targets.audit))).where(
            "last_reconciled"
        ).select("file_name")

        def pending(valid: DataFrame, done=done) -> DataFrame:
            return valid.join(done, "file_name", "left_anti")

        options = {"count_inserted": False, "loaded_before": done_before > 0} | kw
        result = load_files(spark, landing_root, targets, landing=landing, attempt=pending, **options).where("attempted")
        result = result.select("file_name", "rows_read", "rows_written")
        last = result if last is None else last.join(result, "file_name", "left_anti").unionByName(result)
        last = session.small_table(last)
    att = audit.attempts(sinks.read_audit(spark, targets.audit))
    status = audit.file_status(_file_windows(spark, landing_root, landing), att, max_attempts=max_passes)
    return status.join(last, "file_name", "left").select(
        "file_name",
        F.col("attempts").cast("int").alias("attempts"),
        "status",
        "rows_read",
        "rows_written",
    )


def retry_pending_files(
    spark: SparkSession,
    landing_root: str,
    targets: LoadTargets,
    max_attempts: int = 5,
    landing: str = LANDING_DIR,
    **kw,
) -> DataFrame:
    """Load only the listed files still pending by the audit history; report status before and after."""
    wins = _file_windows(spark, landing_root, landing)
    prior_att = audit.attempts(sinks.read_audit(spark, targets.audit))
    prior = audit.file_status(
        wins.withColumn("valid", F.lit(True)), prior_att, max_attempts=max_attempts
    ).select("file_name", F.col("status").alias("prior_status"))
    prior = session.small_table(prior)
    pending_names = prior.where(F.col("prior_status") == "pending").select("file_name")

    def pending(valid: DataFrame) -> DataFrame:
        return valid.join(pending_names, "file_name", "left_semi")

    result = load_files(spark, landing_root, targets, landing=landing, attempt=pending, **{"count_inserted": False} | kw)
    after = audit.file_status(
        wins, audit.attempts(sinks.read_audit(spark, targets.audit)), max_attempts=max_attempts
    ).select("file_name", "status")
    tried = result.where("attempted").select("file_name", "rows_read", "rows_written", "reconciled")
    return (
        prior.join(wins.select("file_name"), "file_name")
        .join(tried, "file_name", "left")
        .join(after, "file_name", "left")
        .select(
            "file_name",
            "prior_status",
            F.col("rows_written").isNotNull().alias("attempted"),
            "rows_read",
            "rows_written",
            "reconciled",
            "status",
        )
    )
