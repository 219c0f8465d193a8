"""The scheduled review pipeline: resumable stages that write to a shared run directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import feed, findings, report
from grantscope.operators.accounts import require_directory
from grantscope.operators.contact_rules import parse_registry_rules
from grantscope.plans.accounts import attest, reconcile
from grantscope.plans.outputs import log, report_metrics
from grantscope.plans.publishing import publish
from grantscope.plans.reporting import write_notice, write_report, write_retirements
from grantscope.sources import filesystem
from grantscope.sources.estate import Estate
from grantscope.sources.exports import scan_confirmations
from grantscope.sources.schemas import SCHEMAS, InputError
from grantscope.sources.versioned import VersionedFolder, save
from grantscope.workspace import resolve_output_dir

# Maps each input table that a run modifies to the output that holds its updated version.
_CARRIED_OVER_TABLES = {
    "accounts": "accounts",
    "projects": "projects",
    "stored_feed": "review_table",
}


class Mode(Enum):
    """The operation that a run performs."""

    RECONCILE = "reconcile"
    PURGE = "purge"
    ATTEST = "attest"
    REPORT = "report"

    @classmethod
    def chosen_by(
        cls, report: bool = False, attest: bool = False, purge: bool = False
    ) -> Mode:
        """Resolve the mode from flags: report overrides attest, which overrides purge."""
        flags = {cls.REPORT: report, cls.ATTEST: attest, cls.PURGE: purge}
        return next((mode for mode, enabled in flags.items() if enabled), cls.RECONCILE)

    @property
    def inputs(self) -> set[str]:
        """The tables that the mode reads."""
        if self is Mode.REPORT:
            return SCHEMAS.keys() - {"employees"}
        return (
            {"accounts"} if self is Mode.ATTEST else {"accounts", "directory_accounts"}
        )


class ReviewRun:
    """A resumable run over immutable input tables.

    Each stage reads only the inputs and earlier stages' outputs, then writes a completion marker
    to ``finished/``. Rerunning with the same directory skips completed stages, retries the
    interrupted one, and produces the same tables as an uninterrupted run.

    ``confirmed`` is the path to the list of deactivations that the brokers have applied. An
    end-of-life project missing from that list stays active and under review. By default, all
    deactivations are treated as confirmed.
    """

    def __init__(
        self,
        spark: SparkSession,
        estate: Estate,
        run_dir: str,
        confirmed: str | None = None,
    ) -> None:
        self.spark = spark
        self.estate = estate
        self.run_dir = run_dir.rstrip("/")
        self._confirmed = scan_confirmations(spark, confirmed)

    def output(self, name: str) -> DataFrame:
        """Read one of this run's output tables."""
        return VersionedFolder(self.spark, f"{self.run_dir}/{name}").read()

    def is_finished(self, stage: str) -> bool:
        """Return whether ``stage`` has completed."""
        return filesystem.exists(self.spark, f"{self.run_dir}/finished/{stage}")

    def _stage(self, name: str, work: Callable[[], object]) -> None:
        if self.is_finished(name):
            log.info("Stage %s is already finished", name)
            return
        log.info("Stage %s starts", name)
        work()
        filesystem.touch(self.spark, f"{self.run_dir}/finished/{name}")

    def run(self, modes: Sequence[Mode], per_family: bool = False) -> None:
        """Validate the inputs of all ``modes`` before writing anything, then run each in order."""
        inputs = sorted(set().union(*(mode.inputs for mode in modes)))
        self.estate.require(*inputs)
        if "directory_accounts" in inputs:
            require_directory(self.estate.directory_accounts)
        for mode in modes:
            if mode is Mode.REPORT:
                self.report(per_family)
            elif mode is Mode.ATTEST:
                self._stage(
                    mode.value, lambda: attest(self._current_estate(), self.run_dir)
                )
            else:
                self._reconcile(mode)

    def _reconcile(self, mode: Mode) -> None:
        self._stage(
            mode.value, lambda: reconcile(self.estate, self.run_dir, mode is Mode.PURGE)
        )

    def _current_estate(self) -> Estate:
        """Return the input tables, using this run's reconciled accounts if available."""
        if self.is_finished(Mode.RECONCILE.value) or self.is_finished(Mode.PURGE.value):
            return self.estate.replace(accounts=self.output("accounts"))
        return self.estate

    def _work_out_entitlements(self, estate: Estate) -> None:
        projects = report.build_reviewed_projects(estate, self._confirmed)
        entitlements = report.reviewed_entitlements(estate, projects)
        entitlements = save(entitlements, f"{self.run_dir}/entitlements")
        reported_projects = entitlements.select(
            *findings.REPORTED_PROJECT_COLUMNS
        ).distinct()
        save(reported_projects, f"{self.run_dir}/reported_projects")

    def report(self, per_family: bool = False) -> None:
        """Run the stages of the report mode."""
        estate = self._current_estate()
        run_dir = self.run_dir
        self._stage("entitlements", lambda: self._work_out_entitlements(estate))
        entitlements = self.output("entitlements")
        reported_projects = self.output("reported_projects")
        new_feed = feed.feed_rows(entitlements, estate.brokers, estate.config)
        self._stage(
            "retire", lambda: write_retirements(estate, reported_projects, run_dir)
        )
        self._stage(
            "report", lambda: write_report(estate, entitlements, run_dir, per_family)
        )
        self._stage("publish", lambda: publish(estate, new_feed, run_dir))
        self._stage("notify", lambda: self._notify(reported_projects))

    def _notify(self, reported_projects: DataFrame) -> None:
        """Write the notice only if none exists, since an existing one may already have been sent."""
        if not VersionedFolder(self.spark, f"{self.run_dir}/outbox").latest():
            rules = parse_registry_rules(self.estate.contact_lines, self.estate.config)
            findings_df = save(
                findings.build_all_findings(rules, reported_projects),
                f"{self.run_dir}/findings",
            )
            write_notice(
                findings.build_digest_parts(findings_df, self.estate.config),
                self.run_dir,
            )

    def counts(self) -> DataFrame:
        """Return metrics for every listed broker, once reconciliation and reporting have run."""
        retired_by_broker = self.output("retired_projects").groupBy("broker")
        counts = self.estate.brokers.select("broker")
        for stage_counts in (
            self.output("account_counts"),
            retired_by_broker.agg(F.count("*").alias("projects_retired")),
            self.output("report_counts"),
            self.output("feed_counts"),
        ):
            counts = counts.join(stage_counts, "broker", "left")
        return counts.fillna(0)


class ReviewSeries:
    """A sequence of runs in one directory, each starting from the previous run's output tables.

    A run is only complete once its counts are appended to the ``ledger``. Until then, the next
    call resumes it, starting from the same previous run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self.ledger = VersionedFolder(spark, f"{self._folder}/ledger")

    def run_dir(self, run_no: int) -> str:
        """Return the output directory of a run."""
        return f"{self._folder}/run-{run_no:06d}"

    def _left_by(self, run_no: int, table: str) -> DataFrame:
        folder = VersionedFolder(
            self._spark, f"{self.run_dir(run_no)}/{_CARRIED_OVER_TABLES[table]}"
        )
        if not folder.latest():
            raise InputError(f"{folder.path} is gone, and the next run needs it")
        return folder.read(SCHEMAS[table])

    def run_next(
        self, estate: Estate, confirmed: str | None = None, per_family: bool = False
    ) -> None:
        """Purge and report. After the first run, ``estate`` supplies only the unchanged tables."""
        last_run_no = self.ledger.latest()
        if last_run_no:
            estate = estate.replace(
                **{
                    table: self._left_by(last_run_no, table)
                    for table in _CARRIED_OVER_TABLES
                }
            )
        run = ReviewRun(self._spark, estate, self.run_dir(last_run_no + 1), confirmed)
        run.run([Mode.PURGE, Mode.REPORT], per_family)
        counts = run.counts().select(F.lit(last_run_no + 1).alias("run_no"), "*")
        self.ledger.write(counts, "append", number=last_run_no + 1)


def review_cycle_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_family: bool = False,
    confirmed: str | None = None,
) -> DataFrame:
    """Run the full cycle: purge accounts, then report, retire, publish and notify.

    Returns and writes ``run_counts`` per broker. Pass the same ``output_dir`` to resume a run.
    """
    run_dir = resolve_output_dir(spark, output_dir, "review_cycle_run")
    run = ReviewRun(spark, Estate.load(spark, data_dir), run_dir, confirmed)
    run.run([Mode.PURGE, Mode.REPORT], per_family)
    return report_metrics(
        run.counts().drop("projects_retired"), f"{run_dir}/run_counts"
    )


def next_review_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_family: bool = False,
    confirmed: str | None = None,
) -> DataFrame:
    """Run the full cycle using the previous run's accounts, projects and review table.

    Pass the same ``output_dir`` every time. Returns the ledger of counts for all completed runs.
    """
    series = ReviewSeries(
        spark, resolve_output_dir(spark, output_dir, "next_review_run")
    )
    series.run_next(Estate.load(spark, data_dir), confirmed, per_family)
    return series.ledger.read()


def settle_retirements(
    spark: SparkSession, data_dir: str, confirmed: str, output_dir: str | None = None
) -> DataFrame:
    """Report and publish, retiring only the end-of-life projects whose deactivation is confirmed.

    ``confirmed`` is the path to a list of their ``broker`` and ``project`` values. The others stay
    active and under review. Writes the report mode outputs and returns one row per project due
    for retirement.
    """
    estate = Estate.load(spark, data_dir).require(*sorted(Mode.REPORT.inputs))
    run_dir = resolve_output_dir(spark, output_dir, "settle_retirements")
    run = ReviewRun(spark, estate, run_dir, confirmed)
    run.report()
    return feed.settlements(run.output("entitlements"), estate.brokers, estate.config)
