"""Jobs that reconcile accounts with the company directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.operators import accounts, identity, summaries
from grantscope.plans.outputs import report_metrics, write_listing
from grantscope.sources.estate import Estate
from grantscope.sources.versioned import save
from grantscope.workspace import materialize, resolve_output_dir


def reconcile(estate: Estate, output_dir: str, purge: bool) -> DataFrame:
    """Write ``account_actions``, the updated ``accounts`` table and ``account_counts``."""
    accounts.require_directory(estate.directory_accounts)
    reconciled_df = materialize(
        accounts.disable_orphans(
            estate.accounts, estate.directory_accounts, estate.config
        )
    )
    actions = save(
        accounts.build_account_actions(reconciled_df, purge),
        f"{output_dir}/account_actions",
    )
    save(accounts.apply_account_actions(reconciled_df, purge), f"{output_dir}/accounts")
    counts = actions.groupBy("broker").agg(
        F.count_if(F.col("action") == accounts.DISABLE).alias("accounts_disabled"),
        F.count_if(F.col("action") == accounts.PURGE).alias("accounts_purged"),
    )
    report_metrics(counts, f"{output_dir}/account_counts")
    return actions


def attest(estate: Estate, output_dir: str) -> DataFrame:
    """Write the enabled accounts to ``attestation``, sorted by broker and username."""
    attestation = accounts.build_attestation(estate.accounts)
    write_listing(
        attestation, f"{output_dir}/attestation", order=["broker", "username"]
    )
    return attestation


def reconcile_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Disable external accounts whose users are no longer in the directory.

    Returns the actions and writes them along with the updated accounts table.
    """
    job_dir = resolve_output_dir(spark, output_dir, "reconcile_accounts")
    return reconcile(Estate.load(spark, data_dir), job_dir, purge=False)


def reconcile_and_purge_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Disable leavers' accounts, then purge all disabled external accounts.

    Returns the actions and writes them along with the updated accounts table.
    """
    job_dir = resolve_output_dir(spark, output_dir, "reconcile_and_purge_accounts")
    return reconcile(Estate.load(spark, data_dir), job_dir, purge=True)


def account_attestation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each broker's enabled accounts for sign-off.

    Writes the sorted listing to ``attestation``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "account_attestation")
    return attest(Estate.load(spark, data_dir), job_dir)


def orphan_identity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan accounts that likely belong to a current employee with a different username."""
    estate = Estate.load(spark, data_dir)
    directory = estate.directory_accounts
    orphans = accounts.find_accounts_to_disable(
        estate.accounts, directory, estate.config
    )
    return identity.match_employees(orphans, estate.employees, directory)


def leaver_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each leaver's remaining access so the riskiest accounts can be closed first."""
    return summaries.leaver_exposure(Estate.load(spark, data_dir))
