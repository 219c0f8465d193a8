"""Jobs that resolve users' effective access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions import rules as R
from grantscope.operators import entitlements, members, owners
from grantscope.operators.grants import list_grants
from grantscope.plans.outputs import write_listing
from grantscope.sources.estate import Estate
from grantscope.sources.versioned import save
from grantscope.workspace import materialize, resolve_output_dir


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every group with its enabled members."""
    return members.get_group_members(Estate.load(spark, data_dir))


def execute_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts that may run processes because they have execute access on some project."""
    return members.execute_gate(Estate.load(spark, data_dir))


def system_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rights granted on every project by the administrator group and broker-wide flags."""
    return list_grants(Estate.load(spark, data_dir), R.SYSTEM_RULES)


def project_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rights granted by access entries on projects and states."""
    return list_grants(Estate.load(spark, data_dir), R.ENTRY_RULES)


def process_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List READ, UPDATE, PROMOTE and UDP rights derived from the processes a group may run."""
    return list_grants(Estate.load(spark, data_dir), R.PLAIN_PROCESS_RULES)


def checkout_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List READ and UPDATE rights derived from check-out processes and their modes."""
    return list_grants(Estate.load(spark, data_dir), R.CHECKOUT_RULES)


def approval_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List APPROVE rights of users who may run an approve process and are on its approver list."""
    return list_grants(Estate.load(spark, data_dir), [R.APPROVE])


def _write_extract(
    estate: Estate, output_dir: str, pattern: str, by_state: bool
) -> DataFrame:
    grants = list_grants(estate, pattern=pattern, by_state=by_state, ordered=True)
    extract = grants.select(F.lit(estate.config.application).alias("app"), "*")
    return save(extract, f"{output_dir}/grants")


def effective_grants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = "%",
) -> DataFrame:
    """List each user's rights on each project, by rule and granting group.

    Writes the sorted extract to ``grants``. ``pattern`` is a LIKE pattern for project names.
    """
    job_dir = resolve_output_dir(spark, output_dir, "effective_grants")
    return _write_extract(
        Estate.load(spark, data_dir), job_dir, pattern, by_state=False
    )


def effective_grants_by_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = "%",
) -> DataFrame:
    """List each user's rights in each lifecycle state, by rule and granting group.

    Writes the sorted extract to ``grants``. ``pattern`` is a LIKE pattern for project names.
    """
    job_dir = resolve_output_dir(spark, output_dir, "effective_grants_by_state")
    return _write_extract(Estate.load(spark, data_dir), job_dir, pattern, by_state=True)


def collapse_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate grants to one row per user and project, listing rights and granting groups."""
    entitlements_df = entitlements.build_all_entitlements(Estate.load(spark, data_dir))
    return entitlements.select_published_columns(entitlements_df)


def substring_merge_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find granting groups that substring-based list merging would omit from a review."""
    entitlements_df = entitlements.build_all_entitlements(Estate.load(spark, data_dir))
    return entitlements.find_substring_merge_losses(entitlements_df)


def project_owners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the configuration administrators who may secure each project.

    Writes the sorted list to ``owners``.
    """
    job_dir = resolve_output_dir(spark, output_dir, "project_owners")
    owners_df = materialize(owners.project_owners(Estate.load(spark, data_dir)))
    write_listing(owners_df, f"{job_dir}/owners", order=owners_df.columns)
    return owners_df
