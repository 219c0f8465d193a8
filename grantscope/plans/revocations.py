"""Job that applies the revocation decisions from an access review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.operators import revocations
from grantscope.operators.entitlements import get_normalized_group_rights
from grantscope.sources.estate import Estate
from grantscope.sources.exports import scan_list
from grantscope.sources.versioned import save
from grantscope.workspace import materialize, resolve_output_dir


def revoke(estate: Estate, decisions_df: DataFrame, folder: str) -> DataFrame:
    """Write the ``removed_memberships`` and the next ``memberships``, and return the losses."""
    revoked_df = materialize(revocations.get_revoked_entitlements(decisions_df))
    # Removing members does not change group rights, so compute them only once.
    group_rights_df = materialize(
        get_normalized_group_rights(estate).drop("project_id", "project", "group_name")
    )
    grants_before_df = materialize(
        revocations.get_affected_user_grants(estate, revoked_df, group_rights_df)
    )
    removed_df = save(
        revocations.find_memberships_to_remove(grants_before_df, revoked_df),
        f"{folder}/removed_memberships",
    )
    remaining_df = revocations.remove_memberships(estate.memberships, removed_df)
    updated_estate = estate.replace(
        memberships=save(remaining_df, f"{folder}/memberships")
    )
    return revocations.find_access_losses(
        grants_before_df,
        revocations.get_affected_user_grants(
            updated_estate, revoked_df, group_rights_df
        ),
        revoked_df,
    )


def apply_revocations(
    spark: SparkSession, data_dir: str, revoked: str, output_dir: str | None = None
) -> DataFrame:
    """Remove the memberships that grant revoked entitlements and return all lost rights.

    ``revoked`` is the path to a list of ``broker``, ``project`` and ``username`` rows; duplicates
    and unknown entries are ignored. Removing a membership also removes access to the group's other
    projects, and may remove the execute access that rights from the remaining groups require.
    """
    decisions_df = scan_list(spark, revoked, ["broker", "project", "username"])
    folder = resolve_output_dir(spark, output_dir, "apply_revocations")
    return revoke(Estate.load(spark, data_dir), decisions_df, folder)
