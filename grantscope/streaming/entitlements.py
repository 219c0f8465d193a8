"""Incrementally update the entitlement table from a stream of memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.rules import APPROVE, SPARE_BIT
from grantscope.operators.entitlements import (
    aggregate_entitlements,
    select_published_columns,
    get_normalized_group_rights,
    normalize_names,
)
from grantscope.operators.grants import (
    active_projects,
    expand_to_members,
    get_named_approvers,
    get_process_runners,
)
from grantscope.operators.members import (
    filter_enabled_accounts,
    get_execute_access_groups,
    find_skewed_groups,
)
from grantscope.operators.skew import KeyLookup, filter_by_keys, enable_skew_join
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import (
    ACCOUNT_KEY,
    GROUP_KEY,
    PROCESS_KEY,
    PROJECT_KEY,
    STATE_KEY,
)
from grantscope.streaming.sinks import BatchTable, RunningJob, for_each_batch
from grantscope.workspace import materialize

_TABLE_SCHEMA = (
    "broker string, project string, state_name string, username string, is_external string, "
    "realname string, access string, group_names string, project_key string, batch_id long"
)


def _get_latest_entitlements(entitlements: DataFrame) -> DataFrame:
    # Range partitioning colocates each project's rows, so their repeated strings compress well.
    key_columns = ["project_key", "broker", "username"]
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(F.desc("batch_id"))
    )
    return (
        entitlements.repartitionByRange(*key_columns)
        .withColumn("age", row_number)
        .filter("age = 1")
        .drop("age")
    )


def _get_affected_accounts(
    new_memberships: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return all accounts whose login gained a membership, since they share entitlements."""
    changed_accounts = KeyLookup(new_memberships.select(*ACCOUNT_KEY)).pick(accounts)
    return KeyLookup(changed_accounts.select("broker", "username")).pick(accounts)


def _add_execute_gate_status(
    memberships: DataFrame, accounts: DataFrame, execute_groups: DataFrame
) -> DataFrame:
    """Add account columns and ``passes_gate`` to ``memberships``, which needs an ``is_new`` column.

    When an account first gains execute access, all of its memberships are marked as new.
    """
    execute_accounts = (
        filter_by_keys(memberships, execute_groups)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("is_new").alias("just_passed"))
    )
    accounts_with_status = enable_skew_join(
        accounts.join(execute_accounts, ACCOUNT_KEY, "left")
    )
    return memberships.join(accounts_with_status, ACCOUNT_KEY).withColumns(
        {
            "passes_gate": F.col("just_passed").isNotNull(),
            "is_new": F.col("is_new") | F.col("just_passed").eqNullSafe(True),
        }
    )


class _StaticRights:
    """Rights derived from the static tables, computed once and reused across micro-batches."""

    def __init__(self, estate: Estate) -> None:
        entries_without_users = estate.access_entries.withColumn(
            "user_id", F.lit(None).cast("long")
        )
        rights = get_normalized_group_rights(
            estate.replace(access_entries=entries_without_users)
        )
        self._rights = materialize(rights.orderBy(*GROUP_KEY))
        self._approvers = get_named_approvers(estate)
        self._approvals = materialize(
            normalize_names(
                get_process_runners(estate, [APPROVE])
                .join(
                    estate.lifecycle_states.select(*STATE_KEY, "project_id"), STATE_KEY
                )
                .join(estate.user_groups.select(*GROUP_KEY, "group_name"), GROUP_KEY)
                .join(active_projects(estate.projects), PROJECT_KEY)
            ).distinct()
        )
        self._gate = materialize(
            get_execute_access_groups(estate).select(*GROUP_KEY).distinct()
        )

    def grants(
        self, memberships: DataFrame, accounts: DataFrame, account_keys: KeyLookup
    ) -> DataFrame:
        """Return the grants for ``accounts``, given their keys and all of their ``memberships``.

        Named approvers are joined to their own groups first, and only those groups are then joined
        to the approval process.
        """
        group_keys = KeyLookup(memberships.select(*GROUP_KEY))
        approver_rights = (
            account_keys.pick(self._approvers)
            .distinct()
            .join(memberships, ACCOUNT_KEY)
            .join(group_keys.pick(self._approvals), [*PROCESS_KEY, "group_id"])
            .withColumnRenamed("user_id", "named_user_id")
        )
        rights = group_keys.pick(self._rights).union(
            approver_rights.select(*self._rights.columns)
        )
        members = _add_execute_gate_status(
            memberships, accounts, group_keys.pick(self._gate)
        )
        return expand_to_members(rights, members, find_skewed_groups(memberships))


def maintain_entitlements(
    estate: Estate, job_dir: str, every: str | None = None
) -> RunningJob:
    """Update entitlements from the estate's ``memberships`` stream. All other tables are static.

    Group rights are computed once. Each micro-batch shuffles only the stored rows for the affected
    users and groups, and writes only the entitlements that its memberships contribute to. Rules
    never revoke access, so no deletes are needed.
    """
    membership_stream = estate.memberships.select(*ACCOUNT_KEY, "group_id")
    spark = membership_stream.sparkSession
    static_rights = _StaticRights(estate)
    accounts = normalize_names(filter_enabled_accounts(estate.accounts))
    memberships_table = BatchTable(
        spark, f"{job_dir}/memberships", membership_stream.schema, order=ACCOUNT_KEY
    )
    entitlements_table = BatchTable(
        spark, f"{job_dir}/entitlements", _TABLE_SCHEMA, _get_latest_entitlements
    )

    def update_entitlements(batch_df: DataFrame, batch_id: int) -> None:
        old_memberships, new_memberships = memberships_table.add_unseen(
            batch_id, batch_df
        )
        affected_accounts = _get_affected_accounts(new_memberships, accounts)
        account_keys = KeyLookup(affected_accounts.select(*ACCOUNT_KEY))
        memberships = materialize(
            account_keys.pick(old_memberships)
            .withColumn("is_new", F.lit(False))
            .union(new_memberships.withColumn("is_new", F.lit(True)))
        )
        grants = static_rights.grants(memberships, affected_accounts, account_keys)
        rules_with_new_flag = F.col("rules").bitwiseOR(
            F.when(F.col("is_new"), SPARE_BIT).otherwise(0)
        )
        changed_df = (
            aggregate_entitlements(grants.withColumn("rules", rules_with_new_flag))
            .filter(F.col("rules").bitwiseAND(SPARE_BIT) != 0)
            .drop("rules", "groups")
        )
        entitlements_table.upsert(
            batch_id, changed_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )

    query = for_each_batch(membership_stream, job_dir, update_entitlements, every)
    return RunningJob(
        query,
        lambda: select_published_columns(entitlements_table.read()),
        entitlements_table.compact,
    )
