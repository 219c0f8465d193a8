"""Project owners inferred from broker permissions, without a contact file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.text import matches_any_name
from grantscope.operators.grants import active_projects
from grantscope.operators.members import filter_enabled_accounts, find_skewed_groups
from grantscope.operators.skew import select_distinct_keys, salted_join
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import ACCOUNT_KEY, GROUP_KEY, PROJECT_KEY


def project_owners(estate: Estate) -> DataFrame:
    """Return the configuration administrators with ``can_secure`` access on each active project.

    Owner group membership is matched by login, so any account with that name on the broker counts.
    Memberships are filtered to the few administrators first to avoid expanding other groups.
    """
    accounts = estate.accounts.withColumn("username", F.lower("username"))
    owner_groups = estate.user_groups.filter(
        matches_any_name("group_name", estate.config.owner_group)
    )
    owner_memberships = estate.memberships.join(owner_groups, GROUP_KEY, "left_semi")
    admin_logins = select_distinct_keys(
        owner_memberships.join(accounts, ACCOUNT_KEY), "broker", "username"
    )
    administrators = filter_enabled_accounts(accounts).join(
        admin_logins, ["broker", "username"], "left_semi"
    )
    admin_memberships = (
        estate.memberships.join(administrators, ACCOUNT_KEY)
        .select(*GROUP_KEY, "username")
        .distinct()
        .join(estate.user_groups, GROUP_KEY, "left_semi")
    )
    secure_grants = (
        estate.entries("project")
        .filter("can_secure = 'Y'")
        .join(
            active_projects(estate.projects).filter(F.rtrim("project") != ""),
            PROJECT_KEY,
        )
        .select(*GROUP_KEY, "project")
        .distinct()
    )
    project_owners = salted_join(
        admin_memberships,
        secure_grants,
        find_skewed_groups(estate.memberships),
        "username",
    )
    return project_owners.select("broker", "project", "username").distinct()
