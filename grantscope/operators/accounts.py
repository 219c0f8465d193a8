"""Reconcile accounts with the company directory.

Source tables are never modified: each step returns a list of changes or an updated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions.text import is_flag_set
from grantscope.operators.members import filter_enabled_accounts
from grantscope.operators.skew import flag_matches, select_distinct_keys
from grantscope.sources.schemas import ACCOUNT_KEY, InputError

DISABLE, PURGE = "disable", "purge"
ACCOUNT_IDENTITY_COLUMNS = [*ACCOUNT_KEY, "username", "realname"]


def require_directory(directory: DataFrame) -> None:
    """Reject an empty directory export, which would mark every external account as an orphan."""
    if directory.filter("account != ''").isEmpty():
        raise InputError("The directory has no accounts")


def build_attestation(accounts: DataFrame) -> DataFrame:
    """Return the enabled accounts as stored, for sign-off."""
    return filter_enabled_accounts(accounts).select(
        "broker", "realname", "username", "is_external", "is_disabled"
    )


def find_orphan_accounts(
    accounts: DataFrame, directory: DataFrame, config: ReviewConfig
) -> DataFrame:
    """Return enabled external accounts whose login, as is or lowercased, is not in the directory.

    Service accounts are looked up by alias. ``accounts`` may be a streaming DataFrame.
    """
    username = F.col("username")
    aliases = [
        F.when(F.lower(username) == name.lower(), name)
        for name in config.account_aliases
    ]
    login = F.coalesce(*aliases, username)
    directory_logins = select_distinct_keys(directory, F.col("account").alias("known"))
    return (
        filter_enabled_accounts(accounts)
        .filter("is_external = 'Y'")
        .join(directory_logins, login == F.col("known"), "left_anti")
        .join(directory_logins, F.lower(login) == F.col("known"), "left_anti")
    )


def flag_for_disabling(
    accounts: DataFrame, directory: DataFrame, config: ReviewConfig
) -> DataFrame:
    """Add ``to_disable``, set for all enabled accounts with an orphan's broker and lowercased name."""
    login_key = (F.col("broker"), F.lower("username"))
    orphans = find_orphan_accounts(accounts, directory, config).select(*login_key)
    is_enabled = F.col("is_disabled").eqNullSafe("N")
    flagged = flag_matches(accounts, "to_disable", orphans, *login_key)
    return flagged.withColumn("to_disable", F.col("to_disable") & is_enabled)


def find_accounts_to_disable(
    accounts: DataFrame, directory: DataFrame, config: ReviewConfig
) -> DataFrame:
    """Return the accounts that reconciliation would disable, in their current state."""
    return (
        flag_for_disabling(accounts, directory, config)
        .filter("to_disable")
        .drop("to_disable")
    )


def disable_orphans(
    accounts: DataFrame, directory: DataFrame, config: ReviewConfig
) -> DataFrame:
    """Return all accounts after reconciliation; ``to_disable`` marks the newly disabled ones."""
    is_disabled = F.when(F.col("to_disable"), "Y").otherwise(F.col("is_disabled"))
    return flag_for_disabling(accounts, directory, config).withColumn(
        "is_disabled", is_disabled
    )


def is_purgeable() -> Column:
    """Check whether an account is external and disabled, regardless of when it was disabled."""
    return is_flag_set("is_external") & is_flag_set("is_disabled")


def build_account_actions(reconciled: DataFrame, purge: bool) -> DataFrame:
    """Return one row per account and ``action`` taken, given the output of ``disable_orphans``."""
    actions = F.array(
        F.when(F.col("to_disable"), DISABLE),
        F.when(F.lit(purge) & is_purgeable(), PURGE),
    )
    return reconciled.select(
        *ACCOUNT_IDENTITY_COLUMNS, F.explode(actions).alias("action")
    ).filter(F.col("action").isNotNull())


def apply_account_actions(reconciled: DataFrame, purge: bool) -> DataFrame:
    """Return the accounts table after the actions listed by ``build_account_actions``."""
    accounts = reconciled.drop("to_disable")
    return accounts.filter(~is_purgeable()) if purge else accounts
