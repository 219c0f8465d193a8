"""One job per grant rule, to trace a right to its source. For APPROVE see ``approval_grants``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.functions import rules as R
from grantscope.operators.grants import list_grants
from grantscope.sources.estate import Estate


def grant_administrator(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the seven rights granted on every project to members of the administrator group."""
    return list_grants(Estate.load(spark, data_dir), [R.ADMINISTRATOR])


def grant_global_secure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SECURE grants on every project for groups with broker-wide secure access."""
    return list_grants(Estate.load(spark, data_dir), [R.GLOBAL_SECURE])


def grant_global_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ADMIN grants on every project for groups that administer projects or users."""
    return list_grants(Estate.load(spark, data_dir), [R.GLOBAL_ADMIN])


def grant_global_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """List broker-wide VIEW grants for groups that can view all projects or administer users."""
    return list_grants(Estate.load(spark, data_dir), [R.GLOBAL_VIEW])


def grant_project_secure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SECURE grants for groups with secure access on a project."""
    return list_grants(Estate.load(spark, data_dir), [R.PROJECT_SECURE])


def grant_project_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ADMIN grants for groups with update access on a project."""
    return list_grants(Estate.load(spark, data_dir), [R.PROJECT_ADMIN])


def grant_project_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """List VIEW grants for groups with any access on a project."""
    return list_grants(Estate.load(spark, data_dir), [R.PROJECT_VIEW])


def grant_state_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ADMIN grants for groups that can modify one of a project's states."""
    return list_grants(Estate.load(spark, data_dir), [R.STATE_ADMIN])


def grant_process_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """List READ grants for users who can compare views or list versions."""
    return list_grants(Estate.load(spark, data_dir), [R.PROCESS_READ])


def grant_checkout_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """List READ grants for users who can run a read-only checkout."""
    return list_grants(Estate.load(spark, data_dir), [R.CHECKOUT_READ])


def grant_process_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """List UPDATE grants from processes that modify versions, packages, items or paths."""
    return list_grants(Estate.load(spark, data_dir), [R.PROCESS_UPDATE])


def grant_checkout_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """List UPDATE grants for users who can run a checkout that updates or cannot reserve."""
    return list_grants(Estate.load(spark, data_dir), [R.CHECKOUT_UPDATE])


def grant_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """List PROMOTE grants for users who can promote work to the next state."""
    return list_grants(Estate.load(spark, data_dir), [R.PROMOTE])


def grant_udp(spark: SparkSession, data_dir: str) -> DataFrame:
    """List UDP grants for users who can run user-defined or notification processes."""
    return list_grants(Estate.load(spark, data_dir), [R.USER_DEFINED])
