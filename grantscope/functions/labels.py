"""Column expressions that build campaign display labels from the review table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantscope.functions.text import UNMAPPED_MARKER, substring_before, is_unmapped

UNKNOWN = "Unknown"

# A personal login: five letters or dollar signs, then two digits.
_PERSONAL_LOGIN_PATTERN = r"\A[A-Za-z$]{5}[0-9]{2}\z"
# The product name starts after the "product=" prefix.
_PRODUCT_START = 9


def _product_name() -> Column:
    name = F.substr(F.rtrim("entitlement_attributes"), F.lit(_PRODUCT_START))
    return F.when(name == "", UNKNOWN).otherwise(name)


def short_entitlement_label() -> Column:
    """Return ``Product:P/Broker:B/Project:J``, or null if any component is null."""
    return F.concat(
        F.lit("Product:"),
        _product_name(),
        F.lit("/Broker:"),
        "broker",
        F.lit("/Project:"),
        "project",
    )


def full_entitlement_label() -> Column:
    """Return ``Product: P/Broker: B/Project: J``, omitting segments whose value is null."""
    return F.concat_ws(
        "",
        F.concat(F.lit("Product: "), _product_name()),
        F.concat(F.lit("/Broker: "), "broker"),
        F.concat(F.lit("/Project: "), "project"),
    )


def first_contact_login() -> Column:
    """Return the login from the first address in ``contact_email``, or null if there is none."""
    return F.when(
        F.col("contact_email").contains("@"), substring_before("contact_email", "@")
    )


def primary_reviewer(mail_domain: str | None = None) -> Column:
    """Return the reviewer's login or email address, or ``Unknown`` if the contact is blank."""
    reviewer = F.concat(
        first_contact_login(), F.lit(f"@{mail_domain}" if mail_domain else "")
    )
    return F.when(F.rtrim("contact_email") == "", UNKNOWN).otherwise(reviewer)


def person_id() -> Column:
    """Return ``username`` without the unmapped-user marker."""
    username = F.col("username")
    return F.when(
        is_unmapped(username), substring_before(username, UNMAPPED_MARKER)
    ).otherwise(username)


def account_label() -> Column:
    """Return the login prefixed with its account type: ``Internal``, ``User`` or ``Generic``."""
    type_prefix = (
        F.when(is_unmapped("username"), "Internal: ")
        .when(F.col("username").rlike(_PERSONAL_LOGIN_PATTERN), "User: ")
        .otherwise("Generic: ")
    )
    return F.concat(type_prefix, person_id())


def display_name() -> Column:
    """Return ``Name- (login)``, using ``first_name`` and ``last_name`` if both are non-null."""
    name = F.coalesce(
        F.when(is_unmapped("username"), account_label()),
        F.concat("first_name", F.lit(" "), "last_name"),
        F.when(F.col("username").rlike(_PERSONAL_LOGIN_PATTERN), F.col("username")),
        account_label(),
    )
    return F.concat(name, F.lit("- ("), person_id(), F.lit(")"))
