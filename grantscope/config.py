"""Organisation-specific configuration for access reviews."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.grantscope."


@dataclass(frozen=True)
class ReviewConfig:
    """Deployment settings for an access review.

    Attributes:
        application: Application name that identifies our rows in the shared review table.
        mail_domain: Domain appended to an approver's login to form an email address.
        fallback_approver: Reviewer for products that have no approver.
        fallback_address: Email address of the fallback approver.
        default_organization: Shown in campaigns for users without a company or department.
        server_prefix: Name prefix of the servers included in campaigns.
        administrator_group: Group whose members have every right except APPROVE on every project.
        owner_group: Group that an account must belong to in order to own a project.
        public_group: Built-in group that contains nearly every account.
        account_aliases: Service account names, exactly as they appear in the directory.
        max_attribute_length: Maximum length of the review table's ``user_attributes`` column.
        text_compression: Compression codec for the full entitlement text files, or ``none``.
    """

    application: str = "SCM"
    mail_domain: str = "example.org"
    fallback_approver: str = "fallback"
    fallback_address: str = "access-desk@example.org"
    default_organization: str = "Unassigned"
    server_prefix: str = "prod-"
    administrator_group: str = "Administrator"
    owner_group: str = "CM Administrator"
    public_group: str = "Public"
    account_aliases: tuple[str, ...] = ("SvcRelay",)
    max_attribute_length: int = 255
    text_compression: str = "gzip"

    @classmethod
    def from_session(cls, spark: SparkSession) -> ReviewConfig:
        """Read ``spark.grantscope.<attribute>`` settings; lists are comma-separated."""
        overrides = {}
        for field in fields(cls):
            value = spark.conf.get(SETTING_PREFIX + field.name, None)
            if value is None:
                continue
            if isinstance(field.default, tuple):
                overrides[field.name] = tuple(
                    filter(None, map(str.strip, value.split(",")))
                )
            else:
                overrides[field.name] = type(field.default)(value)
        return cls(**overrides)
