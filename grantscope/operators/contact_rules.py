"""Parse the two manually maintained ownership files into ordered rules.

Both produce the same schema: ``rule_order``, ``broker_family``, ``prefix`` (null for a default
rule), ``product``, ``status``, ``approvers``, ``releases`` and ``uses_fallback``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions.text import (
    substring_after,
    substring_before,
    broker_family,
    joined,
    null_to_empty,
    trimmed,
    split_trimmed_tokens,
)

ACTIVE = "active"
EXEMPT = "exempt"
INACTIVE = "inactive"
UNASSIGNED = "unassigned"


@dataclass(frozen=True)
class RuleFileLayout:
    """The layout of a delimited rule file. Fields are never quoted."""

    name: str
    separator: str
    fields: tuple[str, ...]

    def _split(self, contact_lines: DataFrame) -> DataFrame:
        lines = contact_lines.filter(F.col("file_name") == self.name)
        return lines.withColumn("cells", F.split("line_text", self.separator))

    def records(self, contact_lines: DataFrame) -> DataFrame:
        """Return ``rule_order`` and the trimmed fields of lines with the expected field count."""
        return (
            self._split(contact_lines)
            .filter(F.size("cells") == len(self.fields))
            .select(
                F.col("line_no").alias("rule_order"),
                *(
                    trimmed(F.get("cells", i)).alias(name)
                    for i, name in enumerate(self.fields)
                ),
            )
        )

    def rejected_lines(self, contact_lines: DataFrame) -> DataFrame:
        """Return the non-blank lines that have too few or too many fields."""
        return (
            self._split(contact_lines)
            .filter(
                (F.size("cells") != len(self.fields)) & (trimmed("line_text") != "")
            )
            .select(
                "file_name",
                "line_no",
                "line_text",
                F.size("cells").alias("field_count"),
            )
        )


REGISTRY_LAYOUT = RuleFileLayout(
    "registry.tsv", "\t", ("product", "location", "approver", "active", "release")
)
MAPPING_LAYOUT = RuleFileLayout(
    "mapping.csv", ",", ("broker", "pattern", "owner", "status")
)


def _parse_prefix(pattern: Column) -> Column:
    """Strip every ``*`` (it is not a wildcard). An empty pattern yields null, a default rule."""
    return F.when(pattern != "", F.replace(pattern, F.lit("*"), F.lit("")))


def _parse_location(location: Column) -> Column:
    """Parse a location like ``depot1/A*,B*;depot7`` into distinct (family, prefix) pairs."""

    def parse_entry(entry: Column) -> Column:
        family = trimmed(substring_before(entry, "/")).alias("broker_family")
        patterns = F.split(null_to_empty(substring_after(entry, "/")), ",")
        return F.transform(
            patterns,
            lambda pattern: F.struct(
                family, _parse_prefix(trimmed(pattern)).alias("prefix")
            ),
        )

    return F.array_distinct(F.flatten(F.transform(F.split(location, ";"), parse_entry)))


def _with_fallback_approver(rules: DataFrame, config: ReviewConfig) -> DataFrame:
    uses_fallback = (F.col("status") != INACTIVE) & (F.col("approvers") == "")
    approvers = F.when(uses_fallback, config.fallback_approver).otherwise(
        F.col("approvers")
    )
    return rules.select(
        "rule_order",
        "broker_family",
        "prefix",
        "product",
        "status",
        approvers.alias("approvers"),
        "releases",
        uses_fallback.alias("uses_fallback"),
    )


def parse_registry_rules(contact_lines: DataFrame, config: ReviewConfig) -> DataFrame:
    """Parse the contact registry into one rule per line, broker family and project prefix."""
    active = F.col("active")
    status = (
        F.when(active == "N", INACTIVE).when(active == "E", EXEMPT).otherwise(ACTIVE)
    )
    rules = (
        REGISTRY_LAYOUT.records(contact_lines)
        .filter("product != 'Product'")
        .select(
            "rule_order",
            "product",
            status.alias("status"),
            joined(split_trimmed_tokens("approver")).alias("approvers"),
            joined(split_trimmed_tokens(F.lower("release"))).alias("releases"),
            F.inline(_parse_location(F.lower("location"))),
        )
        .filter("broker_family != ''")
    )
    return _with_fallback_approver(rules, config)


def parse_mapping_rules(contact_lines: DataFrame, config: ReviewConfig) -> DataFrame:
    """Parse the legacy owner mapping into one rule per line. It has no products or releases."""
    rules = (
        MAPPING_LAYOUT.records(contact_lines)
        .filter(~F.col("broker").isin("", "BROKER"))
        .select(
            "rule_order",
            broker_family("broker").alias("broker_family"),
            _parse_prefix(F.lower("pattern")).alias("prefix"),
            F.lit("").alias("product"),
            F.when(F.lower("status") == "eol", INACTIVE)
            .otherwise(ACTIVE)
            .alias("status"),
            F.col("owner").alias("approvers"),
            F.lit("").alias("releases"),
        )
    )
    return _with_fallback_approver(rules, config)
