"""Match ordered ownership rules to projects and validate the assignments.

A broker family has many projects and many rules, so testing every rule against every project would
be quadratic. Instead, each project name is truncated to the few lengths at which a rule could
match, and these candidate prefixes are equi-joined to the rules. The lengths come from a similar
join on power-of-two prefixes, which avoids replicating a name for every distinct prefix length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.config import ReviewConfig
from grantscope.functions.text import (
    substring_before,
    broker_family,
    normalize_name,
    null_to_empty,
    split_tokens,
)
from grantscope.operators.contact_rules import (
    ACTIVE,
    INACTIVE,
    UNASSIGNED,
    parse_registry_rules,
)
from grantscope.operators.skew import select_distinct_keys, enable_skew_join
from grantscope.sources.estate import Estate

# Join key between rules and candidate prefixes.
_PREFIX_JOIN_KEY = ["broker_family", "cut_length", "cut"]
# Sentinel that distinguishes a default rule from the empty prefix, which also matches every name
# but takes precedence.
_DEFAULT_RULE_PREFIX_LENGTH = -1


def _with_prefix_join_key(rules: DataFrame) -> DataFrame:
    length = F.coalesce(F.length("prefix"), F.lit(_DEFAULT_RULE_PREFIX_LENGTH))
    return rules.withColumns({"cut_length": length, "cut": null_to_empty("prefix")})


def _with_broker_family(projects: DataFrame) -> DataFrame:
    return projects.withColumn("broker_family", broker_family("broker"))


def _explode_prefixes(
    df: DataFrame, name: Column, lengths: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and a prefix (``cut``) of ``name`` for each of ``lengths`` that fits."""
    return (
        df.select(*keep_cols, F.explode(lengths).alias("cut_length"))
        .filter(F.col("cut_length") <= F.length(name))
        .withColumn("cut", F.left(name, F.col("cut_length")))
    )


def _build_prefix_length_index(keyed_rules: DataFrame) -> DataFrame:
    """Group prefixes truncated to a power-of-two length and collect their original ``lengths``."""
    length = F.col("cut_length")
    power_of_two = F.expr("shiftleft(1, length(bin(cut_length)) - 1)")
    truncated_length = F.when(length > 0, power_of_two).otherwise(length)
    return (
        keyed_rules.groupBy(
            "broker_family", truncated_length, F.left("cut", truncated_length)
        )
        .agg(F.collect_set(length))
        .toDF(*_PREFIX_JOIN_KEY, "lengths")
    )


def _generate_candidate_prefixes(
    df: DataFrame, keyed_rules: DataFrame, name: Column | None = None
) -> DataFrame:
    """Emit each row once per prefix length that could match ``name``, and once for default rules.

    ``name`` defaults to the normalized project name, which is recomputed rather than shuffled.
    """
    name = normalize_name("project") if name is None else name
    length_index = _build_prefix_length_index(keyed_rules)
    default_lengths = F.array(F.lit(_DEFAULT_RULE_PREFIX_LENGTH))
    family_lengths = length_index.groupBy("broker_family").agg(
        F.collect_set("cut_length").alias("lengths")
    )
    # Safe to broadcast: there is one row per family, and the number of brokers is fixed.
    with_lengths = df.join(F.broadcast(family_lengths), "broker_family", "left")
    lookup_lengths = F.array_union(
        F.coalesce("lengths", default_lengths), default_lengths
    )
    indexed_prefixes = _explode_prefixes(
        with_lengths, name, lookup_lengths, df.columns
    ).join(enable_skew_join(length_index), _PREFIX_JOIN_KEY, "left")
    lengths = F.when(
        F.col("cut_length") == _DEFAULT_RULE_PREFIX_LENGTH, default_lengths
    ).otherwise(F.col("lengths"))
    return _explode_prefixes(indexed_prefixes, name, lengths, df.columns)


def _status_for_project() -> Column:
    """Return the rule's status, or inactive if a prefix rule lists releases and the name has none."""
    matches_release = F.exists(
        split_tokens("releases"),
        lambda release: normalize_name("project").contains(release),
    )
    is_outdated = (
        F.col("prefix").isNotNull() & (F.col("releases") != "") & ~matches_release
    )
    return F.when(is_outdated, INACTIVE).otherwise(F.col("status"))


def match_contact_rules(projects: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per project and matching rule, with the status that the rule assigns."""
    keyed_rules = _with_prefix_join_key(rules)
    return (
        _generate_candidate_prefixes(_with_broker_family(projects), keyed_rules)
        .join(keyed_rules, _PREFIX_JOIN_KEY)
        .select(
            *projects.columns,
            "rule_order",
            "prefix",
            "product",
            _status_for_project().alias("status"),
        )
    )


def assign_contacts(projects: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the winning rule's ``rule_order``, ``prefix``, ``product``, ``status`` and ``contact``.

    The last matching prefix rule wins, regardless of prefix length. If none matches, the first
    default rule applies; without one, the project is ``unassigned``. ``contact`` holds the
    approvers of an active project, or the status of an ``exempt`` or ``inactive`` one.
    """
    keyed_rules = _with_prefix_join_key(rules)
    has_prefix = F.col("prefix").isNotNull()
    rule_order = F.col("rule_order")
    ranked_rule = F.struct(
        has_prefix.alias("has_prefix"),
        F.when(has_prefix, rule_order)
        .otherwise(F.bitwise_not(rule_order))
        .alias("precedence"),
        *("rule_order", "prefix", "product", "status", "approvers", "releases"),
    )
    # Only one rule per prefix can win, so deduplicate to join each candidate to at most one rule.
    top_rules = keyed_rules.groupBy("broker_family", "prefix").agg(
        F.max(ranked_rule).alias("rule")
    )
    assignments = (
        _generate_candidate_prefixes(_with_broker_family(projects), keyed_rules)
        .join(_with_prefix_join_key(top_rules), _PREFIX_JOIN_KEY, "left")
        .filter(
            F.col("rule").isNotNull()
            | (F.col("cut_length") == _DEFAULT_RULE_PREFIX_LENGTH)
        )
        .groupBy(*projects.columns)
        .agg(F.max("rule").alias("rule"))
        .select(*projects.columns, "rule.*")
        .withColumn("status", _status_for_project())
    )
    contact = F.when(F.col("status") == ACTIVE, F.col("approvers")).otherwise(
        F.col("status")
    )
    return assignments.select(
        *projects.columns,
        "rule_order",
        "prefix",
        null_to_empty("product").alias("product"),
        F.coalesce("status", F.lit(UNASSIGNED)).alias("status"),
        null_to_empty(contact).alias("contact"),
    )


def assign_from_registry(estate: Estate, projects: DataFrame) -> DataFrame:
    """Run ``assign_contacts`` with the rules from the estate's contact registry."""
    return assign_contacts(
        projects, parse_registry_rules(estate.contact_lines, estate.config)
    )


def first_approver() -> Column:
    """Return the reviewer, which is the first approver in ``contact``, lowercased."""
    return F.lower(substring_before("contact", ";"))


def compute_rule_usage(projects: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the ``projects`` matched by and assigned to each line of a rule file.

    Matches are aggregated per distinct prefix before joining to lines, so duplicate lines do not
    fan out the projects. A prefix that extends another prefix on the same line matches no
    additional projects and is dropped to avoid double counting.
    """
    keyed_rules = _with_prefix_join_key(rules)
    rule_prefix_key = ["rule_order", *_PREFIX_JOIN_KEY]
    prefixes = keyed_rules.select(*rule_prefix_key).toDF(
        "rule_order", "broker_family", "length", "name"
    )
    redundant_prefixes = (
        _generate_candidate_prefixes(prefixes, keyed_rules, F.col("name"))
        .filter(F.col("cut_length") < F.col("length"))
        .join(keyed_rules, rule_prefix_key, "left_semi")
        .select(*prefixes.columns)
        .toDF(*rule_prefix_key)
    )
    prefix_matches = _generate_candidate_prefixes(
        _with_broker_family(projects), keyed_rules
    ).join(
        select_distinct_keys(keyed_rules, *_PREFIX_JOIN_KEY),
        _PREFIX_JOIN_KEY,
        "left_semi",
    )
    prefix_counts = prefix_matches.groupBy(*_PREFIX_JOIN_KEY).count()
    match_counts = (
        keyed_rules.join(redundant_prefixes, rule_prefix_key, "left_anti")
        .join(enable_skew_join(prefix_counts), _PREFIX_JOIN_KEY, "left")
        .groupBy("rule_order", "product")
        .agg(F.sum("count").alias("projects_matched"))
    )
    assignments = assign_contacts(projects, rules)
    assignment_counts = assignments.groupBy("rule_order").agg(
        F.count("*").alias("projects_won")
    )
    verdict = (
        F.when(F.col("projects_matched") == 0, "unused")
        .when(F.col("projects_won") == 0, "shadowed")
        .otherwise("effective")
    )
    return (
        match_counts.join(assignment_counts, "rule_order", "left")
        .fillna(0, ["projects_matched", "projects_won"])
        .withColumn("verdict", verdict)
    )


def find_ownership_mismatches(
    projects: DataFrame, registry: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return projects whose ownership differs between two rule sets, with the mismatch ``kind``."""

    def with_assignment(df: DataFrame, rules: DataFrame, source: str) -> DataFrame:
        assignment_cols = (
            F.col(name).alias(f"{source}_{name}") for name in ("status", "contact")
        )
        return assign_contacts(df, rules).select(*df.columns, *assignment_cols)

    assignments = with_assignment(
        with_assignment(projects, registry, "registry"), mapping, "mapping"
    )
    registry_status = F.col("registry_status")
    mapping_status = F.col("mapping_status")
    owner_is_approver = F.array_contains(
        split_tokens(F.lower("registry_contact")), F.lower("mapping_contact")
    )
    kind = (
        F.when(
            (registry_status != UNASSIGNED) & (mapping_status == UNASSIGNED),
            "registry_only",
        )
        .when(
            (registry_status == UNASSIGNED) & (mapping_status != UNASSIGNED),
            "mapping_only",
        )
        .when(
            (registry_status == INACTIVE) != (mapping_status == INACTIVE), "lifecycle"
        )
        .when(
            (registry_status == ACTIVE)
            & (mapping_status == ACTIVE)
            & ~owner_is_approver,
            "owner",
        )
    )
    return assignments.select(
        *projects.columns, kind.alias("kind"), "registry_contact", "mapping_contact"
    ).filter(F.col("kind").isNotNull())


def get_available_reviewers(directory: DataFrame, config: ReviewConfig) -> DataFrame:
    """Return the lowercase ``account`` of each directory user and the fallback approver."""
    fallback = directory.sparkSession.range(0, 1, 1, 1).select(
        F.lit(config.fallback_approver)
    )
    return select_distinct_keys(
        directory.union(fallback), F.lower("account").alias("account")
    )


def departed_approvers(
    assignments: DataFrame, available_reviewers: DataFrame
) -> DataFrame:
    """Count each departed approver's projects: in total, as first reviewer, and with no approver left."""
    listed_approvers = (
        assignments.filter(F.col("status") == ACTIVE)
        .groupBy(F.array_distinct(split_tokens(F.lower("contact"))).alias("approvers"))
        .agg(F.count("*").alias("projects"))
        .select("*", F.explode("approvers").alias("account"))
    )
    departed = (
        listed_approvers.join(available_reviewers, "account", "left_anti")
        .groupBy("approvers", "projects")
        .agg(F.collect_list("account").alias("departed"))
        .select("*", F.explode("departed").alias("approver"))
    )

    def count_projects_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("projects")).otherwise(0))

    return departed.groupBy("approver").agg(
        F.sum("projects").alias("project_count"),
        count_projects_if(F.col("approver") == F.get("approvers", 0)).alias(
            "first_reviewer_count"
        ),
        count_projects_if(F.size("departed") == F.size("approvers")).alias(
            "stranded_count"
        ),
    )
