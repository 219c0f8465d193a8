"""Definitions of the fifteen grant rules, and column expressions over rule bitmasks.

A set of rules is encoded as a single integer bitmask column, ``rules``, with bit ``rule_id`` set
for each rule. Set union is ``bit_or``, so one row represents up to fifteen grants through joins and
aggregations. The bitmask is decoded to text only in the final step.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Process types that grant each right.
READ_PROCESSES = ("CompareViewProcess", "ListVersionProcess")
UPDATE_PROCESSES = (
    "CheckInProcess",
    "DeleteVersionsProcess",
    "CreatePackageProcess",
    "ConcurrentMergeProcess",
    "CrossEnvMergeProcess",
    "DeletePackageProcess",
    "DemoteProcess",
    "InteractiveMergeProcess",
    "MoveItemProcess",
    "MovePackageProcess",
    "MovePathProcess",
    "RemoveItemProcess",
    "RemovePathProcess",
    "RenameItemProcess",
    "RenamePathProcess",
    "SwitchPackageProcess",
    "TakeSnapshotProcess",
)
USER_DEFINED_PROCESSES = ("UDPProcess", "NotifyProcess")

# The administrator group has every right except APPROVE.
ADMINISTRATOR_ACCESS = "SECURE,ADMIN,UPDATE,READ,UDP,VIEW,PROMOTE"


@dataclass(frozen=True)
class GrantRule:
    """A rule that grants access to a group.

    Attributes:
        rule_id: Identifier shown in the grant extracts.
        scope: Rows the rule is evaluated on: ``system`` (groups), ``project`` or ``state`` (access
            entries of that type), or ``process`` (the processes that a group may run).
        access: Comma-separated rights that the rule grants.
        condition: SQL predicate evaluated on each row in scope.
    """

    rule_id: int
    scope: str
    access: str
    condition: str

    @property
    def bit(self) -> int:
        """The rule's bit flag in the ``rules`` bitmask."""
        return 1 << self.rule_id


def _any_flag_condition(*flags: str) -> str:
    return " OR ".join(f"{flag} = 'Y'" for flag in flags)


def _process_type_condition(*process_types: str) -> str:
    quoted_types = ", ".join(f"'{name}'" for name in process_types)
    return f"process_type IN ({quoted_types})"


def _checkout_condition(mode_condition: str) -> str:
    return f"{_process_type_condition('CheckOutProcess')} AND ({mode_condition})"


ADMINISTRATOR = GrantRule(1, "system", ADMINISTRATOR_ACCESS, "is_administrator")
GLOBAL_SECURE = GrantRule(2, "system", "SECURE", _any_flag_condition("sys_secure"))
GLOBAL_ADMIN = GrantRule(
    3, "system", "ADMIN", _any_flag_condition("sys_admin_project", "sys_admin_user")
)
GLOBAL_VIEW = GrantRule(
    4, "system", "VIEW", _any_flag_condition("sys_view_project", "sys_admin_user")
)
PROJECT_SECURE = GrantRule(5, "project", "SECURE", _any_flag_condition("can_secure"))
PROJECT_ADMIN = GrantRule(6, "project", "ADMIN", _any_flag_condition("can_update"))
PROJECT_VIEW = GrantRule(
    7,
    "project",
    "VIEW",
    _any_flag_condition("can_secure", "can_update", "can_view", "can_execute"),
)
STATE_ADMIN = GrantRule(8, "state", "ADMIN", _any_flag_condition("can_update"))
PROCESS_READ = GrantRule(9, "process", "READ", _process_type_condition(*READ_PROCESSES))
CHECKOUT_READ = GrantRule(
    10,
    "process",
    "READ",
    _checkout_condition(
        "update_mode = 'N' AND concurrent_mode = 'N' AND reserve_mode = 'N'"
    ),
)
PROCESS_UPDATE = GrantRule(
    11, "process", "UPDATE", _process_type_condition(*UPDATE_PROCESSES)
)
# A checkout that cannot reserve counts as an update, so a read-only checkout grants both rights.
CHECKOUT_UPDATE = GrantRule(
    12,
    "process",
    "UPDATE",
    _checkout_condition(
        "update_mode = 'Y' OR concurrent_mode = 'Y' OR reserve_mode = 'N'"
    ),
)
PROMOTE = GrantRule(13, "process", "PROMOTE", _process_type_condition("PromoteProcess"))
# Applies only to the groups and accounts on the process's approve list.
APPROVE = GrantRule(14, "process", "APPROVE", _process_type_condition("ApproveProcess"))
USER_DEFINED = GrantRule(
    15, "process", "UDP", _process_type_condition(*USER_DEFINED_PROCESSES)
)

SYSTEM_RULES = (ADMINISTRATOR, GLOBAL_SECURE, GLOBAL_ADMIN, GLOBAL_VIEW)
ENTRY_RULES = (PROJECT_SECURE, PROJECT_ADMIN, PROJECT_VIEW, STATE_ADMIN)
PLAIN_PROCESS_RULES = (PROCESS_READ, PROCESS_UPDATE, PROMOTE, USER_DEFINED)
CHECKOUT_RULES = (CHECKOUT_READ, CHECKOUT_UPDATE)
# Rules that apply only to accounts that pass the execute permission check.
GATED_RULES = (*PLAIN_PROCESS_RULES, *CHECKOUT_RULES, APPROVE)
ALL_RULES = (*SYSTEM_RULES, *ENTRY_RULES, *GATED_RULES)

# No rule has id 0, so bit 0 can carry an extra flag through the same aggregations.
SPARE_BIT = 1

ACCESS_TEXTS = sorted({rule.access for rule in ALL_RULES})
RIGHTS = sorted({right for access in ACCESS_TEXTS for right in access.split(",")})
PRIVILEGED_RIGHTS = ("ADMIN", "SECURE")


def rules_to_bitmask(rules: Iterable[GrantRule]) -> int:
    """Encode the given rules as a bitmask for the ``rules`` column."""
    return sum({rule.bit for rule in rules})


def get_rules_granting(*rights: str) -> tuple[GrantRule, ...]:
    """Return the rules that grant at least one of ``rights``."""
    return tuple(
        rule for rule in ALL_RULES if set(rights) & set(rule.access.split(","))
    )


def _access_bitmask(access: str) -> int:
    return rules_to_bitmask(rule for rule in ALL_RULES if rule.access == access)


def matching_rules_bitmask(rules: Iterable[GrantRule]) -> Column:
    """Return a bitmask of the given rules whose condition matches the row."""
    return F.expr(" | ".join(f"IF({rule.condition}, {rule.bit}, 0)" for rule in rules))


def apply_execute_gate(can_execute: Column) -> Column:
    """Return ``rules`` with the ``GATED_RULES`` bits cleared unless ``can_execute`` is true."""
    rules = F.col("rules")
    return F.when(can_execute, rules).otherwise(
        rules.bitwiseAND(~rules_to_bitmask(GATED_RULES))
    )


def holds(*rights: str) -> Column:
    """Return whether ``rules`` grants at least one of ``rights``."""
    return F.expr(f"rules & {rules_to_bitmask(get_rules_granting(*rights))} != 0")


def is_privileged() -> Column:
    """Return whether ``rules`` grants privileged access (ADMIN or SECURE) to a project."""
    return holds(*PRIVILEGED_RIGHTS)


def explode_rule_ids(rules: Iterable[GrantRule] = ALL_RULES) -> Column:
    """Explode the ``rules`` bitmask into one row per rule id, limited to the given rules."""
    elements_sql = ", ".join(
        f"IF(rules & {rule.bit} != 0, {rule.rule_id}, 0)" for rule in rules
    )
    return F.explode(F.expr(f"array_remove(array({elements_sql}), 0)"))


def explode_access_texts() -> Column:
    """Explode the ``rules`` bitmask into one row per distinct access string."""
    elements_sql = ", ".join(
        f"IF(rules & {_access_bitmask(access)} != 0, '{access}', '')"
        for access in ACCESS_TEXTS
    )
    return F.explode(F.expr(f"array_remove(array({elements_sql}), '')"))


def lookup_access_by_rule_id() -> Column:
    """Look up the access string for the ``rule_id`` column."""
    sorted_rules = sorted(ALL_RULES, key=lambda rule: rule.rule_id)
    return F.elt(F.col("rule_id"), *(F.lit(rule.access) for rule in sorted_rules))


def sorted_rights() -> Column:
    """Return the rights in ``rules`` as a ``;``-delimited string in alphabetical order."""
    return F.concat_ws(";", *(F.when(holds(right), right) for right in RIGHTS))


def rights_in_grant_order() -> Column:
    """Return the rights in ``rules`` in first-seen order, with grants sorted by access string."""
    right_exprs = []
    seen_masks = dict.fromkeys(RIGHTS, 0)
    for access in ACCESS_TEXTS:
        for right in access.split(","):
            is_first = f"rules & {_access_bitmask(access)} != 0 AND rules & {seen_masks[right]} = 0"
            right_exprs.append(f"IF({is_first}, '{right}', NULL)")
            seen_masks[right] |= _access_bitmask(access)
    return F.expr(f"concat_ws(';', {', '.join(right_exprs)})")


def access_rank(last: bool = False) -> Column:
    """Return the ``ACCESS_TEXTS`` index of the first (or last) access string in ``rules``."""
    ranked = sorted(enumerate(ACCESS_TEXTS), reverse=last)
    cases = " ".join(
        f"WHEN rules & {_access_bitmask(access)} != 0 THEN {rank}"
        for rank, access in ranked
    )
    return F.expr(f"CASE {cases} END")
