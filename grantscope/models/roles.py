"""Role mining: cluster users with similar project access so they can be reviewed together.

A broker needs a role for every few users, so the number of clusters grows with the data and plain
k-means, which compares every user with every centroid, would be quadratic. Instead, users with
identical project sets form a *profile*, and profiles are sorted so that similar ones are adjacent.
Each is compared with its predecessor on all projects, and the sequence is split at the widest gaps.

These segments are the initial roles. Each of a few refinement passes then reassigns every profile
to the nearest of a few MinHash LSH candidate roles, which merges teams that the sort had separated.
Each entitlement row thus matches only a few rows per join, even for a project that everybody holds.
"""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.sets import set_fingerprint
from grantscope.operators.skew import (
    top_n_per_group,
    enable_skew_join,
    with_running_total,
)
from grantscope.workspace import (
    LoopState,
    materialize,
    materialize_and_count,
    scratch_scope,
)

# Fallback role for users who are too few to form their own role and not close to any other.
GENERAL_ROLE = 0
# MinHash values per LSH band. Wide bands separate similar roles; narrow bands find distant ones.
_LSH_BAND_SIZES = (1, 2, 2, 3, 3, 3, 3, 3, 4, 6)
# Maximum number of candidate roles per LSH bucket and per profile.
_ROLES_PER_BAND, _ROLES_PER_PROFILE = 4, 4

_PROFILE_KEY = ["broker", "exemplar"]
_PROJECT_KEY = ["broker", "project_key"]
_ROLE_KEY = ["broker", "role_id"]
_POSITION_KEY = ["broker", "place"]


class RoleMiningResult(NamedTuple):
    """The result of role mining.

    Attributes:
        users: Each user's ``role_id``, ``project_count`` and squared ``distance`` to the centroid.
        projects: Each role's projects, with the ``share`` of its ``role_users`` who have access.
    """

    users: DataFrame
    projects: DataFrame


def _order_profiles(
    profiles: DataFrame, profile_projects: DataFrame, broker_stats: DataFrame
) -> DataFrame:
    """Add each profile's position (``place``) in its broker, by neighbourhood and then signature.

    Each project is labelled with the lowest MinHash of its holders. A profile's neighbourhood is
    the label that wins a vote of its projects, each weighted by the number of profiles lacking it.
    """
    project_labels = profile_projects.groupBy(*_PROJECT_KEY).agg(
        F.min("min_hash").alias("label"), F.count("*").alias("holders")
    )
    neighbourhoods = (
        profile_projects.join(enable_skew_join(project_labels), _PROJECT_KEY)
        .join(broker_stats, "broker")
        .groupBy(*_PROFILE_KEY, "label")
        .agg(F.sum(F.col("profile_count") - F.col("holders")).alias("votes"))
        .groupBy(*_PROFILE_KEY)
        .agg(F.max(F.struct("votes", "label"))["label"].alias("neighbourhood"))
    )
    sort_keys = ["neighbourhood", "min_hashes", "project_count", "exemplar"]
    labelled = materialize(profiles.join(neighbourhoods, _PROFILE_KEY))
    ordered = with_running_total(labelled, "place", F.lit(1), sort_keys, ["broker"])
    # Drop the hashes: they do not compress, and this result is shuffled many times.
    return materialize(ordered.select(*_PROFILE_KEY, "project_count", "users", "place"))


def _assign_initial_roles(
    ordered: DataFrame, profile_projects: DataFrame, broker_stats: DataFrame
) -> DataFrame:
    """Split the ordered profiles into segments and add the segment number as ``role_id``.

    Splits fall at the highest-cost gaps, one per role, and wherever two adjacent profiles differ
    in more projects than they share.
    """
    position = F.col("place")
    shared_count = F.coalesce("count", F.lit(0))
    project_positions = (
        profile_projects.select(*_PROFILE_KEY, "project_key")
        .join(ordered, _PROFILE_KEY)
        .select(*_PROJECT_KEY, position)
    )
    overlaps = (
        project_positions.join(
            project_positions.withColumn("place", position + 1),
            project_positions.columns,
        )
        .groupBy(*_POSITION_KEY)
        .count()
    )
    previous = ordered.select(
        "broker",
        (position + 1).alias("place"),
        F.struct("users", "project_count").alias("previous"),
    )
    added_count = F.col("project_count") - shared_count
    removed_count = F.col("previous.project_count") - shared_count
    gaps = materialize(
        ordered.join(previous, _POSITION_KEY, "left")
        .join(overlaps, _POSITION_KEY, "left")
        .select(
            *ordered.columns,
            (
                added_count * F.col("users") + removed_count * F.col("previous.users")
            ).alias("cost"),
            (added_count + removed_count > shared_count).alias("is_unlike"),
        )
    )
    ranked = with_running_total(
        gaps, "rank", F.lit(1), [F.desc("cost"), position], ["broker"]
    )
    boundary_flag = F.when(
        F.col("is_unlike") | (F.col("rank") < F.col("quota")), 1
    ).otherwise(0)
    with_quota = ranked.join(broker_stats, "broker")
    segments = with_running_total(
        with_quota, "role_id", boundary_flag, [position], ["broker"]
    )
    return segments.select(*ordered.columns, "role_id")


def _min_hash(seed: int) -> Column:
    return F.min(F.xxhash64("project_key", F.lit(seed)))


def _min_hash_signature() -> Column:
    return F.array(*map(_min_hash, range(sum(_LSH_BAND_SIZES)))).alias("min_hashes")


def _explode_lsh_bands() -> Column:
    band_slices = zip(accumulate(_LSH_BAND_SIZES, initial=1), _LSH_BAND_SIZES)
    band_keys = (
        F.xxhash64(F.slice("min_hashes", start, width)) for start, width in band_slices
    )
    return F.explode(F.array(*band_keys)).alias("band")


def _compute_centroids(
    assignments: DataFrame, profile_projects: DataFrame
) -> DataFrame:
    """Count the ``holders`` per role and project, and add the role's size as ``role_users``."""
    return materialize(
        profile_projects.join(assignments, _PROFILE_KEY)
        .groupBy(*_ROLE_KEY, "project_key")
        .agg(F.sum("users").alias("holders"))
        .join(
            enable_skew_join(
                assignments.groupBy(*_ROLE_KEY).agg(F.sum("users").alias("role_users"))
            ),
            _ROLE_KEY,
        )
    )


def _compute_squared_norms(centroids: DataFrame) -> DataFrame:
    """Compute the squared L2 ``norm`` of each role's centroid."""
    role_size = F.col("role_users").cast("double")
    sum_of_squares = F.sum(
        F.col("holders").cast("decimal(18)") * F.col("holders")
    ).cast("double")
    return centroids.groupBy(*_ROLE_KEY, "role_users").agg(
        (sum_of_squares / (role_size * role_size)).alias("norm")
    )


def _add_squared_distances(
    pairs: DataFrame,
    profile_projects: DataFrame,
    centroids: DataFrame,
    norms: DataFrame,
) -> DataFrame:
    """Add the squared ``distance`` and the columns of ``norms`` to (profile, role) pairs."""
    distance = (
        F.col("project_count")
        - 2 * F.col("holders") / F.col("role_users")
        + F.col("norm")
    )
    return (
        pairs.join(profile_projects, _PROFILE_KEY)
        .join(centroids, [*_ROLE_KEY, "project_key"])
        .groupBy(*pairs.columns)
        .agg(F.sum("holders").alias("holders"))
        .join(enable_skew_join(norms), _ROLE_KEY)
        .withColumn("distance", F.greatest(distance, F.lit(0.0)))
    )


def _rank_roles(centroids: DataFrame, broker_stats: DataFrame) -> DataFrame:
    """Return each role's squared norm and its rank (``standing``) by how much access it explains."""
    sort_keys = [F.desc(F.col("norm") * F.col("role_users")), "role_id"]
    ranked = with_running_total(
        _compute_squared_norms(centroids), "standing", F.lit(1), sort_keys, ["broker"]
    )
    return ranked.join(broker_stats, "broker")


def _find_candidate_roles(
    assignments: DataFrame,
    profiles: DataFrame,
    centroids: DataFrame,
    ranked_roles: DataFrame,
) -> DataFrame:
    """Return each profile's current role and the roles whose core projects match most LSH bands."""
    core_projects = centroids.filter(
        2 * F.col("holders") >= F.col("role_users")
    ).groupBy(*_ROLE_KEY)
    role_bands = (
        core_projects.agg(_min_hash_signature())
        .join(ranked_roles, _ROLE_KEY)
        .select(*_ROLE_KEY, "standing", _explode_lsh_bands())
    )
    top_band_roles = top_n_per_group(
        role_bands, ["broker", "band"], ["standing"], _ROLES_PER_BAND
    )
    pair_columns = [*_PROFILE_KEY, "project_count", "role_id"]
    match_counts = (
        profiles.select(*_PROFILE_KEY, "project_count", _explode_lsh_bands())
        .join(enable_skew_join(top_band_roles), ["broker", "band"])
        .groupBy(*pair_columns, "standing")
        .count()
    )
    candidates = top_n_per_group(
        match_counts, _PROFILE_KEY, [F.desc("count"), "standing"], _ROLES_PER_PROFILE
    )
    return (
        candidates.select(*pair_columns)
        .union(assignments.select(*pair_columns))
        .distinct()
    )


def _choose_role(is_last_pass: bool) -> Column:
    """Build the aggregate that picks a profile's nearest similar role within the quota.

    Falls back to the highest-ranked similar role, so that scattered members of a team converge on
    one role that can enter the quota. The last pass accepts any role closer than the zero vector
    (no access); profiles without one share ``GENERAL_ROLE``, which takes the last quota slot.
    """
    distance = F.col("distance")
    role_rank = F.col("standing")
    project_count = F.col("project_count")
    in_quota = role_rank <= F.col("quota")
    if is_last_pass:
        nearest_rank = F.min(
            F.when(in_quota & (distance < project_count), F.struct(distance, role_rank))
        )["standing"]
        return F.when(nearest_rank < F.min("quota"), nearest_rank).otherwise(
            GENERAL_ROLE
        )
    is_dissimilar = 3 * distance > project_count + F.col("norm")
    sort_key = F.struct(is_dissimilar, ~in_quota, F.when(in_quota, distance), role_rank)
    return F.min_by("role_id", sort_key)


def _refine_assignments(
    assignments: DataFrame,
    profiles: DataFrame,
    profile_projects: DataFrame,
    broker_stats: DataFrame,
    passes_left: int,
) -> DataFrame:
    """Reassign profiles to their nearest roles until the roles fit the quota, then once more."""
    state, is_last_pass = LoopState(), False
    assignments, _ = state.advance(assignments)
    while not is_last_pass:
        with scratch_scope():
            centroids = _compute_centroids(assignments, profile_projects)
            ranked_roles, over_quota_count = materialize_and_count(
                _rank_roles(centroids, broker_stats), F.col("standing") > F.col("quota")
            )
            passes_left, is_last_pass = (
                passes_left - 1,
                passes_left <= 1 or not over_quota_count,
            )
            candidates = _find_candidate_roles(
                assignments, profiles, centroids, ranked_roles
            )
            best_roles = (
                _add_squared_distances(
                    candidates, profile_projects, centroids, ranked_roles
                )
                .groupBy(*_PROFILE_KEY)
                .agg(_choose_role(is_last_pass).alias("role_id"))
            )
            assignments, _ = state.advance(
                assignments.drop("role_id").join(best_roles, _PROFILE_KEY)
            )
    return assignments


def mine_roles(
    entitlements: DataFrame, users_per_role: int = 10, max_passes: int = 4
) -> RoleMiningResult:
    """Cluster each broker's users into at most one role per ``users_per_role``, rounded up.

    ``entitlements`` must be unique on ``broker``, ``username`` and ``project_key``. All sums are
    over integers, so the result is deterministic regardless of partitioning.
    """
    user_projects = materialize(
        entitlements.select("broker", "username", "project_key")
    )
    project_set_key = ["broker", "project_count", "fingerprint"]
    users = materialize(
        user_projects.groupBy("broker", "username").agg(
            F.count("*").alias("project_count"),
            set_fingerprint("project_key").alias("fingerprint"),
            _min_hash(0).alias("min_hash"),
        )
    )
    project_sets = materialize(
        users.groupBy(*project_set_key, "min_hash").agg(
            F.count("*").alias("users"), F.min("username").alias("exemplar")
        )
    )
    exemplars = project_sets.select(*_PROFILE_KEY, "project_count", "users", "min_hash")
    profile_projects = materialize(
        user_projects.withColumnRenamed("username", "exemplar").join(
            exemplars, _PROFILE_KEY
        )
    )
    # Identical project sets have identical MinHash signatures, so compute them for exemplars only.
    profiles = materialize(
        profile_projects.groupBy(*_PROFILE_KEY, "project_count", "users").agg(
            _min_hash_signature()
        )
    )
    profile_projects = profile_projects.drop("project_count", "users")
    # Safe to broadcast: one row per broker, and the number of brokers is fixed.
    broker_stats = F.broadcast(
        profiles.groupBy("broker").agg(
            F.count("*").alias("profile_count"),
            F.ceil(F.sum("users") / users_per_role).alias("quota"),
        )
    )
    initial_assignments = _assign_initial_roles(
        _order_profiles(profiles, profile_projects, broker_stats),
        profile_projects,
        broker_stats,
    )
    assignments = _refine_assignments(
        initial_assignments, profiles, profile_projects, broker_stats, max_passes
    )

    centroids = _compute_centroids(assignments, profile_projects)
    members = assignments.select(*_PROFILE_KEY, "project_count", "role_id")
    distances = _add_squared_distances(
        members, profile_projects, centroids, _compute_squared_norms(centroids)
    )
    distances = distances.join(
        project_sets.select(*_PROFILE_KEY, "fingerprint"), _PROFILE_KEY
    )
    return RoleMiningResult(
        users.join(distances, project_set_key).select(
            "broker", "username", "role_id", "project_count", "distance"
        ),
        centroids.select(
            *_ROLE_KEY,
            "role_users",
            F.col("project_key").alias("project"),
            (F.col("holders") / F.col("role_users")).alias("share"),
        ),
    )
