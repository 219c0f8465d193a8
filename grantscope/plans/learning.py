"""Machine learning jobs for role mining, recommendations and access anomaly scoring."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.models import products, recommender, roles, unusual_access
from grantscope.operators.contact_rules import UNASSIGNED
from grantscope.operators.entitlements import build_entitlement_rules
from grantscope.operators.ownership import assign_from_registry
from grantscope.plans.outputs import report_metrics
from grantscope.sources.estate import Estate
from grantscope.sources.schemas import PROJECT_KEY
from grantscope.sources.versioned import save
from grantscope.workspace import materialize, resolve_output_dir


def mine_roles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    users_per_role: int = 10,
) -> DataFrame:
    """Group users with similar project access into candidate roles for joint review.

    Writes each role's projects, with the fraction of its users who can access them, to ``roles``.
    """
    mined_roles = roles.mine_roles(
        build_entitlement_rules(Estate.load(spark, data_dir)), users_per_role
    )
    save(
        mined_roles.projects,
        f"{resolve_output_dir(spark, output_dir, 'mine_roles')}/roles",
    )
    return mined_roles.users


def recommend_memberships(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-06-01",
    count: int = 3,
) -> DataFrame:
    """Recommend the groups each account is likely to need next, to speed up access requests.

    Trains on memberships added before ``cutoff`` (UTC) and writes the ``model``. Later memberships
    are held out to compare it with a baseline that recommends the largest groups. Metrics for both
    are written to ``evaluation``.
    """
    folder = resolve_output_dir(spark, output_dir, "recommend_memberships")
    cutoff_ts = datetime.fromisoformat(cutoff).replace(tzinfo=UTC)
    memberships_df = materialize(
        recommender.split_memberships(Estate.load(spark, data_dir), cutoff_ts)
    )
    train_df = memberships_df.filter("known")
    model = save(recommender.compute_group_neighbours(train_df), f"{folder}/model")
    baseline_df = materialize(recommender.recommend_largest(train_df, count))
    recommendations_df = save(
        recommender.recommend(train_df, model, baseline_df, count),
        f"{folder}/recommendations",
    )
    metrics_df = recommender.count_hits(
        memberships_df.filter("NOT known"),
        {"model": recommendations_df, "baseline": baseline_df},
    )
    report_metrics(metrics_df, f"{folder}/evaluation")
    return recommendations_df


def suggest_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the product of each unassigned project so that an approver can be assigned.

    Projects assigned by a non-empty prefix are the labelled data. About 20% are held out and also
    scored, to produce the ``evaluation``. To score new projects, pass the saved ``model`` to
    ``grantscope.models.products.suggest``.
    """
    estate = Estate.load(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir, "suggest_products")
    is_labelled = F.col("prefix") != ""
    subset_col = (
        F.when(is_labelled & (F.col("project_id") % 5 == 1), "holdout")
        .when(is_labelled, "training")
        .when(F.col("status") == UNASSIGNED, "unassigned")
    )
    projects_df = materialize(
        assign_from_registry(estate, estate.projects)
        .select(*PROJECT_KEY, "project", "product", subset_col.alias("subset"))
        .dropna(subset="subset")
    )
    is_training = F.col("subset") == "training"
    features_df = products.extract_features(projects_df, estate.entries("project"))
    model = save(products.train(features_df.filter(is_training)), f"{folder}/model")
    predictions_df = products.suggest(model, features_df.filter(~is_training))
    scored_df = materialize(
        projects_df.filter(~is_training).join(predictions_df, PROJECT_KEY, "left")
    )
    is_correct = F.col("suggested_product").eqNullSafe(F.col("product"))
    metrics_df = scored_df.filter("subset = 'holdout'").agg(
        F.count("*").alias("held_out"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
    report_metrics(metrics_df, f"{folder}/evaluation")
    return scored_df.drop("project", "product")


def score_unusual_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entitlements by how anomalous they are for the user's department, title and groups."""
    return unusual_access.score_entitlements(Estate.load(spark, data_dir))
