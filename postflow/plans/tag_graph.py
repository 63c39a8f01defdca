"""Graph and similarity jobs over who posts with which tags on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.graph import connected_components, pagerank
from postflow.operators.similarity import cosine_top_k
from postflow.plans.common import topic_posts, with_tags
from postflow.plans.topic_metrics import tag_pair_counts


def profile_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readable messages per profile and normalised tag."""
    posts = with_tags(topic_posts(spark, base, ("tag_list",), profile=True))
    return (
        posts.filter(F.col("profile_id").isNotNull())
        .select("profile_id", F.explode("tags").alias("tag"))
        .groupBy("profile_id", "tag")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def profile_tag_rank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank (damping 0.85) of profiles on the weighted profile-tag graph."""
    counts = profile_tag_counts(spark, base)
    profile = F.concat(F.lit("p"), F.col("profile_id").cast("string"))
    tag = F.concat(F.lit("t"), F.col("tag"))
    edges = counts.select(profile.alias("src"), tag.alias("dst"), F.col("w").alias("weight")).union(
        counts.select(tag.alias("src"), profile.alias("dst"), F.col("w").alias("weight"))
    )
    ranks = pagerank(edges, damping=0.85)
    return ranks.filter(F.col("node").startswith("p")).select(
        F.substr("node", F.lit(2)).cast("bigint").alias("profile_id"),
        F.col("rank").alias("score"),
    )


def tag_clusters(spark: SparkSession, base: str, min_posts: int = 5) -> DataFrame:
    """Tags grouped into connected parts of the graph of pairs used together on at
    least ``min_posts`` posts; each cluster is named by its smallest tag."""
    links = tag_pair_counts(spark, base).filter(F.col("posts") >= min_posts)
    parts = connected_components(links.select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b")))
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return parts.join(sizes, "component").select(
        F.col("node").alias("tag"), F.col("component").alias("cluster"), "cluster_size"
    )


def similar_profiles_topk(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each profile, the k profiles with the most similar tag usage (cosine)."""
    counts = profile_tag_counts(spark, base)
    vectors = counts.select(
        F.col("profile_id").alias("id"), F.col("tag").alias("term"), F.col("w").cast("double").alias("value")
    )
    best = cosine_top_k(vectors, k=k)
    return best.select(
        F.col("id").alias("profile_id"), "rank", F.col("other").alias("other_profile_id"), "similarity"
    )
