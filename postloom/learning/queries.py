"""Entry points that train each model on a dataset and save it to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postloom.learning import classifiers, likes, recommender, segments, topics
from postloom.learning.common import is_held_out
from postloom.model.tables import (
    AUTHORS,
    CONTEXT_ANNOTATIONS,
    CONVERSATION_HASHTAGS,
    REFERENCES,
)
from postloom.scratch import new_scratch_path
from postloom.sources.dataset import Dataset
from postloom.sources.warehouse import create_scratch_warehouse


def predict_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sensitive-content classifier on post text and score the held-out posts."""
    posts = Dataset(spark, data_dir).posts()
    return classifiers.predict_sensitive(posts, new_scratch_path(spark, "model"))


def predict_context_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on annotated posts and predict a context domain for unannotated and held-out posts."""
    dataset = Dataset(spark, data_dir)
    contexts = dataset.staged(CONTEXT_ANNOTATIONS)
    return classifiers.predict_domain(
        dataset.posts(), contexts, new_scratch_path(spark, "model")
    )


def predict_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict likes for held-out posts from author profile and post features."""
    dataset = Dataset(spark, data_dir)
    return likes.predict_likes(
        dataset.posts(),
        dataset.staged(AUTHORS),
        dataset.staged(REFERENCES),
        new_scratch_path(spark, "model"),
    )


def cluster_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into five segments and store each segment's centroid and size."""
    transaction = create_scratch_warehouse(spark).begin()
    authors = Dataset(spark, data_dir).staged(AUTHORS)
    segmented = transaction.replace(
        "author_segments", segments.segment_authors(authors)
    )
    transaction.replace("segment_centres", segments.segment_centres(segmented))
    transaction.commit()
    return segmented.select("id", "usable", "segment")


def recommend_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unused hashtags to each author, excluding held-out posts from training."""
    dataset = Dataset(spark, data_dir)
    train_df = dataset.staged(CONVERSATION_HASHTAGS).filter(
        ~is_held_out("conversation_id")
    )
    return recommender.recommend_hashtags(dataset.posts(), train_df)


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twenty topics and return each post's dominant topic with that topic's top words."""
    return topics.discover_topics(
        Dataset(spark, data_dir).posts(), new_scratch_path(spark, "model")
    )
