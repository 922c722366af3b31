"""Entry points that run each graph job on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postloom.graph import influence, threads
from postloom.model.tables import REFERENCES
from postloom.sources.dataset import Dataset


def _read_posts_and_references(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.posts(), dataset.staged(REFERENCES)


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every post up its reply chain to the root post of its thread."""
    return threads.thread_roots(*_read_posts_and_references(spark, data_dir))


def cascade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each original post spread through reposts, replies and quotes."""
    return threads.cascade_sizes(*_read_posts_and_references(spark, data_dir))


def reference_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts into connected components using references of any type."""
    return threads.label_discussions(*_read_posts_and_references(spark, data_dir))


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors by PageRank over the graph of reposts, replies and quotes."""
    return influence.author_pagerank(*_read_posts_and_references(spark, data_dir))


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of authors who mostly repost, reply to and quote one another."""
    return influence.author_communities(*_read_posts_and_references(spark, data_dir))
