"""Named analytics queries over a dataset directory. For duplicate posts, the first load wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postloom.analytics import (
    authors,
    estimates,
    hashtags,
    links,
    posts,
    references,
    subjects,
)
from postloom.model.documents import POST_INPUT
from postloom.model.tables import (
    ANNOTATIONS,
    AUTHORS,
    CONTEXT_ANNOTATIONS,
    CONTEXT_DICTIONARIES,
    CONVERSATION_HASHTAGS,
    CONVERSATIONS,
    LINKS,
    REFERENCES,
)
from postloom.operators.dedup import deduplicate_by_first_occurrence
from postloom.operators.frames import union_all
from postloom.operators.shredding import extract_tables
from postloom.sources.dataset import Dataset
from postloom.sources.warehouse import create_scratch_warehouse


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw posts and return the top ten hashtags by post count."""
    staged = extract_tables(
        Dataset(spark, data_dir).documents(POST_INPUT), [CONVERSATION_HASHTAGS]
    )
    return hashtags.top_hashtags(staged[CONVERSATION_HASHTAGS.name])


def daily_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten trending hashtags relative to the previous seven days."""
    dataset = Dataset(spark, data_dir)
    return hashtags.daily_trending(
        dataset.posts(), dataset.staged(CONVERSATION_HASHTAGS)
    )


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring hashtag pairs and compute their lift."""
    return hashtags.hashtag_pairs(
        Dataset(spark, data_dir).staged(CONVERSATION_HASHTAGS)
    )


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hashtags that differ only in case to their most frequent spelling."""
    return hashtags.hashtag_spellings(
        Dataset(spark, data_dir).staged(CONVERSATION_HASHTAGS)
    )


def top_entities_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five entities by post count in each context domain."""
    dataset = Dataset(spark, data_dir)
    domains, entities = (
        deduplicate_by_first_occurrence(dataset.staged(table), "id")
        for table in CONTEXT_DICTIONARIES
    )
    return subjects.top_entities_per_domain(
        dataset.staged(CONTEXT_ANNOTATIONS), domains, entities
    )


def annotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posts, authors, confidence and first occurrence per named entity."""
    dataset = Dataset(spark, data_dir)
    return subjects.annotation_summary(dataset.posts(), dataset.staged(ANNOTATIONS))


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts, authors and URLs per linked host."""
    dataset = Dataset(spark, data_dir)
    return links.link_hosts(dataset.posts(), dataset.staged(LINKS))


def coordinated_link_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author pairs who repeatedly post the same links within a minute of each other."""
    dataset = Dataset(spark, data_dir)
    return links.coordinated_sharing(dataset.posts(), dataset.staged(LINKS))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posts, authors, sensitive posts and likes by day, language and source app."""
    return posts.activity_rollup(Dataset(spark, data_dir).posts())


def top_posts_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top three posts by engagement, excluding reposts."""
    dataset = Dataset(spark, data_dir)
    return posts.top_posts_per_author(dataset.posts(), dataset.staged(REFERENCES))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's post counts by type, likes and active period."""
    dataset = Dataset(spark, data_dir)
    return authors.author_activity(
        dataset.staged(AUTHORS), dataset.posts(), dataset.staged(REFERENCES)
    )


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's posts using a 30-minute inactivity gap."""
    return authors.author_sessions(Dataset(spark, data_dir).posts())


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute author retention by weekly cohort."""
    return authors.author_retention(Dataset(spark, data_dir).posts())


def author_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author interaction graph from reposts, replies and quotes."""
    dataset = Dataset(spark, data_dir)
    return references.author_interactions(dataset.posts(), dataset.staged(REFERENCES))


def reference_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported repost, reply and quote counts with those found in the archive."""
    dataset = Dataset(spark, data_dir)
    return references.reference_coverage(dataset.posts(), dataset.staged(REFERENCES))


def response_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delay percentiles for reposts, replies and quotes."""
    dataset = Dataset(spark, data_dir)
    return references.response_delays(dataset.posts(), dataset.staged(REFERENCES))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per hashtag."""
    dataset = Dataset(spark, data_dir)
    return estimates.hashtag_reach(
        dataset.posts(), dataset.staged(CONVERSATION_HASHTAGS)
    )


def approx_rolling_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per day and language, then merge them to estimate seven-day active authors."""
    transaction = create_scratch_warehouse(spark).begin()
    sketches = estimates.daily_author_sketches(Dataset(spark, data_dir).posts())
    stored_sketches = transaction.replace("daily_author_sketches", sketches)
    transaction.commit()
    return estimates.rolling_authors(stored_sketches)


def approx_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of likes per language."""
    return estimates.like_percentiles(Dataset(spark, data_dir).posts())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors, parent posts, entities and tags that account for at least 1% of their table."""
    dataset = Dataset(spark, data_dir)
    tables_by_key = {
        "author_id": CONVERSATIONS,
        "parent_id": REFERENCES,
        "context_entity_id": CONTEXT_ANNOTATIONS,
        "tag": CONVERSATION_HASHTAGS,
    }
    return union_all(
        estimates.find_hot_keys(dataset.staged(table), key)
        for key, table in tables_by_key.items()
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each staged post's lateness to help choose batch windows and retention."""
    return posts.late_arrivals(Dataset(spark, data_dir).staged(CONVERSATIONS))
