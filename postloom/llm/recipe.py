"""Production corpus configuration shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.columns import json_literal, words
from postloom.llm.mixing import Level, Mixture, sample_mixture

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES = "piece_bpe_32k.model"
SEED = 42
N_SHARDS = 24

# Sources for each curated domain. Unlisted sources are treated as web text.
DOMAINS = {
    "books": ("src10", "src11", "src12", "src13"),
    "news": ("src14", "src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
OTHER_DOMAIN = "web"
LEVELS = (
    Level("domain", {"web": 0.45, "books": 0.25, "news": 0.15, "science": 0.15}),
    Level("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.05),
    Level("source"),
)
BUDGET_SHARE = 0.9
MAX_EPOCHS = 2


def mix_corpus(docs: DataFrame) -> Mixture:
    """Sample by domain, language and source. Words count as tokens because encoding runs later."""
    source_to_domain = {
        source: domain for domain, sources in DOMAINS.items() for source in sources
    }
    curated_domain = F.try_element_at(
        json_literal(source_to_domain, "map<string,string>"), F.col("source")
    )
    return sample_mixture(
        docs.withColumn("domain", F.coalesce(curated_domain, F.lit(OTHER_DOMAIN))),
        LEVELS,
        F.size(words("text")),
        budget_share=BUDGET_SHARE,
        max_epochs=MAX_EPOCHS,
        seed=SEED,
    )
