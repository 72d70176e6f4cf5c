"""runway: flight-operations analytics on Apache Spark.

Ingests landed pages of an airport's public flight feed, refines them through
raw, enriched and curated tables, profiles data quality, reports punctuality
and congestion, and trains a flight-delay classifier, all with the DataFrame,
Structured Streaming and MLlib APIs.
"""

from runway.config import FeedRules, DEFAULT_RULES

__all__ = ["FeedRules", "DEFAULT_RULES"]
