"""DataFrame -> DataFrame stages of the raw, enriched, curated and insight layers."""
