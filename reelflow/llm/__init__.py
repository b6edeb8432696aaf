"""Training-text preparation: cleaning, deduplication, scoring and mixing of document corpora."""
