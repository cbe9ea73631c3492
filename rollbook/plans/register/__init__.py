"""Student register maintenance: ingestion, corrections and deduplication by student."""
