"""Text corpus preparation for LLM training: filtering, deduplication, redaction, counting and mixing."""
