"""Text corpus preparation for language model training: filtering, deduplication, redaction and packing."""
