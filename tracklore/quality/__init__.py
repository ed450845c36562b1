"""Database-style integrity constraints, validated and enforced in batch over whole tables."""
