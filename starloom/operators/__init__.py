"""DataFrame operators: validation, deduplication, upserts, audits."""
