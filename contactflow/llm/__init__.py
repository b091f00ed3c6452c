"""Preparing text for language-model training: filters, near-duplicate joins, scans, mixing and sharding."""
