"""Reusable DataFrame operators: upserts, update-only joins, batching, grouping, components."""
