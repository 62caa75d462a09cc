"""Jobs that incrementally refresh stored tables from new deliveries.

Each job performs an initial load on its first run against a target, then commits only the rows
affected by a delivery. All jobs are idempotent and safe to rerun after an interruption.
"""
