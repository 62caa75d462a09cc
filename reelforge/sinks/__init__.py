"""Output sinks: full table overwrites, incremental commits and shared scratch storage."""
