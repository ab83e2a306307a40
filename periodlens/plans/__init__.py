"""Whole jobs: the nightly report, request batches, schedules, incremental
loads and table rewrites, each writing its results where a later run finds
them."""
