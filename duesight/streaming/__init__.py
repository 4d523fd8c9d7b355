"""Incremental jobs: per-day attempt counts, collections and latest replies kept current as rows stream in."""
