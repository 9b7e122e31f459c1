"""End-to-end batch jobs: each reads its sources, applies operators and publishes tables."""
