"""Composed jobs: loads into the raw tables, the gated refresh and the scheduled run."""
