"""Composed jobs: loads, merges, refreshes and the reports run over a set of tables."""
