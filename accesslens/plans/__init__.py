"""Composed jobs: the scoring run, the investigation query library and the dashboard."""
