"""Typed readers of the inputs and the writer/loader of the scoring outputs."""
