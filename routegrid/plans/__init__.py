"""Composed pipelines and the named jobs over a folder of tables."""
