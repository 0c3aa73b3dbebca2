"""Pipelines and the job functions bound to a folder of tables."""
