"""Pipelines that configure the general operators for order records."""
