"""Batch and streaming sources, and catalog tables."""
