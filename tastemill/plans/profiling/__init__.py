"""Profiling of ratings, users and the stored model."""
