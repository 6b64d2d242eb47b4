"""Evaluation of models, recommendation lists and experiments."""
