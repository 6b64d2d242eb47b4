"""Fitting, tuning, updating and promoting models."""
