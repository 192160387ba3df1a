"""Sampling, fitting, tuning, evaluating and applying fraud classifiers."""
