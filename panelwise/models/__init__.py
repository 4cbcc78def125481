"""Boosted-tree classifiers: training, scoring and hyperparameter search."""
