"""Classifiers, clustering and model selection."""
