"""Operators: splits, metrics, trainers and scorers built from DataFrame operations."""
