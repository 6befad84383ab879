"""Composed jobs: the dataset model, full and incremental refreshes, check runs."""
