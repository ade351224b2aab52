"""Composed jobs: the screening context, stored stages and restartable runs."""
