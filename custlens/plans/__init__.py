"""Operator orchestration: shared intermediates, checkpoints, concurrent actions and SQL views."""
