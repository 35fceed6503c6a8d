"""Structured Streaming versions of the headline scoring, counting and window jobs.

Each stream keeps its progress in a Spark checkpoint folder and writes every
micro-batch's result as a committed table part keyed by batch id, so a batch replayed
after a restart replaces its first delivery instead of adding to it.
"""
