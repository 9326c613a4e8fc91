"""Iterative graph algorithms on DataFrames.

They use only joins and aggregations, so a high-degree node's neighbours are never collected in one
task. Regular checkpoints limit recomputation after an executor failure.
"""
