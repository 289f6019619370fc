"""Econometric models for panel data.

Spark aggregates the panel into small matrices whose size depends on the model rather than the data
volume. Only those matrices are passed to NumPy to solve.
"""
