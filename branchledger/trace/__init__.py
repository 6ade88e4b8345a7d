"""Lineage views of the daily refresh, for tracing a published metric back to its source rows.

The marts expose neither row ids nor input values, and several metrics differ from what their
column names suggest. Each view runs the refresh code up to one step and returns that step's inputs
alongside its outputs. Filter a view by branch or row id to see how a value was derived.
"""
