"""Business logic for the gold layer: entity tables, statement KPIs, risk metrics and data marts.

Functions that take DataFrames expect typed tables and do no I/O of their own. Functions that take
`(spark, source)` read those tables from a layer and compute one result end to end.
"""
