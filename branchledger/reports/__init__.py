"""Reports for analysts and audits for warehouse operators.

As in `plans`, each is a transformation of typed DataFrames, followed by a `(spark, source)` entry
point that reads its inputs from a layer. Unless a report states otherwise, ids and labels are
matched exactly and rows that were loaded twice are not deduplicated.
"""
