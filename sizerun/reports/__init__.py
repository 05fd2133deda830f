"""Reports on the cleaned catalog. Each takes DataFrames and returns a DataFrame.

Reports that take `size_rows` accept freshly computed rows, stored rows or a denormalized star
schema. Their window functions run only on aggregated data, such as one row per retailer.
"""
