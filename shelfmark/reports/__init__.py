"""Read-only queries over the loaded tables.

Each report is a function that takes DataFrames. Its ``run_`` wrapper takes the tables' root path.
"""
