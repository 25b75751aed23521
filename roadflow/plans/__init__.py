"""Named queries over a dataset directory: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never write to the dataset. A query that wraps a job copies the tables the job modifies into scratch
space, runs the job there and returns its stored output. ``sql/`` defines the expected result of most queries in
plain SQL.
"""
