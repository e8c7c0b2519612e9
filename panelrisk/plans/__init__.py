"""Queries and jobs over an input directory, grouped by topic.

Each takes `(spark, input_dir)` and returns a DataFrame. Those that write output also accept
`output_dir`, which defaults to a temporary directory kept for the lifetime of the application.
"""
