"""Named queries over a directory of input tables.

Each query is a function of `(spark, data_dir)` that connects sources to operators or jobs and returns a DataFrame with
amounts as doubles. Queries that run a job use new tables in the shared scratch directory and read back the output.
A `.sql` file next to a query holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
