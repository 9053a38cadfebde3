"""Named queries for every job and analysis, each taking a SparkSession and a data directory.

A query fixes the job's parameters, such as the report timestamp, and runs it end to end in a new
directory on shared storage. Where the result can be expressed in plain SQL, a DuckDB reference
query named ``<NAME>_SQL`` follows the function, and the tests check that their results match.
"""
