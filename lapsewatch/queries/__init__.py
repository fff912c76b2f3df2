"""Predefined queries over a folder of input tables.

Each query takes a SparkSession and the input folder and returns a DataFrame. Queries that run a job
write its output to a session-scoped scratch folder; to persist the output, call the job directly
from `lapsewatch.jobs` or `lapsewatch.streaming`. Queries that can be expressed in SQL have a
reference SQL file of the same name in their package; see `lapsewatch.queries.definitions`.
"""
