"""Batch jobs, from file ingestion to serving tables.

Jobs take their stores, directories and ``Run`` as arguments. Many have a matching *trial run*: a
function taking ``(spark, location)`` that runs the job on the tables at ``location``, redirects
the output to a new directory under ``spark.checkpoint.dir``, and returns that output.
"""
