"""Batch jobs.

Each job takes a SparkSession and the input data directory and returns its result. Jobs that also
write tables, reports or models accept an ``output_dir``; if it is omitted, they write to temporary
storage that lasts for the lifetime of the Spark application.
"""
