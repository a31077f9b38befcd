"""keelson: keep analytical tables up to date with Spark.

Type 2 slowly changing dimension history from full snapshots, change capture,
keyed merges and deletes, type conformance, file and warehouse transfers, and
table registration, written as DataFrame functions that Spark plans and runs.
"""

__version__ = "0.1.0"
