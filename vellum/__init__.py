"""vellum: Spark jobs for migrating, repairing and indexing a versioned question bank.

The library is a set of ``DataFrame -> DataFrame`` operators and ``Column``
builders, plus end-to-end jobs in :mod:`vellum.plans` that read the stored
tables from a folder of Parquet files and return result DataFrames.
"""

__version__ = "0.1.0"
