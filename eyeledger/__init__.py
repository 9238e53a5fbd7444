"""Reporting and analytics on Spark for a chain of optical stores selling through booked eye exams.

Entry points: :mod:`eyeledger.jobs` (one ``(spark, data_dir)`` function per report) and the
analysis functions in :mod:`eyeledger.plans`, which take and return DataFrames.
"""

__version__ = "0.1.0"
