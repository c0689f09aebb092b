"""Airline operations and customer feedback analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers
and writers, ``plans`` the batch jobs and ``streaming`` the jobs that ingest from landing directories.
"""

__version__ = "0.1.0"
