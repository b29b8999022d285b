"""Win prediction for 5v5 matches on Spark, from raw records to blended predictions.

Subpackages, in dependency order:

``functions``  column expressions
``sources``    readers and writers
``operators``  DataFrame transformations
``ml``         ``pyspark.ml`` stages: encoders, scalers and classifiers
``plans``      batch jobs that run on a project directory
``streaming``  Structured Streaming jobs
``queries``    predefined reports over a directory of Parquet tables
``llm``        optional operators for text corpora, not imported by the other subpackages
"""

__version__ = "0.1.0"
