"""Machine learning stages compatible with ``pyspark.ml.Pipeline``, with model persistence.

Vectors are plain ``array<double>`` columns named ``features``; labels are 0/1 in ``label``.
"""
