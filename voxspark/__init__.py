"""Spark-native preparation and evaluation of 3-D image series with binary labels.

Volumes are tables of slice rows; label tables, frame tables, cache state and
training logs are DataFrames. Every operator builds a logical plan from the
DataFrame API and leaves the physical strategy to Catalyst and AQE.
"""

__version__ = "0.1.0"
