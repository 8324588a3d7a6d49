"""Spark-native toolkit for classifying blood-test records.

It prepares lab records into standardized features, trains and compares
classifiers, scores tables and message streams with the saved winner, delivers
scored rows to files and databases, and computes the cohort, distribution and
model-quality analytics a monitoring dashboard shows.  Everything runs as Spark
DataFrame, MLlib or Structured Streaming jobs on the caller's session.
"""

__version__ = "0.3.0"
