"""metroframe: Spark-native analytics for urban data.

Operators are plain functions from DataFrames to DataFrames.  They cover
ingestion, web extraction, star-schema loading, marts, data quality,
profiling, machine learning, forecasting, text, images and event streams.
"""

__version__ = "0.1.0"
