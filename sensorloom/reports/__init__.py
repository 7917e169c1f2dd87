"""Batch reports. Each takes a SparkSession and the directory containing the platform tables.

Unless a report says otherwise, IDs and strings are compared exactly and resent readings are not
deduplicated.
"""
