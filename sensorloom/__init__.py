"""Declarative SQL jobs, feeds, reports and models for sensor readings, built on PySpark."""
