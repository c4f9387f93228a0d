"""Salary models and skill clusters, trained with Spark MLlib."""
