"""Collaborative filtering for rating prediction and recommendation on PySpark."""
