"""Spark ML models trained on register features built with Spark SQL."""
