"""Ingest, validate, version and analyse republished statistical tables on Apache Spark."""

__version__ = "0.2.0"
