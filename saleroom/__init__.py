"""Ingest, roll up and analyse the sales of a collectibles marketplace on Spark."""

__version__ = "0.1.0"
