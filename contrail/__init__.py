"""Contrail: aircraft telemetry ingestion, traffic analytics and flight models on PySpark."""

__version__ = "0.1.0"
