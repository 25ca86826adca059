"""Clickstream ingestion, table maintenance and analytics on Apache Spark."""

from footfall.session import build_session, configure

__all__ = ["build_session", "configure"]
