"""Batch and streaming PySpark jobs for marketplace and messaging event data."""

from stallflow.session import get_spark
from stallflow.sources.workspace import Workspace

__all__ = ["Workspace", "get_spark"]
