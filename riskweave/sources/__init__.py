"""Readers for the behaviour logs and the allow/deny list table."""

from riskweave.sources.schemas import TABLE_SCHEMAS
from riskweave.sources.tables import LogTables, SchemaMismatch

__all__ = ["TABLE_SCHEMAS", "LogTables", "SchemaMismatch"]
