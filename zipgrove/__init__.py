"""Spark jobs that load a versioned address registry and derive postal directories from it."""

from zipgrove.jobs.importing import Mode
from zipgrove.registry import Registry
from zipgrove.session import build_session
from zipgrove.sources.dump import Dump
from zipgrove.sources.files import Location
from zipgrove.sources.warehouse import Warehouse

__all__ = ["Dump", "Location", "Mode", "Registry", "Warehouse", "build_session"]
