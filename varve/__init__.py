"""Varve: a change data capture (CDC) data lake built on PySpark.

Ingests staged CSV files into date-partitioned event logs and builds daily snapshots from them.
"""

from varve.plans.daily import run_day
from varve.plans.ingest import ingest
from varve.plans.snapshot import SnapshotOptions, snapshot_table, snapshot_zone
from varve.sources.registry import read_registry
from varve.sources.staging import StagingZone
from varve.sources.zones import LogZone, SnapshotZone

__all__ = [
    "LogZone",
    "SnapshotOptions",
    "SnapshotZone",
    "StagingZone",
    "ingest",
    "read_registry",
    "run_day",
    "snapshot_table",
    "snapshot_zone",
]
