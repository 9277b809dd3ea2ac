"""Compaction of the raw zone: every record of every run once, in few files for each logical day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from coinlake.operators.dedup import first_per_key
from coinlake.plans.store import VersionedTable
from coinlake.sources.lake import write_days


def compact(zone: VersionedTable) -> DataFrame:
    """Rewrite the zone with the earliest landing of each (run, position), all fields as stored.

    The new files go to a folder of their own, which becomes the zone in one step when all are
    written. Until then readers see the zone as it was, so a stop loses nothing and the job can
    simply run again. The earlier version's files stay.
    """
    rows = first_per_key(zone.read(), ["batch_id", "ingest_seq"], ["landed_at"])
    path = f"{zone.root}/compacted-{uuid.uuid4().hex}"
    write_days(rows, path)
    zone.commit(path)
    return zone.read()
