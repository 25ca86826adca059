"""Periodic table maintenance that lets a warehouse run unattended."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from footfall.functions.times import now
from footfall.sources.table import READER_GRACE_PERIOD
from footfall.sources.warehouse import Warehouse
from footfall.upkeep import compaction, rollup
from footfall.upkeep.retention import (
    RETENTION,
    expire_events,
    first_fully_retained_minute,
)


@dataclass(frozen=True)
class TableMaintenance:
    """Expires old events, compacts small files and merges the rollup's partial aggregates. The rollup never expires.

    A loader runs this between batches, so it never conflicts with a load. It blocks ingestion while it runs, and
    expiry rewrites the oldest month partition, so the default is about once a day at a ten-second trigger interval.
    """

    clock: Callable[[], datetime] = now
    retention: timedelta = RETENTION
    every_batches: int = 8640

    def run(self, warehouse: Warehouse, grace: timedelta = READER_GRACE_PERIOD) -> None:
        """Run retention and compaction once. See `Table.sweep` for `grace`."""
        expire_events(warehouse.events, self.clock(), self.retention, grace)
        compaction.compact(warehouse.events, grace=grace)
        if warehouse.inserts_feed_rollup():
            rollup.compact(warehouse.minute_rollup, grace)

    def run_and_check(self, warehouse: Warehouse) -> None:
        """Run a job's final maintenance. Raise if the rollup differs from the events in any fully retained minute."""
        self.run(warehouse, grace=timedelta(0))
        if warehouse.inserts_feed_rollup():
            since = first_fully_retained_minute(self.clock(), self.retention)
            rollup.validate_partials(
                warehouse.events.read(), warehouse.minute_rollup.read(), since
            )
