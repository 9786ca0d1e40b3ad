"""Report non-fatal data quality findings from batch jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from factorloom.sources.store import TableStore, partition_by_hash

log = logging.getLogger("factorloom")


def report_findings(
    store: TableStore,
    name: str,
    findings: DataFrame,
    description: str,
    key: str | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> None:
    """Write all findings to a table and log a warning if the table is not empty.

    If ``key`` is given, the findings are upserted on that key. Otherwise they overwrite the table
    after passing ``check``.
    """
    if key is None:
        stored = store.write(name, findings, check=check)
    else:
        stored = store.upsert(
            name, findings, [key], partition_by_hash(store.spark, key)
        )
    if count := stored.count():
        log.warning("%d %s; see table %s", count, description, name)
