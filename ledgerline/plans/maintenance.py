"""Upkeep of the raw log: taking back a load, and compacting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerline.operators.corrections import compacted_log, load_removal, of_load
from ledgerline.operators.curate import curate_transactions
from ledgerline.plans.ingest import RAW
from ledgerline.schemas import RAW_TRANSACTIONS
from ledgerline.sources.tables import Warehouse

REMOVED = "removed_raw_transactions"
REMOVALS = "load_removals"
COMPACTED = "compacted_raw_transactions"


def undo_load(
    warehouse: Warehouse, rates: DataFrame, source: str, ingested_at: dt.datetime, tag: str | None = None
) -> DataFrame:
    """Take the rows of one load out of the raw log; returns the transactions that this changes.

    The rows are kept in a table of their own, which is written before the log, so a run stopped
    in between loses nothing. The curated table is written without the load.
    """
    raw, load = warehouse.read(RAW, RAW_TRANSACTIONS), of_load(source, ingested_at)
    warehouse.overwrite(REMOVALS, load_removal(raw, rates, load), tag)
    warehouse.append(REMOVED, raw.where(load), tag)
    warehouse.overwrite(RAW, raw.where(~load), tag)
    warehouse.overwrite("stg_transactions", curate_transactions(warehouse.read(RAW, RAW_TRANSACTIONS), rates), tag)
    return warehouse.read(REMOVALS)


def compact_raw_log(warehouse: Warehouse, tag: str | None = None) -> DataFrame:
    """Write the compacted raw log beside the raw log, which stays as it is, and return it."""
    warehouse.overwrite(COMPACTED, compacted_log(warehouse.read(RAW, RAW_TRANSACTIONS)), tag)
    return warehouse.read(COMPACTED)
