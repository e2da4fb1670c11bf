"""Bring a new export into the customer base: repair, set aside, merge and score."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope import schema
from retailscope.config import DEFAULT_CONFIG, SegmentationConfig
from retailscope.operators.enrich import enrich
from retailscope.operators.repair import repair_records
from retailscope.operators.snapshot import per_customer
from retailscope.sources.tables import write_table

log = logging.getLogger("retailscope")

# Where a record comes from; in this order, the greatest is the one to keep.
ORIGIN = {"is_new": "boolean", "file_name": "string", "line_no": "bigint", schema.EXPORTED_AT: "timestamp_ntz"}


@dataclass
class RefreshedBase:
    customers: DataFrame
    set_aside: DataFrame
    #: Customers by what happened to them: new, replaced or unchanged.
    changes: dict[str, int]


def _with_origin(records: DataFrame, is_new: bool) -> DataFrame:
    origin = {c: F.col(c) if c in records.columns else F.lit(None).cast(t) for c, t in ORIGIN.items()}
    return records.select(*schema.RAW_NAMES, *(c.alias(n) for n, c in (origin | {"is_new": F.lit(is_new)}).items()))


def merge_records(usable: DataFrame) -> DataFrame:
    """One record for each customer: the last line of the last new file, or else the latest existing one.

    ``change`` tells whether the customer is new, replaced or unchanged. Very many
    records of one customer stay the work of many tasks.
    """
    rest = [c for c in schema.RAW_NAMES if c != "customer_id"]
    merged = per_customer(usable, F.max(F.struct(*ORIGIN, *rest)).alias("kept"), F.every("is_new").alias("unknown"))
    change = F.when(~F.col("kept.is_new"), "unchanged").when(F.col("unknown"), "new").otherwise("replaced")
    return merged.select("customer_id", *(f"kept.{c}" for c in rest), "kept.is_new", change.alias("change"))


def refresh_job(
    new: DataFrame, existing: DataFrame, labels: DataFrame, out_dir: str, config: SegmentationConfig = DEFAULT_CONFIG
) -> RefreshedBase:
    """Write the merged and newly scored customer base, and apart from it the records that can't be used.

    ``new`` has the file and line number of each record, ``existing`` the export
    time. Records without a customer id or a known frequency label are set aside
    after the repair and never replace a usable one. Fails before the base is
    written if revenue quartiles coincide.
    """
    records = _with_origin(new, True).unionByName(_with_origin(existing, False))
    repaired = repair_records(records, labels)
    usable = F.col("customer_id").isNotNull() & F.col("is_mapped")
    set_aside = write_table(repaired.where(~usable).drop("is_mapped"), os.path.join(out_dir, "set_aside"))
    merged = write_table(merge_records(repaired.where(usable)), os.path.join(out_dir, "merged"))
    customers = write_table(enrich(merged, labels, config, keep=["is_new"]), os.path.join(out_dir, "customers"))
    changes = {"new": 0, "replaced": 0, "unchanged": 0} | {r["change"]: r["count"] for r in merged.groupBy("change").count().collect()}
    log.info("customers: %s", changes)
    return RefreshedBase(customers, set_aside, changes)
