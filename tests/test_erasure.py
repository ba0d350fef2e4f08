"""Deletion requests on the given tables: what goes, what stays, and the reports afterwards."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from helpers import data_dir, same_rows
from shiftwatch import jobs, serving
from shiftwatch.plans.registry import REPORTS
from shiftwatch.serving import erasure
from shiftwatch.sources import TABLE_NAMES

AS_OF = dt.date(2026, 2, 28)


def read(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_requested_clients_leave_all_tables_and_reports(spark, scratch):
    source, root = data_dir("odd"), os.path.join(scratch, uuid.uuid4().hex)
    yesterday = AS_OF - dt.timedelta(days=1)
    pings = {name: read(spark, source, name).withColumn("client", F.col("client_id" if name.startswith("core") else "client_info.client_id")) for name in TABLE_NAMES}
    wanted = sorted({r[0] for df in pings.values() for r in df.where("client LIKE '%3'").select("client").collect()})
    requests = spark.createDataFrame([(c,) for c in [*wanted, wanted[0], None, "unknown"]], "client_id string")
    jobs.deploy_all_reports(spark, source, AS_OF, root, report="client_outcomes")
    summary = jobs.erase_clients(spark, source, requests, f"{root}/new", AS_OF, root).collect()

    for name, df in pings.items():
        kept = df.where("client IS NULL OR client NOT LIKE '%3'").drop("client")
        same_rows([(str(r),) for r in read(spark, f"{root}/new", name).collect()], [(str(r),) for r in kept.collect()])
        counted = [r for r in summary if r["table_name"] == name]
        assert sum(r["rows_before"] for r in counted) == df.count() and sum(r["rows_erased"] for r in counted) == df.count() - kept.count() > 0
    gone = {(name, r[0]) for name, df in pings.items() for r in df.where("client LIKE '%3'").select("document_id").collect()}
    left = [r for r in read(spark, source, "ping_landings").collect() if (r["source"], r["document_id"]) not in gone]
    same_rows([tuple(r) for r in read(spark, f"{root}/new", "ping_landings").collect()], [tuple(r) for r in left])

    tables, _ = jobs.open_tables(spark, f"{root}/new", AS_OF)
    stored = serving.read_table(spark, root, "client_outcomes", serving.STABLE).where(F.col("date") == F.lit(yesterday))
    same_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in REPORTS["client_outcomes"].build(tables, AS_OF, yesterday, yesterday, serving.STABLE).collect()])
    again = erasure.write_without_clients(spark, f"{root}/new", requests, f"{root}/again")
    assert again.where("rows_erased > 0").count() == 0
