"""Sync progress and lag reports, built from the run logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    now,
    struct,
    timestamp_diff,
    zeroifnull,
)

from tillhouse.entities import Entity
from tillhouse.operators.bags import union_all
from tillhouse.sources.inputs import SENT_AT, Inputs
from tillhouse.streaming.sync import run_log
from tillhouse.warehouse.finals import open_final_table
from tillhouse.warehouse.layout import Warehouse


def sync_summary(warehouse: Warehouse, entities: Sequence[Entity]) -> DataFrame:
    """Report each final table's seed row count, changes read since, and current row count."""

    def summarize_entity(entity: Entity) -> DataFrame:
        final_table = open_final_table(warehouse, entity)
        dfs = [
            final_table.seed_rows().select(lit(True).alias("before")),
            final_table.table.read().select(lit(True).alias("after")),
            run_log(warehouse, entity).read(),
        ]
        return union_all(dfs).select(
            lit(entity.name).alias("entity"),
            count("before").alias("rows_before"),
            zeroifnull(F.sum("rows_read")).alias("changes_read"),
            F.max("last_batch_no").alias("last_batch_no"),
            count("after").alias("rows_after"),
        )

    return union_all(map(summarize_entity, entities))


def sync_lag(
    warehouse: Warehouse, inputs: Inputs, entities: Sequence[Entity]
) -> DataFrame:
    """Report each sync's backlog, run durations, and whether it is on schedule.

    The backlog counts rows that are loaded but not yet applied, plus rows in input files newer than
    the last one read. A sync is on schedule if its last run took at most one interval and it either
    has no backlog or ran within the last two intervals: one for the next trigger and one for the
    run itself.
    """
    runs_df = union_all(
        run_log(warehouse, entity).read().withColumn("entity", lit(entity.name))
        for entity in entities
    )
    high_water_marks = dict(runs_df.groupBy("entity").agg(F.max(SENT_AT)).collect())

    def count_backlog(entity: Entity) -> DataFrame:
        final_table = open_final_table(warehouse, entity)
        unread_df = inputs.sent_after(entity, high_water_marks.get(entity.name, -1))
        pending_df = final_table.raw.read_batches(final_table.pending_loads())
        backlog_df = unread_df.select().union(pending_df.select())
        return backlog_df.select(
            lit(entity.name).alias("entity"), count("*").alias("waiting")
        )

    schedules = [
        struct(
            lit(e.name).alias("entity"), lit(60 * e.refresh_minutes).alias("interval")
        )
        for e in entities
    ]
    dfs = [
        warehouse.spark.range(1).select(inline(array(*schedules))),
        *map(count_backlog, entities),
        runs_df,
    ]
    report_df = (
        union_all(dfs)
        .groupBy("entity")
        .agg(
            F.max("interval").alias("schedule_seconds"),
            count("finished_at").alias("runs"),
            zeroifnull(F.sum("rows_read")).alias("rows_read"),
            F.sum("waiting").alias("backlog_rows"),
            max_by("rows_read", "finished_at").alias("last_run_rows"),
            max_by("run_seconds", "finished_at").alias("last_run_seconds"),
            F.max("run_seconds").alias("longest_run_seconds"),
            timestamp_diff("SECOND", F.max("finished_at"), now()).alias("idle_seconds"),
        )
    )
    interval = col("schedule_seconds")
    within_interval = zeroifnull("last_run_seconds") <= interval
    ran_recently = coalesce(col("idle_seconds") <= 2 * interval, lit(False))
    return report_df.withColumn(
        "on_schedule", within_interval & ((col("backlog_rows") <= 0) | ran_recently)
    )
