"""Command-line interface. Run with ``python -m tillhouse <command>`` or ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.dashboard import TILES
from tillhouse.entities import CHANGING_ENTITIES, ENTITIES, Entity
from tillhouse.governance import catalog
from tillhouse.governance.shares import SHARES, ShareExport
from tillhouse.operators.bags import diff_snapshots
from tillhouse.plans import discover_queries
from tillhouse.schema import to_ddl
from tillhouse.session import session_builder
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.large_files import large_file_parser, list_large_files
from tillhouse.sources.stages import STAGES
from tillhouse.streaming import arrivals, devices, exports, summaries
from tillhouse.streaming.progress import sync_lag
from tillhouse.streaming.sync import SYNCED_ENTITIES, sync
from tillhouse.warehouse.build import build, rebuild_final
from tillhouse.warehouse.layout import Warehouse
from tillhouse.warehouse.loads import failed_files, load_new_files

LIVE_JOBS = {
    "sales-files": arrivals.sales_arrivals_job,
    "device-files": arrivals.device_arrivals_job,
    "store-totals": summaries.store_totals_job,
    "daily-attendance": summaries.DAILY_ATTENDANCE.job,
    "hourly-events": devices.hourly_counts_job,
    "device-states": devices.last_states_job,
}


class Commands:
    """CLI handlers, one method per subcommand. Each returns a result DataFrame or None."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        if "warehouse" in options:
            self.warehouse = Warehouse(spark, options.warehouse)
        if "landing" in options:
            self.inputs = Inputs(
                spark, options.inputs, options.landing, options.files_per_run
            )

    def build(self) -> DataFrame:
        """Create or replace all tables and views."""
        return build(self.warehouse, self.inputs, dict(self.options.grant))

    def publish(self) -> None:
        """Register all tables and views in the catalog; later writes keep them up to date."""
        catalog.publish_all(self.warehouse, dict(self.options.grant))

    def load(self) -> DataFrame:
        """Append new files to a raw table for the next sync, and list files that failed to load."""
        entity = self.options.entity
        large_path = self.options.large
        if large_path:
            files = list_large_files(self.spark, large_path)
            parser = large_file_parser(large_path, self.options.multi_line)
            load_new_files(self.warehouse, entity, files, parser=parser)
        else:
            load_new_files(self.warehouse, entity, self.inputs.files())
        if entity not in SYNCED_ENTITIES:
            rebuild_final(self.warehouse, self.inputs, entity)
        return failed_files(self.warehouse, entity)

    def backfill(self) -> None:
        """Create or replace a final table from its captured and loaded rows."""
        rebuild_final(self.warehouse, self.inputs, self.options.entity)

    def capture(self) -> None:
        """Diff two Parquet snapshots of a raw table and append the result to the change feed."""
        entity = self.options.entity
        reader = self.spark.read.schema(to_ddl(entity.raw_columns))
        old_df = reader.parquet(self.options.old)
        new_df = reader.parquet(self.options.new)
        changes_df = diff_snapshots(old_df, new_df, entity.key)
        self.inputs.append_to_feed(entity, changes_df, self.options.batch_no)

    def sync(self) -> None:
        """Sync final tables with their raw tables and the change feed."""
        if self.options.publish:
            catalog.publish_all(self.warehouse)
        sync(
            self.warehouse,
            self.inputs,
            self.options.entities or SYNCED_ENTITIES,
            self.options.once,
        )

    def follow(self) -> None:
        """Run the streaming jobs that update dashboard tiles and live metrics."""
        for name in self.options.jobs:
            job = LIVE_JOBS[name](self.warehouse, self.inputs)
            if self.options.once:
                job.run_once()
            else:
                job.start()
                job.watch()

    def export(self) -> None:
        """Write a consumer's masked export."""
        export = ShareExport(
            self.spark, SHARES[self.options.consumer], self.options.folder
        )
        exports.refresh_export(self.warehouse, export)

    def share(self) -> None:
        """Sync the source tables of a consumer's export and keep the export up to date."""
        export = ShareExport(
            self.spark, SHARES[self.options.consumer], self.options.folder
        )
        exports.start_export_sync(
            self.warehouse, self.inputs, export, self.options.once
        )

    def lag(self) -> DataFrame:
        """Show each sync's backlog and run time."""
        return sync_lag(
            self.warehouse, self.inputs, self.options.entities or SYNCED_ENTITIES
        )

    def tile(self) -> DataFrame:
        """Compute a dashboard tile from the stored final tables."""
        read_table = partial(self.warehouse.read, role=self.options.role)
        if self.options.name == "attendance":
            read_table = partial(
                read_table, start=self.options.start, end=self.options.end
            )
        return TILES[self.options.name](read_table)

    def query(self) -> DataFrame:
        """Run a predefined query directly against the input directory."""
        return discover_queries()[self.options.name](self.spark, self.options.inputs)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    result_df = getattr(Commands(spark, options), options.command)()
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.show, truncate=False)
    if "once" in options and not options.once:
        spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    input_args, warehouse_args, grant_args, schedule_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    input_args.add_argument(
        "--inputs", required=True, help="folder of raw tables and the change feed"
    )
    input_args.add_argument(
        "--landing", help="folder of loose files, with one subfolder per stage"
    )
    input_args.add_argument(
        "--files-per-run", type=int, help="most input files in one micro-batch"
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    grant_args.add_argument(
        "--grant", type=_parse_grant, action="append", default=[], metavar="USER=ROLE"
    )
    schedule_args.add_argument(
        "--once", action="store_true", help="do what is pending, then stop"
    )
    output_args.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_args.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, parents=parents, help=getattr(Commands, name).__doc__
        )

    add_command("build", input_args, warehouse_args, grant_args, output_args)
    add_command("publish", warehouse_args, grant_args)

    load_parser = add_command("load", input_args, warehouse_args, output_args)
    load_parser.add_argument("entity", type=partial(_parse_entity, STAGES))
    load_parser.add_argument(
        "--large", metavar="PATH", help="read these files in splits instead"
    )
    load_parser.add_argument(
        "--multi-line", action="store_true", help="large JSON records span lines"
    )

    add_command("backfill", input_args, warehouse_args).add_argument(
        "entity", type=partial(_parse_entity, ENTITIES)
    )

    capture_parser = add_command("capture", input_args)
    capture_parser.add_argument(
        "entity", type=partial(_parse_entity, CHANGING_ENTITIES)
    )
    capture_parser.add_argument("old")
    capture_parser.add_argument("new")
    capture_parser.add_argument(
        "--batch-no", type=int, required=True, help="number of the change set"
    )

    sync_parser = add_command("sync", input_args, warehouse_args, schedule_args)
    sync_parser.add_argument(
        "--publish", action="store_true", help="name the tables in the catalog"
    )
    for subparser in (
        sync_parser,
        add_command("lag", input_args, warehouse_args, output_args),
    ):
        subparser.add_argument(
            "entities", nargs="*", type=partial(_parse_entity, SYNCED_ENTITIES)
        )

    follow_parser = add_command("follow", input_args, warehouse_args, schedule_args)
    follow_parser.add_argument("jobs", nargs="+", choices=LIVE_JOBS)

    for subparser in (
        add_command("export", warehouse_args),
        add_command("share", input_args, warehouse_args, schedule_args),
    ):
        subparser.add_argument("consumer", choices=SHARES)
        subparser.add_argument("folder")

    tile_parser = add_command("tile", warehouse_args, output_args)
    tile_parser.add_argument("name", choices=TILES)
    tile_parser.add_argument(
        "--role", help="the reader's role; without one, every mask applies"
    )
    tile_parser.add_argument(
        "--start", type=date.fromisoformat, help="first day of the attendance tile"
    )
    tile_parser.add_argument(
        "--end", type=date.fromisoformat, help="last day of the attendance tile"
    )

    query_parser = add_command("query", output_args)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--inputs", required=True, help="folder of raw tables and the change feed"
    )
    return parser


def _parse_entity(allowed_entities: Sequence[Entity], name: str) -> Entity:
    entities_by_name = {entity.name: entity for entity in allowed_entities}
    if name not in entities_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(entities_by_name)}")
    return entities_by_name[name]


def _parse_grant(text: str) -> tuple[str, str]:
    user, _, role = text.partition("=")
    if not user or not role:
        raise argparse.ArgumentTypeError("expected USER=ROLE")
    return user, role
