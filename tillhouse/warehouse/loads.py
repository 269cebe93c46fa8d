"""Load landed files into raw tables exactly once."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, expr

from tillhouse.entities import Entity
from tillhouse.operators.joins import find_new_rows, with_keys
from tillhouse.session import cached
from tillhouse.sources.external import ExternalTable
from tillhouse.sources.stages import WHOLE_FILE_PARSER, Parser
from tillhouse.warehouse.layout import Warehouse
from tillhouse.warehouse.table import Batch, Table

log = logging.getLogger(__name__)

_CAPTURED = "captured"
_FAILED_FILE_FILTER = "status NOT IN ('ok', 'empty')"


def load_new_files(
    warehouse: Warehouse,
    entity: Entity,
    files_df: DataFrame,
    label: str = "",
    parser: Parser = WHOLE_FILE_PARSER,
) -> DataFrame:
    """Append rows from the entity's unprocessed files to the raw table and return those rows.

    Files are identified by path, so a corrected file must land under a new name. Every file is
    recorded in the load history before the raw table is written. After a crash between the two
    writes, the next load uses the history to retry exactly the files missing from the raw table.
    """
    raw_table = warehouse.raw(entity)
    history_table = warehouse.load_history(entity)
    with raw_table.lock:
        label = label or _on_demand_load_label(raw_table, history_table)
        recorded_files_df = history_table.read_labelled(label)
        if recorded_files_df is not None:
            files_df = with_keys(files_df, recorded_files_df, ["file_path"])
        elif history_table.position():
            files_df = find_new_rows(files_df, history_table.read(), ["file_path"])

        with cached(parser.parse(entity, files_df)) as parsed_df:
            if recorded_files_df is None:
                _write_load_report(
                    entity,
                    parser.report(parsed_df),
                    partial(history_table.append, label=label),
                )
            raw_table.append(parser.rows(parsed_df), label)
        return raw_table.read_labelled(label)


def reload_all_files(warehouse: Warehouse, entity: Entity, files_df: DataFrame) -> None:
    """Create or replace the raw table from an external table over all the entity's files."""
    with cached(WHOLE_FILE_PARSER.parse(entity, files_df)) as parsed_df:
        raw_df = ExternalTable(entity, WHOLE_FILE_PARSER.rows(parsed_df)).rows
        _write_load_report(
            entity,
            WHOLE_FILE_PARSER.report(parsed_df),
            warehouse.load_history(entity).replace,
        )
        warehouse.raw(entity).replace(raw_df)


def store_captured(warehouse: Warehouse, entity: Entity, rows: DataFrame) -> None:
    """Append the rows captured before any file landed to the raw table, unless already stored."""
    warehouse.raw(entity).append(rows, _CAPTURED)


def loads_after(raw_table: Table, position: int) -> list[Batch]:
    """Return the raw table batches loaded from files after ``position``."""
    return [
        batch
        for batch in raw_table.batches()
        if batch.number > position and batch.label != _CAPTURED
    ]


def failed_files(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the load history of files that were rejected or only partially loaded."""
    return warehouse.load_history(entity).read().filter(_FAILED_FILE_FILTER)


def _on_demand_load_label(raw_table: Table, history_table: Table) -> str:
    """Return the last non-streaming load's label if that load is incomplete, else a new label."""
    last_step = history_table.last_step("load")
    is_incomplete = last_step is not None and last_step != raw_table.last_step("load")
    return f"load.{last_step if is_incomplete else history_table.position()}"


def _write_load_report(
    entity: Entity, report_df: DataFrame, write: Callable[[DataFrame], None]
) -> None:
    """Write the load report and log a warning if any files failed."""
    observation = Observation()
    write(
        report_df.observe(
            observation, count_if(expr(_FAILED_FILE_FILTER)).alias("failed")
        )
    )
    if failed_count := observation.get.get("failed"):
        log.warning(
            "%d %s files failed wholly or in part; see their history",
            failed_count,
            entity.name,
        )
