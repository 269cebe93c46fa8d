"""External catalog tables whose partitions point at the current folders of stored tables."""

from tillhouse.schema import to_ddl, sql_text
from tillhouse.warehouse.table import PARTITION_COLUMN, Table


def register(name: str, table: Table) -> None:
    """Register ``table`` as external table ``name``, replacing any external table of that name."""
    spark = table.spark
    with table.lock:
        if not _is_registered(name, table) or spark.table(name).columns != [
            *table.columns,
            PARTITION_COLUMN,
        ]:
            if spark.catalog.tableExists(name):
                if spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{name} isn't external; dropping it would delete its data"
                    )
                spark.sql(f"DROP TABLE {name}")
            location = sql_text(table.path)
            spark.sql(
                f"CREATE TABLE {name} ({to_ddl(table.columns)}, {PARTITION_COLUMN} string) USING parquet "
                f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {location} COMMENT {location} "
                "TBLPROPERTIES (position = 0)"
            )
        repoint(name, table)


def repoint(name: str, table: Table) -> None:
    """Sync the partition locations of ``name`` with the table's latest folders, if registered."""
    if not _is_registered(name, table):
        return
    sql, position = table.spark.sql, table.position()
    synced_position = int(
        sql(f"SHOW TBLPROPERTIES {name} (position)").collect()[0].value
    )
    if synced_position == position:
        return
    catalog_partitions = {
        row[0].partition("=")[2] for row in sql(f"SHOW PARTITIONS {name}").collect()
    }
    add_clauses = []
    for part, folder in table.partitions(after=synced_position, up_to=position).items():
        if part in catalog_partitions:
            sql(
                f"ALTER TABLE {name} {_partition_spec(part)} SET LOCATION {sql_text(folder)}"
            )
        else:
            add_clauses.append(f"{_partition_spec(part)} LOCATION {sql_text(folder)}")
    if add_clauses:
        sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    if stale_partitions := catalog_partitions - table.partitions(up_to=position).keys():
        sql(
            f"ALTER TABLE {name} DROP {', '.join(map(_partition_spec, stale_partitions))}"
        )
    # Without size statistics, Spark assumes even a small table is huge and plans a shuffle join.
    sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
    sql(f"ALTER TABLE {name} SET TBLPROPERTIES (position = {position})")


def _is_registered(name: str, table: Table) -> bool:
    catalog = table.spark.catalog
    return (
        catalog.tableExists(name) and catalog.getTable(name).description == table.path
    )


def _partition_spec(part: str) -> str:
    return f"PARTITION ({PARTITION_COLUMN} = {sql_text(part)})"
