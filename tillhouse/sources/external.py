"""External tables: typed views for querying files in place."""

from pyspark.sql import DataFrame

from tillhouse.entities import Entity
from tillhouse.functions.convert import conform_to_schema
from tillhouse.sources.stages import WHOLE_FILE_PARSER


class ExternalTable:
    """Temporary view ``<entity>_external`` over a file scan. Creating it reads no files."""

    def __init__(self, entity: Entity, source_df: DataFrame):
        self.name = f"{entity.name}_external"
        self.rows = conform_to_schema(source_df, entity.stored_raw_columns)
        self.rows.createOrReplaceTempView(self.name)

    @classmethod
    def over_stage(cls, entity: Entity, files_df: DataFrame) -> "ExternalTable":
        """Create an external table over the loadable rows in the entity's staged files."""
        return cls(
            entity, WHOLE_FILE_PARSER.rows(WHOLE_FILE_PARSER.parse(entity, files_df))
        )

    def refreshed(self) -> DataFrame:
        """Refresh and return the table, picking up files added since it was created."""
        spark = self.rows.sparkSession
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)
