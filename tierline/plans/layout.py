"""Where each layer's tables, checkpoints and saved schemas live.

Every table is stored under one storage root and registered in the session
catalog with an explicit location, so a new process (whose catalog starts
empty) finds the same files and extends them instead of failing on an
existing location. Names follow ``<schema>.<feed>_<suffix>`` with one
schema per layer.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tierline.sources.folders import join_path

SESSION_CATALOG = "spark_catalog"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate data named by the cluster's settings.

    The checkpoint folder (``spark.checkpoint.dir`` or the context's) comes
    first, then a folder inside the SQL warehouse. Both name storage every
    executor can reach on a cluster; nothing machine-local is invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return join_path(warehouse, "_scratch")
    raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the scratch root."""
    return join_path(scratch_root(spark), "tierline", f"{name}-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class Layout:
    """Storage root plus the catalog and schema names of each layer.

    All tables are made in ``catalog``, which must exist already, and can be read by
    their full names, ``<catalog>.<schema>.<table>``.
    """

    root: str
    catalog: str = SESSION_CATALOG
    bronze_schema: str = "test_bronze_schema"
    silver_schema: str = "test_silver_schema"
    gold_schema: str = "test_gold_schema"

    def table(self, schema: str, name: str) -> str:
        """Full name of a table."""
        return f"{self.catalog}.{schema}.{name}"

    def table_path(self, schema: str, name: str) -> str:
        return join_path(self.root, "tables", schema, name)

    def checkpoint(self, schema: str, name: str) -> str:
        return join_path(self.root, "checkpoints", schema, name)

    def schema_file(self, schema: str, name: str) -> str:
        """Saved stream schema, kept beside the stream's checkpoint."""
        return join_path(self.root, "checkpoints", schema, f"{name}.schema")

    def create_schemas(self, spark: SparkSession, *schemas: str) -> None:
        """Create layer schemas if missing; safe to repeat in every run."""
        if self.catalog != SESSION_CATALOG and not spark.conf.get(f"spark.sql.catalog.{self.catalog}", None):
            raise ValueError(f"there is no catalog {self.catalog!r} in this session")
        for s in schemas or (self.bronze_schema, self.silver_schema, self.gold_schema):
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.catalog}`.`{s}`")
