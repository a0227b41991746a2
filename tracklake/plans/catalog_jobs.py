"""Jobs over the metastore inventory: parsed locations, path scans, appends
and catalog quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions import paths
from tracklake.operators import catalog, lineage
from tracklake.operators.joins import broadcast_if_small
from tracklake.plans.inputs import LogInputs
from tracklake.sources import tables


def catalog_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows with parsed storage account, container and table path."""
    return catalog.catalog_locations(LogInputs(spark, data_dir).inventory())


def path_table_scan(spark: SparkSession, data_dir: str, column: str = "provider", value: str = "delta") -> DataFrame:
    """Read the inventory by its storage path, keeping rows where column == value."""
    LogInputs(spark, data_dir)
    return tables.path_table_scan(spark, tables.table_path(data_dir, tables.INVENTORY), column, value)


def batch_append(spark: SparkSession, data_dir: str, table_type: str = "VIEW") -> DataFrame:
    """Write the inventory to a new table path, append its view rows, read it back."""
    inventory = LogInputs(spark, data_dir).inventory()
    target = tables.new_scratch_dir(spark, "batch_append")
    inventory.write.mode("errorifexists").parquet(target)
    tables.batch_append(inventory.where(F.col("table_type") == table_type), target)
    return spark.read.parquet(target)


def catalog_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage locations claimed by two or more catalog table names."""
    return catalog.catalog_location_conflicts(LogInputs(spark, data_dir).inventory())


def catalog_unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows whose Location cannot give a storage key, with the reason."""
    return catalog.catalog_unresolved_locations(LogInputs(spark, data_dir).inventory())


def unused_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables that no cluster read or appended to: retire, not migrate."""
    inputs = LogInputs(spark, data_dir)
    locations = (
        lineage.with_match_path(inputs.events())
        .select(*lineage.LOCATION_KEYS)
        .distinct()
    )
    used = lineage.match_catalog(locations, inputs.catalog_keys()).select("table_name").distinct()
    parsed = catalog.catalog_locations(inputs.inventory())
    names = parsed.groupBy(
        F.concat(F.col("database_name"), F.lit("."), F.col("table_name")).alias("table_name")
    ).agg(
        F.array_sort(F.collect_set("table_type")).alias("table_types"),
        F.max(F.coalesce(F.col("storage_account") != "", F.lit(False))).alias("matchable"),
    )
    return names.join(used, "table_name", "left_anti")


def catalog_alternate_location_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accessed locations that no catalog table covers by the lineage rule, but
    that a catalog row names in another storage URL form (wasbs or abfs, blob
    or dfs endpoint), with the table and its Location: entries to fix so
    their accesses count in the lineage."""
    inputs = LogInputs(spark, data_dir)
    uncovered = lineage.uncataloged_table_paths(inputs.events(), inputs.catalog_keys())
    account, container, path = paths.any_form_location_parts(F.col("Location"))
    alternates = inputs.inventory().select(
        F.concat(F.col("database_name"), F.lit("."), F.col("table_name")).alias("table_name"),
        "Location",
        account.alias("_account"), container.alias("_container"), path.alias("_path"),
    ).where(F.col("_account").isNotNull()).distinct()
    keyed = uncovered.withColumn("_event_path", paths.event_match_path("table_path"))
    cond = (
        (keyed["storage_account"] == alternates["_account"])
        & (keyed["storage_container"] == alternates["_container"])
        & (keyed["_event_path"] == alternates["_path"])
    )
    return keyed.join(broadcast_if_small(alternates), cond).select(
        "storage_account", "storage_container", "table_path", "n_events", "table_name", "Location"
    )
