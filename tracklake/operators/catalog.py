"""Metastore inventory: parsed locations, match keys and data-quality checks.

The inventory is a dimension table (one row per metastore table). Its match
keys are deduplicated before any join, and they are broadcast only after a
bounded row count has shown that they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions import paths


def catalog_locations(inventory: DataFrame) -> DataFrame:
    """Inventory rows with storage_account, storage_container and table_path in front."""
    loc = F.col("Location")
    return inventory.select(
        paths.location_account(loc).alias("storage_account"),
        paths.location_container(loc).alias("storage_container"),
        paths.location_table_path(loc).alias("table_path"),
        "*",
    )


def catalog_match_keys(inventory: DataFrame, any_form: bool = False) -> DataFrame:
    """Distinct (table_name, account, container, match_path) usable for matching.

    Rows with no account cannot match. match_path is the table path without
    trailing '/', so that one table listed with and without the slash counts
    once per event. any_form=True also reads Locations written in other
    storage URL forms (wasbs or abfs, blob endpoint).
    """
    if any_form:
        account, container, path = paths.any_form_location_parts(F.col("Location"))
        return inventory.select(
            F.concat(F.col("database_name"), F.lit("."), F.col("table_name")).alias("table_name"),
            account.alias("storage_account"),
            container.alias("storage_container"),
            path.alias("match_path"),
        ).where(F.col("storage_account").isNotNull() & (F.col("storage_account") != "")).distinct()
    parsed = catalog_locations(inventory)
    return (
        parsed.where(F.col("storage_account").isNotNull() & (F.col("storage_account") != ""))
        .select(
            F.concat(F.col("database_name"), F.lit("."), F.col("table_name")).alias("table_name"),
            F.col("storage_account"),
            F.col("storage_container"),
            paths.trim_trailing_slashes("table_path").alias("match_path"),
        )
        .distinct()
    )


def catalog_location_conflicts(inventory: DataFrame) -> DataFrame:
    """Locations claimed by two or more distinct table names."""
    keys = catalog_match_keys(inventory).where(F.col("table_name").isNotNull())
    return (
        keys.groupBy("storage_account", "storage_container", F.col("match_path").alias("table_path"))
        .agg(
            F.countDistinct("table_name").alias("n_tables"),
            F.array_sort(F.collect_set("table_name")).alias("table_names"),
        )
        .where(F.col("n_tables") >= 2)
    )


def catalog_unresolved_locations(inventory: DataFrame) -> DataFrame:
    """Inventory rows whose Location yields no usable storage key, with the first reason."""
    parsed = catalog_locations(inventory)
    reason = (
        F.when(F.col("Location").isNull(), "no_location")
        .when(F.col("storage_account") == "", "no_account")
        .when(F.col("storage_container") == "", "no_container")
        .when(paths.trim_trailing_slashes("table_path") == "", "no_path")
    )
    return (
        parsed.select("database_name", "table_name", "table_type", "Location", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
