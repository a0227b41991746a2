"""Landed log files and lines: decoding checks, file hours and feeds.

Hourly log files sit under .../y=YYYY/m=MM/d=DD/h=HH/m=00/PT1H.json in one
container per feed; the second m= is the minute. These expressions read
that layout from a file path without listing any storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.sources.schemas import log_schema

READ_FEED_CONTAINER = "insights-logs-storageread"
WRITE_FEED_CONTAINER = "insights-logs-storagewrite"

# y=, the first m=, d= and h= directories of a log file path.
FILE_HOUR_PATTERN = "y=([0-9]{4})/m=([0-9]{2})/d=([0-9]{2})/h=([0-9]{2})"
ACCOUNT_DIR_PATTERN = "(?i)STORAGEACCOUNTS/([^/]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_of_path(path: Column | str) -> Column:
    """'read' or 'write' from the log container named in the path, else NULL."""
    p = _col(path)
    return F.when(p.contains(READ_FEED_CONTAINER), "read").when(p.contains(WRITE_FEED_CONTAINER), "write")


def file_hour(path: Column | str) -> Column:
    """UTC hour named by the y=/m=/d=/h= directories; NULL if absent or no such hour."""
    p = _col(path)
    parts = [F.regexp_extract(p, FILE_HOUR_PATTERN, i) for i in range(1, 5)]
    text = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "), parts[3], F.lit(":00:00"))
    return F.when(p.rlike(FILE_HOUR_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def monitored_account(path: Column | str) -> Column:
    """Lower-cased storage account named after STORAGEACCOUNTS/ in the path."""
    p = _col(path)
    return F.when(p.rlike(ACCOUNT_DIR_PATTERN), F.lower(F.regexp_extract(p, ACCOUNT_DIR_PATTERN, 1)))


def line_problem(line: Column | str) -> Column:
    """'empty', 'malformed' or NULL for a line that is one JSON object.

    A line is one object when the JSON parser can list its top-level keys,
    the trimmed text is braced, it is strict JSON, and it is one element when
    put into an array and one value when put into an object, which rules out
    trailing text and joined objects.
    """
    text = F.regexp_replace(_col(line), r"^\s+|\s+$", "")
    return (
        F.when(F.coalesce(text, F.lit("")) == "", F.lit("empty"))
        .when(
            F.json_object_keys(_col(line)).isNull() | ~(text.startswith("{") & text.endswith("}"))
            | F.try_parse_json(text).isNull()
            | ~F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
            | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNull(),
            F.lit("malformed"),
        )
    )


def record_time(line: Column | str) -> Column:
    """Event time of a raw JSON record (its time field), NULL if absent or unparsable."""
    return F.get_json_object(_col(line), "$.time").try_cast("timestamp")


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """source_file and line of every line in the files below a landing root."""
    return spark.read.option("recursiveFileLookup", "true").text(root).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))


def decoded_lines(lines: DataFrame) -> DataFrame:
    """The other columns of landed lines, then the log columns of the record in `line`.

    Absent fields are NULL; a line that is not a JSON object gives a row of
    NULLs; nested objects (identity) are kept as their JSON text. Blank
    lines hold no record and give no row.
    """
    kept = [c for c in lines.columns if c != "line"]
    full = lines.where(F.regexp_replace("line", r"^\s+|\s+$", "") != "")
    return full.select(*kept, F.from_json("line", log_schema()).alias("r")).select(*kept, "r.*")


# Where the logs of one monitored storage account land, for one feed.
FEED_ROOT = (
    "abfss://{container}@{log_account}.dfs.core.windows.net/resourceId=/subscriptions/{subscription}"
    "/resourceGroups/{resource_group}/providers/Microsoft.Storage/storageAccounts/{monitored_account}/blobServices/default/"
)
ACCOUNT_FIELDS = ("log_account", "subscription", "resource_group", "monitored_account")
FEED_CONTAINERS = {"read": READ_FEED_CONTAINER, "write": WRITE_FEED_CONTAINER}


@dataclass(frozen=True)
class MonitoredAccount:
    """A storage account whose requests are logged, by the names that its logs' paths are made of."""

    log_account: str
    subscription: str
    resource_group: str
    monitored_account: str

    def feed_root(self, feed: str) -> str:
        """Landing root of the 'read' or 'write' feed."""
        return FEED_ROOT.format(container=FEED_CONTAINERS[feed], **vars(self))


def feed_root_pattern() -> str:
    """Pattern of paths below a feed root, in any letter case; groups: container, then ACCOUNT_FIELDS."""
    containers = "|".join(FEED_CONTAINERS.values())
    named = FEED_ROOT.replace(".", "[.]").format(container=f"({containers})", **dict.fromkeys(ACCOUNT_FIELDS, "([^/]+)"))
    return f"(?i)^{named}"


def with_feed_names(files: DataFrame) -> DataFrame:
    """Add feed, the account fields and feed_root, read from source_file.

    Names are lower-cased, so that all spellings of one account are equal.
    Files below no feed root are left out.
    """
    pattern = feed_root_pattern()
    parts = [F.lower(F.regexp_extract("source_file", pattern, i)) for i in range(1, 2 + len(ACCOUNT_FIELDS))]
    named = files.where(F.col("source_file").rlike(pattern)).withColumns(
        {"feed": feed_of_path(parts[0])} | dict(zip(ACCOUNT_FIELDS, parts[1:])))
    template = FEED_ROOT.format(container="%s", **dict.fromkeys(ACCOUNT_FIELDS, "%s"))
    container = F.when(F.col("feed") == "read", READ_FEED_CONTAINER).otherwise(WRITE_FEED_CONTAINER)
    return named.withColumn("feed_root", F.format_string(template, container, *ACCOUNT_FIELDS))
