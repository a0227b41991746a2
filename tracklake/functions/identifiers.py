"""Column expressions for request identifiers, event times and client agents.

Every function maps Columns to a Column and stays inside Spark's JVM
expression engine, so a whole log scan runs in one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a cluster id inside a request id: four digits, six digits, then
# lower-case letters or digits, e.g. "0301-231237-01xdjoee".
CLUSTER_ID_PATTERN = "([0-9]{4}-[0-9]{6}-[a-z0-9]+)"

# Separator between the cluster id and the per-request part of a request id.
REQUEST_ID_SEPARATOR = "--"

# Token that marks the cluster runtime in the user-agent header.
CLUSTER_AGENT_TOKEN = "databricks"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(time: Column | str = "time") -> Column:
    """Log time text as a timestamp; digits past microseconds are dropped.

    Unparsable text gives NULL instead of failing the job (ANSI mode).
    """
    return _col(time).try_cast("timestamp")


def cluster_id_by_pattern(request_id: Column | str) -> Column:
    """First cluster id found anywhere in the request id; '' if none, NULL on NULL."""
    return F.regexp_extract(_col(request_id), CLUSTER_ID_PATTERN, 1)


def cluster_id_by_prefix(request_id: Column | str) -> Column:
    """Request id text before its first '--'; the whole text if there is none."""
    return F.split_part(_col(request_id), F.lit(REQUEST_ID_SEPARATOR), F.lit(1))


def has_cluster_id(request_id: Column | str, strict: bool = True) -> Column:
    """True when the request carries a cluster id.

    strict: the id must contain a match of the cluster-id pattern.
    not strict: the request id merely has to be present.
    """
    rid = _col(request_id)
    if strict:
        return F.coalesce(rid.rlike(CLUSTER_ID_PATTERN), F.lit(False))
    return rid.isNotNull()


def is_cluster_agent(user_agent: Column | str, token: str = CLUSTER_AGENT_TOKEN) -> Column:
    """True when the lower-cased user agent contains the token; NULL agents are False."""
    return F.coalesce(F.lower(_col(user_agent)).contains(token.lower()), F.lit(False))


def client_name(user_agent: Column | str) -> Column:
    """Client product of a user agent: text up to the first '/' or ',', trimmed."""
    return F.trim(F.regexp_extract(_col(user_agent), "^([^/,]*)", 1))


def integer_or_null(text: Column | str) -> Column:
    """Digits-only text (optionally signed) as a bigint, else NULL (also beyond its range)."""
    c = F.trim(_col(text))
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("bigint"))
