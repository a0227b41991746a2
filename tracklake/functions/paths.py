"""Column expressions that take storage URIs and catalog locations apart.

A storage location is the triple (account, container, table path). Logs
give it through the request URI, the catalog through a table's Location.
All parsing is native Spark string and regex functions: no Python worker
is involved, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generic URI split: group 1 is the authority, group 2 the path, neither
# decoded; the query string and fragment are left out.
URI_PARTS_PATTERN = "^[^:/?#]+://([^/?#]*)([^?#]*)"

# Table-path markers, in priority order: partition directories (encoded
# and plain), then transaction-log, data, metadata and commit files.
TABLE_PATH_MARKERS = ("%3D", "=", "_delta_log", "part-", ".json", ".csv", "_committed", ".crc", ".parquet")

# Once the path is cut just before the winning marker, the table path is
# everything between the container segment and the last '/'.
_TABLE_DIRS_PATTERN = "^/[^/]*/(.*)/[^/]*$"

# Catalog Location parts, for abfss://<container>@<account>.dfs.core.windows.net/<path>
LOCATION_ACCOUNT_PATTERN = "@(.*?)[.]dfs"
LOCATION_CONTAINER_PATTERN = "://(.*?)@"
LOCATION_PATH_PATTERN = "windows[.]net/(.*)"

# Pattern-based URI parsing, kept to compare against the marker rules.
REGEX_ACCOUNT_PATTERN = "^https://(.*?)[.]dfs"
REGEX_CONTAINER_PATTERN = "https?://[^/]+/([^/?&]*)"
REGEX_FILE_KEY_PATTERN = "https?://[^/]+/[^/]+/([^/?&]+(?:/[^/?&]+)*)"
REGEX_TABLE_PATH_PATTERN = "^(.*?)/[^/]*(?:_delta_log|[.][^.]+$)"

# Access-summary rule: the URI up to the first '/_delta' or '/part-'.
URI_TABLE_PREFIX_PATTERN = "^(.*?)/(?:_delta|part-)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uri_authority(uri: Column | str) -> Column:
    return F.regexp_extract(_col(uri), URI_PARTS_PATTERN, 1)


def uri_path(uri: Column | str) -> Column:
    return F.regexp_extract(_col(uri), URI_PARTS_PATTERN, 2)


def uri_account(uri: Column | str) -> Column:
    """Storage account: the URI authority up to its first '.'."""
    return F.split_part(uri_authority(uri), F.lit("."), F.lit(1))


def uri_container(uri: Column | str) -> Column:
    """Container: the first segment of the URI path; '' if absent."""
    return F.split_part(uri_path(uri), F.lit("/"), F.lit(2))


def marker_position(path: Column) -> Column:
    """1-based position of the highest-priority marker present in the path.

    A marker of higher priority wins even when a lower one lies further
    left, so this is a coalesce over markers, not one regex alternation.
    """
    return F.coalesce(*[F.nullif(F.instr(path, m), F.lit(0)) for m in TABLE_PATH_MARKERS])


def path_table_dirs(path: Column) -> Column:
    """Table directory of a raw URI path by the marker rules; NULL with no marker."""
    pos = marker_position(path)
    before_marker = F.left(path, pos - 1)
    return F.regexp_extract(before_marker, _TABLE_DIRS_PATTERN, 1)


def uri_table_path(uri: Column | str) -> Column:
    """Table path of a request URI: the segments after the container up to the
    first segment holding the winning marker; '' for files at the container
    root and NULL when no marker is present."""
    return path_table_dirs(uri_path(uri))


def uri_partition_path(uri: Column | str) -> Column:
    """Partition directories (name=value) that follow the table path in a request URI, decoded; '' without any."""
    path = uri_path(uri)
    position = marker_position(path)
    # From the segment that holds the marker on.
    rest = F.concat(F.substring_index(F.left(path, position - 1), "/", -1), F.substr(path, position))
    segments = F.transform(F.split(rest, "/"), decode_path)
    other = F.array_position(F.transform(segments, lambda s: s.contains("=")), False)
    kept = F.when(other == 0, segments).otherwise(F.slice(segments, F.lit(1), F.greatest(other - 1, F.lit(0)).cast("int")))
    return F.array_join(kept, "/")


# Equivalent test for "the table path is not NULL": a marker somewhere in
# the URI path (after the authority, before the query or fragment).
HAS_TABLE_MARKER_PATTERN = (
    "^[^:/?#]+://[^/?#]*/[^?#]*(?:%3D|=|_delta_log|part-|[.]json|[.]csv|_committed|[.]crc|[.]parquet)"
)


def uri_has_table_marker(uri: Column | str) -> Column:
    """True when uri_table_path(uri) is not NULL, with one regex test instead
    of the full marker evaluation; NULL uri gives False."""
    return F.coalesce(_col(uri).rlike(HAS_TABLE_MARKER_PATTERN), F.lit(False))


def uri_table_prefix(uri: Column | str) -> Column:
    """URI up to the first '/_delta' or '/part-'; '' when neither occurs."""
    return F.regexp_extract(_col(uri), URI_TABLE_PREFIX_PATTERN, 1)


def location_account(location: Column | str) -> Column:
    return F.regexp_extract(_col(location), LOCATION_ACCOUNT_PATTERN, 1)


def location_container(location: Column | str) -> Column:
    return F.regexp_extract(_col(location), LOCATION_CONTAINER_PATTERN, 1)


def location_table_path(location: Column | str) -> Column:
    """Path after 'windows.net/', trailing '/' kept; '' if absent."""
    return F.regexp_extract(_col(location), LOCATION_PATH_PATTERN, 1)


# Any storage URL form of a location: scheme://<container>@<account>.<dfs|blob>.<host...>/<path>
ANY_FORM_LOCATION_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*://([^@/]+)@([^./]+)[.](?:dfs|blob)[.][^/]*/?(.*)$"


def any_form_location_parts(location: Column | str) -> tuple[Column, Column, Column]:
    """(account, container, path without trailing '/') of a Location in any
    storage URL form (abfss, abfs, wasbs, wasb; dfs or blob endpoint);
    NULLs when the Location has no such form."""
    loc = _col(location)
    ok = loc.rlike(ANY_FORM_LOCATION_PATTERN)
    account = F.when(ok, F.regexp_extract(loc, ANY_FORM_LOCATION_PATTERN, 2))
    container = F.when(ok, F.regexp_extract(loc, ANY_FORM_LOCATION_PATTERN, 1))
    path = F.when(ok, trim_trailing_slashes(F.regexp_extract(loc, ANY_FORM_LOCATION_PATTERN, 3)))
    return account, container, path


def object_key_field(object_key: Column | str, n: int) -> Column:
    """Field n (from 1) of an objectKey split on '/'; '' if absent."""
    return F.split_part(_col(object_key), F.lit("/"), F.lit(n))


def account_with_fallback(account_name: Column | str, object_key: Column | str) -> Column:
    """Logged account name, else the account segment of the objectKey."""
    return F.coalesce(_col(account_name), object_key_field(object_key, 2))


def trim_trailing_slashes(path: Column | str) -> Column:
    return F.regexp_replace(_col(path), "/+$", "")


def decode_path(path: Column | str) -> Column:
    """Percent-decode a path, keeping '+' as '+' and undecodable text raw.

    The decoder puts U+FFFD where bytes are no UTF-8 text. A path that gains
    such characters was not decodable.
    """
    p = _col(path)
    decoded = F.try_url_decode(F.replace(p, F.lit("+"), F.lit("%2B")))
    gained = decoded.contains("\ufffd") & (
        F.regexp_count(decoded, F.lit("\ufffd")) > F.regexp_count(p, F.lit("(?i)\ufffd|%EF%BF%BD")))
    return F.when(decoded.isNull() | gained, p).otherwise(decoded)


def event_match_path(table_path: Column | str) -> Column:
    """Event side of the location match: decoded, without trailing '/'."""
    return trim_trailing_slashes(decode_path(table_path))


def regex_account(uri: Column | str) -> Column:
    return F.regexp_extract(_col(uri), REGEX_ACCOUNT_PATTERN, 1)


def regex_container(uri: Column | str) -> Column:
    return F.regexp_extract(_col(uri), REGEX_CONTAINER_PATTERN, 1)


def regex_file_key(uri: Column | str) -> Column:
    return F.regexp_extract(_col(uri), REGEX_FILE_KEY_PATTERN, 1)


def regex_table_path(file_key: Column | str) -> Column:
    return F.regexp_extract(_col(file_key), REGEX_TABLE_PATH_PATTERN, 1)


def strip_scheme_authority_container(prefix: Column | str) -> Column:
    """Drop a leading 'scheme://authority/container/' from a URI prefix.

    NULL when the prefix is '' or has no such leading part."""
    p = _col(prefix)
    rest = F.regexp_extract(p, "^[^:/?#]+://[^/?#]*/[^/]*/(.*)$", 1)
    has_part = p.rlike("^[^:/?#]+://[^/?#]*/[^/]*/")
    return F.when(has_part, rest)
