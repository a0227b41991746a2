"""Schemas of the storage access logs and of the tables built from them.

Two log schemas exist. The enforced one is all strings: it decodes every
record, whatever its number formats, and adds the five hour-directory
fields. The documented one types numbers as longs and nests the identity
object; it is offered as a view over the ingested strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 19 request properties, in log order.
PROPERTY_FIELDS = (
    "accessTier", "accountName", "clientRequestId", "conditionsUsed",
    "contentLengthHeader", "downloadRange", "etag", "lastModifiedTime",
    "metricResponseType", "objectKey", "referrerHeader", "requestHeaderSize",
    "requestBodySize", "responseBodySize", "responseHeaderSize",
    "serverLatencyMs", "serviceType", "tlsVersion", "userAgentHeader",
)

# Top-level record fields before and after `properties`, then the five
# hour-directory fields (year, month, day, hour, minute).
LEADING_FIELDS = (
    "callerIpAddress", "category", "correlationId", "durationMs", "identity",
    "location", "operationName", "operationVersion",
)
TRAILING_FIELDS = (
    "protocol", "resourceId", "resourceType", "schemaVersion", "statusCode",
    "statusText", "time", "uri",
)
HOUR_FIELDS = ("y", "m", "d", "h", "min")

# All 22 log columns, in table order.
LOG_COLUMNS = LEADING_FIELDS + ("properties",) + TRAILING_FIELDS + HOUR_FIELDS

# Columns the ingest adds to each record.
PROVENANCE_COLUMNS = ("source_file", "processing_time")

PROPERTIES_TYPE = StructType([StructField(f, StringType(), True) for f in PROPERTY_FIELDS])


def log_schema() -> StructType:
    """Enforced schema: 22 nullable columns, every leaf a string."""
    fields = [StructField(f, StringType(), True) for f in LEADING_FIELDS]
    fields.append(StructField("properties", PROPERTIES_TYPE, True))
    fields += [StructField(f, StringType(), True) for f in TRAILING_FIELDS + HOUR_FIELDS]
    return StructType(fields)


def ingested_log_schema() -> StructType:
    """Enforced schema plus provenance, as stored in the log tables."""
    return StructType(
        log_schema().fields
        + [
            StructField("source_file", StringType(), True),
            StructField("processing_time", TimestampType(), True),
        ]
    )


# Numeric fields that the documented schema types as longs.
LONG_FIELDS = ("durationMs", "statusCode")
LONG_PROPERTY_FIELDS = (
    "contentLengthHeader", "requestBodySize", "requestHeaderSize",
    "responseBodySize", "responseHeaderSize", "serverLatencyMs",
)


def identity_type() -> StructType:
    """Nested type of the identity object in the documented schema."""
    principal = StructType([StructField("id", StringType()), StructField("type", StringType())])
    authorization = StructType([
        StructField("action", StringType()),
        StructField("denyAssignmentId", StringType()),
        StructField("principals", ArrayType(principal)),
        StructField("reason", StringType()),
        StructField("result", StringType()),
        StructField("roleAssignmentId", StringType()),
        StructField("roleDefinitionId", StringType()),
        StructField("type", StringType()),
    ])
    delegated = StructType([
        StructField("objectId", StringType()),
        StructField("resourceId", StringType()),
        StructField("tenantId", StringType()),
    ])
    requester = StructType([
        StructField("appId", StringType()),
        StructField("audience", StringType()),
        StructField("objectId", StringType()),
        StructField("tenantId", StringType()),
        StructField("tokenIssuer", StringType()),
        StructField("upn", StringType()),
    ])
    return StructType([
        StructField("authorization", ArrayType(authorization)),
        StructField("delegatedResource", delegated),
        StructField("requester", requester),
        StructField("tokenHash", StringType()),
        StructField("type", StringType()),
    ])


def typed_log_schema() -> StructType:
    """Documented schema: longs for numbers, nested identity, no hour fields."""
    fields = []
    for f in LEADING_FIELDS:
        if f == "identity":
            fields.append(StructField(f, identity_type(), True))
        elif f in LONG_FIELDS:
            fields.append(StructField(f, LongType(), True))
        else:
            fields.append(StructField(f, StringType(), True))
    props = [
        StructField(f, LongType() if f in LONG_PROPERTY_FIELDS else StringType(), True)
        for f in PROPERTY_FIELDS
    ]
    fields.append(StructField("properties", StructType(props), True))
    for f in TRAILING_FIELDS:
        fields.append(StructField(f, LongType() if f in LONG_FIELDS else StringType(), True))
    return StructType(fields)
