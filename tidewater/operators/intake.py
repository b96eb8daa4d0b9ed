"""Event intake: validate raw request bodies, stamp and fingerprint accepted events, route them.

Every step is a column expression over ``(request_id, endpoint, body,
received_at)``, so the same projection serves a batch table and a stream.
Bodies are parsed once into a VARIANT, which keeps JSON types: the policy
check can tell the number 0 or ``false`` (rejected) from the text "0".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICY_ENDPOINT = "ingest-policy"
CLAIM_ENDPOINT = "ingest-claim"
CLAIM_ROUTE = "claims"
SOURCE_SYSTEM = "CP_PLATFORM"
# Keys a claim body must carry (null values are allowed).
REQUIRED_CLAIM_KEYS = ("claim_id", "policy_id", "claim_amount", "claim_date")
# Fields run together, in this order, into the event fingerprint.
FINGERPRINT_FIELDS = ("policy_id", "claim_id", "timestamp")
STAMP_FIELDS = ("ingestion_timestamp", "event_hash", "source_system")

STATUS_ACCEPTED, STATUS_INVALID, STATUS_FAILED, STATUS_UNKNOWN = 202, 400, 500, 404


def _path(field: str) -> str:
    return "$." + field


def parse_body(df: DataFrame) -> DataFrame:
    """Adds ``_v`` (the parsed body; null when malformed) and ``_is_object``.

    The parser ignores text behind the first value. The body is therefore parsed as the first element of an array
    whose second element is the body's hash: only a body that is one whole value leaves that hash in second place.
    """
    digest = F.md5("body")
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == digest
    v = F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))
    return df.withColumn("_v", v).withColumn("_is_object", F.try_variant_get(F.col("_v"), "$", "map<string,variant>").isNotNull())


def _falsy(x: Column) -> Column:
    """Truthiness of a JSON value as a dynamic language sees it: absent, null, '', 0, false, [] or {} are false."""
    text = F.to_json(x)
    numeric_zero = F.try_variant_get(x, "$", "double") == 0
    kind = F.schema_of_variant(x)
    is_number = kind.startswith("BIGINT") | kind.startswith("INT") | kind.startswith("DECIMAL") | kind.startswith("DOUBLE") | kind.startswith("FLOAT") | kind.startswith("SMALLINT") | kind.startswith("TINYINT")
    return (
        x.isNull()
        | F.is_variant_null(x)
        | text.isin('""', "false", "[]", "{}")
        | (is_number & F.coalesce(numeric_zero, F.lit(False)))
    )


def _text(x: Column) -> Column:
    """A JSON scalar as text the way it is written: strings unquoted, numbers as digits; null when absent or null."""
    return F.when(x.isNull() | F.is_variant_null(x), F.lit(None)).otherwise(F.try_variant_get(x, "$", "string"))


def _as_written(body: Column, v: Column, field: str) -> Column:
    """A field's text as ``_text`` gives it, but a number the way the body writes it (1.50 stays 1.50).

    Parsing normalises numbers, so their text is looked up in the body: the number behind the field's name outside all
    nested objects and arrays. Of a repeated name the last one counts.
    """
    value = F.try_variant_get(v, _path(field), "variant")
    named = rf'"{field}"\s*:\s*-?[0-9][0-9.eE+-]*'
    unescaped = F.regexp_replace(body, r"\\.", "")
    tokens = F.regexp_extract_all(unescaped, F.lit(rf'{named}|"[^"]*"|[{{}}\[\]]'), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("found"))
    follow = lambda state, token: F.struct(
        (state["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)).alias("depth"),
        F.when((state["depth"] == 1) & token.rlike(rf"^{named}$"), token).otherwise(state["found"]).alias("found"),
    )
    number = F.aggregate(tokens, start, follow, lambda state: F.regexp_extract(state["found"], r"[-0-9][0-9.eE+-]*$", 0))
    return F.coalesce(F.when(F.schema_of_variant(value).rlike("INT|DECIMAL|DOUBLE|FLOAT"), number), _text(value))


def event_fingerprint(body: Column, v: Column, fields=FINGERPRINT_FIELDS) -> Column:
    """Lowercase MD5 hex of the fields run together, as the body writes them; an absent or null field is written None."""
    return F.md5(F.concat(*[F.coalesce(_as_written(body, v, f), F.lit("None")) for f in fields]))


def intake_status(endpoint: Column, v: Column, is_object: Column) -> Column:
    et = F.try_variant_get(v, "$.event_type", "variant")
    missing_key = F.lit(False)
    for k in REQUIRED_CLAIM_KEYS:
        missing_key = missing_key | F.try_variant_get(v, _path(k), "variant").isNull()
    return (
        F.when(~endpoint.isin(POLICY_ENDPOINT, CLAIM_ENDPOINT), F.lit(STATUS_UNKNOWN))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit(STATUS_FAILED))
        .when((endpoint == POLICY_ENDPOINT) & _falsy(et), F.lit(STATUS_INVALID))
        .when((endpoint == CLAIM_ENDPOINT) & missing_key, F.lit(STATUS_INVALID))
        .otherwise(F.lit(STATUS_ACCEPTED))
        .cast("int")
    )


def reject_reason(endpoint: Column, v: Column, status: Column) -> Column:
    missing = F.array_compact(
        F.array(*[F.when(F.try_variant_get(v, _path(k), "variant").isNull(), F.lit(k)) for k in REQUIRED_CLAIM_KEYS])
    )
    return (
        F.when(status == STATUS_FAILED, F.lit("body is not a JSON object"))
        .when(status == STATUS_UNKNOWN, F.lit("unknown endpoint"))
        .when((status == STATUS_INVALID) & (endpoint == POLICY_ENDPOINT), F.lit("missing or empty event_type"))
        .when(status == STATUS_INVALID, F.concat(F.lit("missing required keys: "), F.array_join(missing, ",")))
    )


def landing_path(route: Column, received_at: Column, event_hash: Column) -> Column:
    """raw/ROUTE/yyyy/MM/dd/HH/yyyyMMdd_HHmmss__H8.json from the arrival time."""
    return F.concat(
        F.lit("raw/"), route, F.lit("/"), F.date_format(received_at, "yyyy/MM/dd/HH"), F.lit("/"),
        F.date_format(received_at, "yyyyMMdd_HHmmss"), F.lit("__"), F.substring(event_hash, 1, 8), F.lit(".json"),
    )


def iso_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def process_requests(raw: DataFrame) -> DataFrame:
    """One row per request with status, route, fingerprint, stamps, landing path, reject reason and the landed line."""
    p = parse_body(raw)
    v, endpoint = F.col("_v"), F.col("endpoint")
    status = intake_status(endpoint, v, F.col("_is_object"))
    ok = status == STATUS_ACCEPTED
    route = F.when(endpoint == CLAIM_ENDPOINT, F.lit(CLAIM_ROUTE)).otherwise(_text(F.try_variant_get(v, "$.event_type", "variant")))
    p = p.withColumn("status_code", status)
    ok = F.col("status_code") == STATUS_ACCEPTED
    p = p.withColumns(
        {
            "route": F.when(ok, route),
            "event_hash": F.when(ok, event_fingerprint(F.col("body"), v)),
            "ingestion_timestamp": F.col("received_at"),
        }
    )
    stamps = F.try_variant_get(
        F.parse_json(
            F.to_json(
                F.struct(
                    iso_text(F.col("received_at")).alias("ingestion_timestamp"),
                    F.col("event_hash").alias("event_hash"),
                    F.lit(SOURCE_SYSTEM).alias("source_system"),
                )
            )
        ),
        "$",
        "map<string,variant>",
    )
    fields = F.map_filter(F.try_variant_get(v, "$", "map<string,variant>"), lambda k, _: ~k.isin(*STAMP_FIELDS))
    return p.withColumns(
        {
            "landing_path": F.when(ok, landing_path(F.col("route"), F.col("received_at"), F.col("event_hash"))),
            "reject_reason": reject_reason(endpoint, v, F.col("status_code")),
            "event_json": F.when(ok, F.to_json(F.map_concat(fields, stamps))),
        }
    ).drop("_v", "_is_object")


RECEIPT_COLUMNS = ["request_id", "endpoint", "status_code", "route", "event_hash", "ingestion_timestamp", "landing_path"]


def receipts(processed: DataFrame) -> DataFrame:
    return processed.select(*RECEIPT_COLUMNS)


def landed_events(processed: DataFrame) -> DataFrame:
    """Accepted events as JSON lines with the folder columns they are partitioned by (arrival hour, UTC)."""
    ts = F.col("received_at")
    rows = processed.where(F.col("status_code") == STATUS_ACCEPTED).select(
        F.col("event_json").alias("value"), "route",
        F.date_format(ts, "yyyy").alias("year"), F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"), F.date_format(ts, "HH").alias("hour"), "event_hash",
    )
    # Range partitioning on the folder columns: a busy hour spreads over several writer tasks, quiet hours share one, and
    # every task writes few folders. The number of tasks is given, as it would otherwise follow the bytes: events are
    # small, and opening their many files is what takes the time.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(tasks, "route", "year", "month", "day", "hour", "event_hash").drop("event_hash")


def quarantined(processed: DataFrame) -> DataFrame:
    return processed.where(F.col("status_code") != STATUS_ACCEPTED).select(
        "request_id", "endpoint", "body", "received_at", "status_code", "reject_reason"
    )
