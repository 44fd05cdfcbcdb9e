"""Parse raw JSON responses, flagging failed requests and malformed or truncated payloads."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

HTTP_OK = 200
FAILED, UNREADABLE = "failed", "unreadable"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_TOKEN = secrets.token_hex(16)


def parse_objects(payloads: DataFrame) -> DataFrame:
    """Parse JSON objects, replacing ``payload`` with ``problem`` and ``body``, a map of top-level keys to values.

    Values are strings; nested values remain serialized as JSON.
    """
    return _parse(
        payloads,
        "MAP<STRING, STRING>",
        f'{{"secret":"{_SENTINEL_TOKEN}"}}',
        f"seal.secret = '{_SENTINEL_TOKEN}'",
    )


def parse_arrays(payloads: DataFrame, record_schema: str) -> DataFrame:
    """Parse JSON arrays, replacing ``payload`` with ``problem`` and ``body``, an array of records."""
    first_field = StructType.fromDDL(record_schema).names[0]
    return _parse(
        payloads,
        f"ARRAY<STRUCT<{record_schema}>>",
        f'[{{"{first_field}":"{_SENTINEL_TOKEN}"}}]',
        f"get(seal, 0).`{first_field}` = '{_SENTINEL_TOKEN}'",
        "forall(body, record -> record IS NOT NULL)",
    )


def get_rejected_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the request columns and rejection reason (``problem``) of each rejected payload."""
    return parsed_df.filter("problem IS NOT NULL").drop("body")


def _parse(
    payloads: DataFrame,
    body_type: str,
    sentinel: str,
    sentinel_check: str,
    body_check: str = "true",
) -> DataFrame:
    """Parse payloads, setting ``body`` only for successful responses with exactly one complete JSON value.

    Spark's parser stops after the first value and ignores trailing content, so each payload is wrapped
    in an array with a random ``sentinel`` as its second element. A payload that closes the array, adds
    elements or is truncated leaves the sentinel unparsed or at the wrong index. Projecting the result
    through ``explode`` keeps the optimizer from duplicating ``from_json`` in downstream filters.
    """
    envelope = F.concat(F.lit("["), F.col("payload"), F.lit(f",{sentinel}]"))
    parsed = F.from_json(envelope, f"ARRAY<{body_type}>", _STRICT_JSON_OPTIONS)
    request_columns = [name for name in payloads.columns if name != "payload"]
    status_check = (
        f"http_status <=> {HTTP_OK}" if "http_status" in request_columns else "true"
    )
    problem_expr = f"""CASE
        WHEN NOT {status_check} THEN '{FAILED}'
        WHEN size(elements) = 2 AND {sentinel_check} AND body IS NOT NULL AND {body_check} THEN NULL
        ELSE '{UNREADABLE}'
    END"""
    return (
        payloads.select(*request_columns, F.explode(F.array(parsed)).alias("elements"))
        .selectExpr("*", "get(elements, 0) AS body", "get(elements, 1) AS seal")
        .selectExpr(*request_columns, f"{problem_expr} AS problem", "body")
        .selectExpr(
            *request_columns, "problem", "IF(problem IS NULL, body, NULL) AS body"
        )
    )
