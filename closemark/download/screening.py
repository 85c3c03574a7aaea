"""Validate that vendor responses contain price CSV data."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closemark.download.vendors import NoAnswer
from closemark.functions.text import WHITE_SPACE, strip_white_space

OK = "ok"
PREVIEW_CHARACTERS = 120

_NON_WHITESPACE_PATTERN = f"[^{WHITE_SPACE}]"
_DATE_HEADER_PATTERN = rf"^[{WHITE_SPACE}]*+[^\r\n]*?(?i:date)"


def verdict(status: Column, body: Column) -> Column:
    """Return ``ok`` for a valid response, or the error code of the first failed check.

    Rate limit messages and HTML pages can also have status 200, so a body is only treated as CSV if its first
    non-blank line contains "date" (case-insensitive).
    """
    return (
        F.when(status.isNull(), "request_failed")
        .when(status != 200, "http_error")
        .when(body.isNull() | ~body.rlike(_NON_WHITESPACE_PATTERN), "empty_body")
        .when(~body.rlike(_DATE_HEADER_PATTERN), "not_csv")
        .otherwise(OK)
    )


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Add the validation ``outcome`` to each response, plus a ``cause`` and ``body_preview`` for failures.

    The cause distinguishes rate limiting, which needs a longer delay between requests, from other failures.
    """
    outcome = F.col("outcome")
    status = F.col("http_status")
    cause = (
        F.when(F.col("error") == NoAnswer.__name__, "no_answer")
        .when(status == HTTPStatus.TOO_MANY_REQUESTS.value, "rate_limited")
        .when(outcome != OK, outcome)
    )
    single_line_body = F.replace("body", F.lit("\n"), F.lit(" "))
    preview = F.when(outcome == "http_error", single_line_body).when(
        outcome == "not_csv", strip_white_space("body")
    )
    validated_df = responses_df.withColumn("outcome", verdict(status, F.col("body")))
    return validated_df.withColumns(
        {"cause": cause, "body_preview": preview.substr(1, PREVIEW_CHARACTERS)}
    )


def validate_recorded_responses(responses_df: DataFrame) -> DataFrame:
    """Return the validation result and body size in bytes for each recorded response."""
    return responses_df.select(
        "response_id",
        "ticker",
        verdict(F.col("http_status"), F.col("body")).alias("verdict"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )
