"""Price vendor clients. Any function that handles a request can be used as a vendor."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closemark.operators.ranking import deduplicate_by_precedence

REQUEST_KEY = ("symbol", "start_key", "end_key")

# Delay between consecutive requests on one connection, and the request timeout.
PAUSE_SECONDS = 2.0
TIMEOUT_SECONDS = 10.0

_RESPONSES_PER_BATCH = 256
_RESPONSE_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in REQUEST_KEY),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("error", pa.string()),
    ]
)

Request = Mapping[str, Any]
RequestHandler = Callable[[Request], tuple[int | None, str | None]]


class NoAnswer(LookupError):
    """Raised when a replay vendor has no recorded response for a request."""


@dataclass(frozen=True)
class Vendor:
    """A vendor client. ``call`` runs on the executors and returns a request's status and body; it may raise.

    The optional ``prepare`` hook adds any request columns that ``call`` needs.
    """

    call: RequestHandler
    pause_seconds: float = PAUSE_SECONDS
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def ask(self, requests_df: DataFrame, connections: int) -> DataFrame:
        """Fetch the response to each distinct request, using at most ``connections`` concurrent tasks.

        A request that raises gets a null status and an ``error``, and does not abort the others.
        """
        distinct_df = requests_df.select(*REQUEST_KEY).distinct()
        prepared_df = self.prepare(distinct_df) if self.prepare else distinct_df
        handler = self.call
        pause_seconds = self.pause_seconds
        return prepared_df.repartition(connections, *REQUEST_KEY).mapInArrow(
            lambda batches: _fetch_sequentially(batches, handler, pause_seconds),
            from_arrow_schema(_RESPONSE_SCHEMA),
        )


def create_http_vendor(
    url_template: str,
    pause_seconds: float = PAUSE_SECONDS,
    timeout: float = TIMEOUT_SECONDS,
) -> Vendor:
    """Create a vendor from a URL template with ``{symbol}``, ``{start_key}`` and ``{end_key}`` placeholders."""

    def send_request(request: Request) -> tuple[int, str]:
        url = url_template.format(
            **{name: urllib.parse.quote(request[name], safe="") for name in REQUEST_KEY}
        )
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status or 200, response.read().decode(errors="replace")

    return Vendor(send_request, pause_seconds)


def create_replay_vendor(responses_df: DataFrame) -> Vendor:
    """Create a vendor that replays each request's latest recorded response, without network calls or delays."""
    latest_df = deduplicate_by_precedence(
        responses_df.withColumnRenamed("ticker", "symbol"),
        REQUEST_KEY,
        ["received_at", "response_id"],
    )
    recorded_df = latest_df.select(
        *REQUEST_KEY, "http_status", "body", F.lit(True).alias("is_recorded")
    )

    def replay_response(request: Request) -> tuple[int | None, str | None]:
        if not request["is_recorded"]:
            raise NoAnswer
        return request["http_status"], request["body"]

    return Vendor(
        replay_response,
        pause_seconds=0,
        prepare=lambda df: df.join(recorded_df, list(REQUEST_KEY), "left"),
    )


def _fetch_sequentially(
    batches: Iterator[pa.RecordBatch], handler: RequestHandler, pause_seconds: float
) -> Iterator[pa.RecordBatch]:
    delay = 0.0
    for batch in batches:
        for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
            responses = []
            for request in batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist():
                if delay:
                    time.sleep(delay)
                responses.append(_fetch_response(request, handler))
                delay = pause_seconds
            yield pa.RecordBatch.from_pylist(responses, _RESPONSE_SCHEMA)


def _fetch_response(request: Request, handler: RequestHandler) -> dict[str, Any]:
    key_fields = {name: request[name] for name in REQUEST_KEY}
    try:
        status, body = handler(request)
    except Exception as error:
        # Record only the exception type: the message may include a URL containing an API key.
        return {**key_fields, "error": type(error).__name__}
    return {**key_fields, "http_status": status, "body": body}
