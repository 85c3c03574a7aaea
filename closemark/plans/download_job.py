"""Download job: store a deployment's download reports and run the pipeline end to end, from vendor to gold."""

from datetime import datetime

from pyspark.sql import DataFrame

from closemark.download import arguments, job
from closemark.download.screening import OK
from closemark.download.vendors import REQUEST_KEY, Vendor
from closemark.operators.lookup import Lookup
from closemark.plans.daily_job import DEFAULT_ENV, run_daily
from closemark.plans.deployment import REPORTS, Deployment
from closemark.scratch import materialize
from closemark.sources.tables import Field, TableSpec

_FETCH_ID = Field("fetch_id", "bigint", "The download.")

FETCH_OUTCOMES = TableSpec(
    REPORTS,
    "fetch_outcomes",
    "What became of each requested symbol in the latest round of downloads.",
    (
        _FETCH_ID,
        Field("symbol", "string", "Ticker that was asked for."),
        Field("start_key", "string", "First day asked for, as yyyyMMdd."),
        Field("end_key", "string", "Last day asked for, as yyyyMMdd."),
        Field("outcome", "string", "Verdict on the answer; ok for a price file."),
        Field("cause", "string", "Why the symbol was skipped; null if it was not."),
        Field("http_status", "int", "Status of the answer; null without one."),
        Field("body_preview", "string", "Beginning of an error page or notice."),
        Field(
            "error",
            "string",
            "Kind of error that the request raised, such as a timeout.",
        ),
    ),
)
REJECTED_DOWNLOADS = TableSpec(
    REPORTS,
    "held_back_downloads",
    "Why downloads were kept out of the latest run: a row per skipped symbol, or one for a download that never began.",
    (
        _FETCH_ID,
        Field(
            "startup_error",
            "string",
            "Why the download could not start; null if it did.",
        ),
        Field(
            "symbol",
            "string",
            "A symbol that was skipped; null if the download did not start.",
        ),
    ),
)


def read_fetch_failures(deployment: Deployment) -> DataFrame:
    """Return the symbols skipped by the latest downloads, with their failure reasons."""
    return (
        deployment.table(FETCH_OUTCOMES)
        .read()
        .filter(f"outcome <> '{OK}'")
        .drop("outcome")
    )


def land_clean_downloads(
    deployment: Deployment,
    symbols_df: DataFrame,
    windows_df: DataFrame,
    vendor: Vendor,
    connections: int | None = None,
) -> int:
    """Write downloads in which every symbol succeeded to the landing folder, and return the file count.

    Any other download is rejected in full and reported, so that a run never sees a partial symbol list.
    """
    requests_df = arguments.plan_requests(symbols_df, windows_df)
    responses_df = materialize(job.ask(requests_df, vendor, connections))
    outcomes_df = job.join_responses(requests_df, responses_df)
    deployment.table(FETCH_OUTCOMES).replace(outcomes_df)

    startup_errors_df = (
        job.summarize(windows_df, symbols_df, outcomes_df)
        .select("fetch_id", "startup_error")
        .dropna()
    )
    rejected_table = deployment.table(REJECTED_DOWNLOADS)
    rejected_table.replace(
        startup_errors_df.unionByName(
            read_fetch_failures(deployment), allowMissingColumns=True
        )
    )

    accepted_df = Lookup.of_keys(rejected_table.read(), ["fetch_id"]).missing(
        requests_df
    )
    return job.land_responses(
        Lookup.of_keys(accepted_df, REQUEST_KEY).matching(responses_df),
        deployment.landing_folder,
    ).count()


def run_from_vendor(
    deployment: Deployment,
    symbols_df: DataFrame,
    windows_df: DataFrame,
    vendor: Vendor,
    tickets_df: DataFrame,
    env: str = DEFAULT_ENV,
    run_time: datetime | None = None,
    connections: int | None = None,
) -> DataFrame | None:
    """Land successful downloads, run the daily job and return its audit rows. If none succeed, skip it and return None."""
    if not land_clean_downloads(
        deployment, symbols_df, windows_df, vendor, connections
    ):
        return None
    return run_daily(deployment, tickets_df, env, run_time=run_time)
