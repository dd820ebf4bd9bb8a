"""Send a DataFrame of requests with retries.

Each attempt runs as one Spark job, and its responses are materialized before they are read, so
neither a second action nor a lost executor calls the service again. Only failed requests are
retried. No executor is held during the backoff, and all workers back off from a rate-limited
service at the same time.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.storage.scratch import materialize_measured

log = logging.getLogger(__name__)

HTTP_OK = 200

# Retryable HTTP statuses: rate limiting and server errors.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)

# Sends a DataFrame of requests and returns their columns plus `http_status` and the response data.
# A failed request produces one row, with a null status after a timeout or connection error.
RequestSender = Callable[[DataFrame], DataFrame]


class ServiceError(RuntimeError):
    """A request failed with a non-retryable status or exhausted its retries."""


@dataclass(frozen=True)
class RetryPolicy:
    """A backoff schedule giving the delay in seconds before each retry."""

    waits: tuple[float, ...] = (5, 10, 20)
    sleep: Callable[[float], None] = time.sleep

    @property
    def attempts(self) -> int:
        """The maximum number of attempts per request."""
        return len(self.waits) + 1


DEFAULT_RETRY = RetryPolicy()


class RetryResult(NamedTuple):
    """The response ``rows`` from all attempts, with a 1-based ``attempt`` column.

    ``failed`` matches the last response of each unsuccessful request, and ``failure`` holds the error, if any.
    """

    rows: DataFrame
    failed: Column
    failure: ServiceError | None


def is_transient() -> Column:
    """Return a predicate matching responses whose ``http_status`` is retryable."""
    return F.col("http_status").isNull() | F.col("http_status").isin(
        *TRANSIENT_STATUSES
    )


def send_with_retries(
    requests: DataFrame,
    send: RequestSender,
    policy: RetryPolicy = DEFAULT_RETRY,
    stop_on_refusal: bool = False,
) -> RetryResult:
    """Send the requests and retry transient failures.

    With ``stop_on_refusal``, any non-retryable error stops all further attempts without waiting.
    """
    is_permanent_error = ~is_transient() & (F.col("http_status") != HTTP_OK)
    measures = {
        "transient": F.count_if(is_transient()),
        "refusal": F.max(F.when(is_permanent_error, F.col("http_status"))),
    }
    pending, attempt_dfs = requests, []
    for attempt, delay in enumerate((*policy.waits, None), start=1):
        responses = send(pending.withColumn("attempt", F.lit(attempt)))
        responses, metrics = materialize_measured(responses, "replies", **measures)
        attempt_dfs.append(responses)
        if (
            not metrics["transient"]
            or delay is None
            or (stop_on_refusal and metrics["refusal"])
        ):
            break
        log.warning(
            "%d requests failed on attempt %d; trying again in %s s",
            metrics["transient"],
            attempt,
            delay,
        )
        policy.sleep(delay)
        pending = responses.filter(is_transient()).select(*requests.columns)

    failure = None
    if metrics["refusal"]:
        failure = ServiceError(
            f"the service refused a request with status {metrics['refusal']}"
        )
    elif metrics["transient"]:
        failure = ServiceError(
            f"{metrics['transient']} requests still failed after {policy.attempts} attempts"
        )
    failed = is_permanent_error | (
        is_transient() & (F.col("attempt") == len(attempt_dfs))
    )
    return RetryResult(reduce(DataFrame.union, attempt_dfs), failed, failure)
