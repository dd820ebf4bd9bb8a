"""Send HTTP GET requests from the executors for a DataFrame of URLs."""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from urllib.parse import SplitResult, quote, urljoin, urlsplit
from urllib.request import getproxies, proxy_bypass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ticketmill.workers import pickle_module_by_value

# Takes a URL and a timeout in seconds. Returns (status, body), or (None, None) if there was no response.
HttpGet = Callable[[str, float], tuple[int | None, str | None]]

_HTTP_TOO_MANY_REQUESTS = 429
_MAX_REDIRECTS = 5
_RESPONSE_FIELDS = (
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
)


class ConnectionPool:
    """A pool of keep-alive connections, one per host, to avoid repeated TCP and TLS handshakes."""

    def __init__(self) -> None:
        self._open: dict[tuple[str, str], HTTPConnection] = {}

    def get(self, url: str, timeout: float) -> tuple[int | None, str | None]:
        """Send a GET request, following redirects.

        Return (status, body) for any HTTP status, or (None, None) on a timeout or connection error.
        """
        try:
            for _ in range(_MAX_REDIRECTS + 1):
                response = self._request(urlsplit(url), timeout)
                body = response.read().decode(errors="replace")
                if response.status // 100 != 3 or not response.getheader("Location"):
                    break
                url = urljoin(url, response.getheader("Location"))
            return response.status, body
        except (OSError, HTTPException):
            self.close()
            return None, None

    def close(self) -> None:
        """Close all open connections."""
        while self._open:
            self._open.popitem()[1].close()

    def _request(self, url: SplitResult, timeout: float) -> HTTPResponse:
        host = url.scheme, url.netloc
        reused = host in self._open
        if not reused:
            self._open[host] = _connect(url, timeout)
        try:
            self._open[host].request(
                "GET", url._replace(scheme="", netloc="", path=url.path or "/").geturl()
            )
            return self._open[host].getresponse()
        except ConnectionError:
            if not reused:
                raise
        # A server may close an idle connection at any time, so reconnect instead of failing the request.
        self._open.pop(host).close()
        return self._request(url, timeout)


def build_url(base_url: str, parameters: Mapping[str, Column]) -> Column:
    """Append URL-encoded query parameters to ``base_url``."""
    pairs = (
        F.concat(F.lit(f"{quote(name)}="), F.url_encode(value.cast("string")))
        for name, value in parameters.items()
    )
    return F.concat(
        F.lit(base_url + ("&" if "?" in base_url else "?")), F.concat_ws("&", *pairs)
    )


@dataclass(frozen=True)
class WebClient:
    """Fetches a DataFrame of URLs over at most ``connections`` parallel keep-alive connections.

    After an HTTP 429, a connection pauses for ``throttle_pause`` seconds before its next request.
    ``get`` overrides the built-in HTTP client.
    """

    timeout: float
    connections: int = 8
    throttle_pause: float = 1.0
    get: HttpGet | None = None

    def fetch(
        self,
        requests: DataFrame,
        url: Column,
        go_on_after: Collection[int] | None = None,
    ) -> DataFrame:
        """Fetch each request's ``url`` and add the response's ``http_status`` and ``body`` as columns.

        Each partition sends its requests in sorted order. If ``go_on_after`` is set, a partition stops at the
        first status outside that collection, and its remaining requests get a null status and body.
        """
        pickle_module_by_value(__name__)
        with_url = requests.withColumn("_url", url).repartition(self.connections)
        fetch_partition = partial(
            _fetch_batches, self.get, self.timeout, self.throttle_pause, go_on_after
        )
        schema = StructType([*with_url.schema.fields, *_RESPONSE_FIELDS])
        return (
            with_url.sortWithinPartitions(*requests.columns)
            .mapInArrow(fetch_partition, schema)
            .drop("_url")
        )


def _fetch_batches(
    get: HttpGet | None,
    timeout: float,
    throttle_pause: float,
    go_on_after: Collection[int] | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each response as it arrives, so a worker holds only one body in memory at a time."""
    stopped = False
    with closing(ConnectionPool()) as pool:
        get = get or pool.get
        for request in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            status, body = (
                (None, None) if stopped else get(request["_url"][0].as_py(), timeout)
            )
            response = request.append_column(
                "http_status", pa.array([status], pa.int32())
            )
            yield response.append_column("body", pa.array([body], pa.string()))
            stopped |= go_on_after is not None and status not in (None, *go_on_after)
            if status == _HTTP_TOO_MANY_REQUESTS:
                time.sleep(throttle_pause)


def _connect(url: SplitResult, timeout: float) -> HTTPConnection:
    """Create a connection to the URL's host, tunnelled through a proxy if one is set in the environment."""
    connection_cls = HTTPSConnection if url.scheme == "https" else HTTPConnection
    proxy = None if proxy_bypass(url.hostname) else getproxies().get(url.scheme)
    connection = connection_cls(
        urlsplit(proxy).netloc if proxy else url.netloc, timeout=timeout
    )
    if proxy:
        connection.set_tunnel(url.netloc)
    return connection
