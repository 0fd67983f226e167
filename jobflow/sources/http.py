"""Fetching pages over HTTP as a parallel Spark source.

The url list is a DataFrame; each task fetches its share of urls with the
given fetcher, so the number of partitions bounds how many requests run at
once. Failures become rows with a null status and the error text, never
task failures, so one bad url does not restart a whole stage.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Fetcher = Callable[[str], tuple[int, str]]

FETCHED_TYPE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def http_fetcher(
    timeout: float = 10.0, headers: dict[str, str] | None = None, host_headers: dict[str, dict[str, str]] | None = None
) -> Fetcher:
    """A fetcher using the standard library: (status, body text) for a url.

    ``headers`` go to every host, ``host_headers`` only to the host they are
    listed under, so that one site's key never reaches another.
    HTTP error statuses are returned with their body; other failures raise.
    """

    def fetch(url: str) -> tuple[int, str]:
        own = (host_headers or {}).get(urllib.parse.urlsplit(url).hostname, {})
        request = urllib.request.Request(url, headers={**(headers or {}), **own})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    return fetch


def _fetch_all(fetcher: Fetcher):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url in batch["url"]:
                fetched_at = dt.datetime.now(dt.timezone.utc)
                try:
                    status, body = fetcher(url)
                    rows.append((url, fetched_at, int(status), body, None))
                except Exception as exc:
                    rows.append((url, fetched_at, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=[f.name for f in FETCHED_TYPE.fields])

    return run


def fetch_urls(urls: DataFrame, fetcher: Fetcher | None = None, parallelism: int | None = None) -> DataFrame:
    """Fetch every url of ``urls`` (column ``url``), at most ``parallelism`` at a time.

    ``parallelism`` is the number of fetching tasks (by default the
    session's default parallelism); lower it to be gentler with a site.
    Extra columns of ``urls`` are joined back by url.
    """
    fetcher = fetcher or http_fetcher()
    parallelism = parallelism or urls.sparkSession.sparkContext.defaultParallelism
    targets = urls.select("url").where(F.col("url").isNotNull()).distinct().repartition(parallelism)
    fetched = targets.mapInPandas(_fetch_all(fetcher), FETCHED_TYPE)
    extra = [c for c in urls.columns if c != "url"]
    if not extra:
        return fetched
    return urls.join(fetched, "url")
