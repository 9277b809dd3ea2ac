"""Fetching ranked market pages from the market API, on executors.

``fetch_pages`` takes a DataFrame of requests (one row per run and page, with its URL) and
fetches them in tasks: each task fetches its share of pages, retrying rate-limit and server
errors with exponential backoff, and emits one row per HTTP attempt with the request time,
status and body. The output has the layout of the fetched-pages table, so page
ingestion consumes it directly. ``MarketApiDataSource`` offers the same fetch as a Python data
source for one run, with one input partition per page.

Any URL that ``urllib`` opens works; ``file:`` URLs let a run be replayed from saved responses.
"""

from __future__ import annotations

import datetime as _dt
import time
import urllib.error
import urllib.request

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from coinlake.sources.tables import MARKET_PAGES_SCHEMA

#: Worth another try; 0 stands for a timeout or a lost connection.
RETRY_STATUSES = {0, 429, 500, 502, 503, 504}
# Fetch ids: batch_id * FETCH_ID_SCALE + page_no * ATTEMPT_SCALE + attempt.
FETCH_ID_SCALE = 1_000_000
ATTEMPT_SCALE = 100


def fetch_once(url: str, timeout: float) -> tuple[int, str | None]:
    """One HTTP request: (status, body). Transport failures give status 0 and no body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body
    except (urllib.error.URLError, OSError):
        return 0, None


def fetch_page(batch_id: int, run_date: str, page_no: int, url: str, timeout: float = 50.0,
               retries: int = 3, backoff: float = 1.0) -> list[dict]:
    """Fetch one page, retrying retryable statuses; one dict per attempt."""
    attempts = []
    for attempt in range(retries + 1):
        requested_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        status, body = fetch_once(url, timeout)
        attempts.append({"page_id": batch_id * FETCH_ID_SCALE + page_no * ATTEMPT_SCALE + attempt,
                         "batch_id": batch_id, "run_date": run_date, "page_no": page_no,
                         "requested_at": requested_at, "http_status": status, "body": body})
        if status not in RETRY_STATUSES:
            break
        if attempt < retries and backoff > 0:
            time.sleep(backoff * (2 ** attempt))
    return attempts


def page_requests(spark, base_url: str, batch_id: int, run_date: str, pages: int,
                  per_page: int = 250, vs_currency: str = "usd",
                  order: str = "market_cap_desc") -> DataFrame:
    """The requests of one run: pages 1..``pages`` of the ranking by descending market cap."""
    from urllib.parse import urlencode

    rows = [(batch_id, run_date, n, base_url + "?" + urlencode(
        {"vs_currency": vs_currency, "order": order, "per_page": per_page, "page": n}))
        for n in range(1, pages + 1)]
    return spark.createDataFrame(rows, "batch_id bigint, run_date string, page_no int, url string")


def fetch_pages(requests: DataFrame, timeout: float = 50.0, retries: int = 3,
                backoff: float = 1.0) -> DataFrame:
    """Fetch every requested page. ``requests`` has ``batch_id, run_date, page_no, url``.

    A worker holds the responses of at most a hundred requests at once, however many a task has.
    """

    def fetch(batch_id: int, run_date: str, page_no: int, url: str) -> list[dict]:
        return fetch_page(batch_id, run_date, page_no, url, timeout, retries, backoff)

    # A fetch isn't repeatable: Spark must neither repeat the call nor merge two of them.
    attempts = F.udf(fetch, T.ArrayType(MARKET_PAGES_SCHEMA), useArrow=False).asNondeterministic()
    return (requests.select(attempts("batch_id", "run_date", "page_no", "url").alias("attempts"))
            .select(F.inline("attempts")))


def land_pages(requests: DataFrame, path: str, tasks: int = 16, **options) -> DataFrame:
    """Fetch every requested page once, spread over ``tasks`` tasks, write the responses to ``path``
    and return them read back, so that later actions see the same fetches."""
    fetch_pages(requests.repartition(tasks, "batch_id", "page_no"), **options).write.parquet(path)
    return requests.sparkSession.read.schema(MARKET_PAGES_SCHEMA).parquet(path)


class PagePartition(InputPartition):
    """One page of a run."""

    def __init__(self, page_no: int):
        super().__init__(page_no)
        self.page_no = page_no


class MarketApiReader(DataSourceReader):
    """Reads one run's pages, one input partition per page."""

    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.pages = int(options.get("pages", "1"))
        self.batch_id = int(options["batch_id"])
        self.run_date = options["run_date"]
        self.timeout = float(options.get("timeout", "50"))
        self.retries = int(options.get("retries", "3"))
        self.backoff = float(options.get("backoff", "1"))

    def partitions(self):
        return [PagePartition(n) for n in range(1, self.pages + 1)]

    def read(self, partition):
        url = self.url.format(page=partition.page_no)
        for row in fetch_page(self.batch_id, self.run_date, partition.page_no, url, self.timeout,
                              self.retries, self.backoff):
            yield tuple(row[f.name] for f in MARKET_PAGES_SCHEMA.fields)


class MarketApiDataSource(DataSource):
    """``spark.read.format("market_api")`` with options ``url`` (a template with ``{page}``),
    ``pages``, ``batch_id``, ``run_date`` and optionally ``timeout``, ``retries``, ``backoff``."""

    @classmethod
    def name(cls) -> str:
        return "market_api"

    def schema(self):
        return MARKET_PAGES_SCHEMA

    def reader(self, schema):
        return MarketApiReader(self.options)
