"""Streaming jobs that consume crawled pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, window

from quotesieve.columns import FLOW_MEASURES
from quotesieve.operators.flows import with_flow_record
from quotesieve.operators.listing_pages import (
    LISTED_SECURITY_SCHEMA,
    PARSED_PAGE_SCHEMA,
    extract_listed_securities,
    resolve_pagination,
    parse_listing_pages,
)
from quotesieve.operators.measures import parse_measures
from quotesieve.operators.pages import (
    HTTP_OK,
    LISTING_PAGE_KEYS,
    classify_pages,
    filter_flow_pages,
    latest_fetch,
)
from quotesieve.operators.relational import spread
from quotesieve.session import materialized
from quotesieve.sources.keyed_table import KeyedTable
from quotesieve.sources.stored_table import (
    StoredTable,
    partition_by_week,
    hour_no,
    prefilter_by_values,
)
from quotesieve.streaming.job import StreamingJob


class ListingIngest(StreamingJob):
    """Maintains the listing table for each crawl run.

    A late-arriving page can supersede a fetch, take precedence for a code, or move its market's last page in
    either direction, so rows may need to be deleted or restored. The job therefore stores the latest parsed fetch
    of each page and rebuilds the runs in each batch from that state. No page is parsed twice.
    """

    inputs = {"crawl_pages": "page_id"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        keep_latest = partial(latest_fetch, keys=LISTING_PAGE_KEYS)
        self._pages = KeyedTable(
            spark,
            f"{folder}/parsed_pages",
            PARSED_PAGE_SCHEMA,
            LISTING_PAGE_KEYS,
            keep_latest,
        )
        self.table = KeyedTable(
            spark, f"{folder}/listings", LISTED_SECURITY_SCHEMA, ["run_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed_pages = materialized(parse_listing_pages(spread(batch)))
        self._pages.update(parsed_pages, batch_id)
        runs = parsed_pages.select("run_id").distinct()
        self.table.update(
            extract_listed_securities(resolve_pagination(self._pages.read(only=runs))),
            batch_id,
            cleared=runs,
        )


class FlowIngest(StreamingJob):
    """Maintains the latest investor flows per security. Failed or empty fetches never overwrite a valid record."""

    inputs = {"crawl_pages": "page_id"}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            f"{folder}/last_flows",
            "code string, page_id bigint, fetched_at timestamp_ntz, date_text string, inst_net double, "
            "foreign_net double, foreign_ratio double",
            ["code"],
            partial(latest_fetch, keys=["code"]),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_flows = with_flow_record(filter_flow_pages(spread(batch))).filter(
            "date_text is not null"
        )
        self.table.update(parse_measures(valid_flows, FLOW_MEASURES), batch_id)


class CrawlHealth(StreamingJob):
    """Counts requests, failures and throttled responses by ten-minute window and page kind.

    Processed page IDs are partitioned by week and sorted by hour. A redelivered page has the same timestamp,
    so deduplication only needs to scan that hour.
    """

    inputs = {"crawl_pages": "page_id"}

    _THROTTLED = "429, 503"
    _TALLIES = {
        "n_requests": "count(*)",
        "n_ok": f"count_if(status = {HTTP_OK})",
        "n_throttled": f"count_if(status in ({_THROTTLED}))",
        "n_no_answer": "count_if(status is null)",
        "n_other": f"count_if(status not in ({HTTP_OK}, {_THROTTLED}))",
        "html_chars": "coalesce(sum(html_chars), 0)",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        window_field = "window_start timestamp_ntz"
        partitioning = partition_by_week("window_start")
        metric_fields = ", ".join(f"{name} bigint" for name in self._TALLIES)
        counted_schema = f"page_id bigint, {window_field}, hour_no bigint"
        self._counted = StoredTable(
            spark, f"{folder}/counted_pages", counted_schema, partitioning, ["hour_no"]
        )
        self.table = StoredTable(
            spark,
            f"{folder}/health",
            f"{window_field}, kind string, {metric_fields}",
            partitioning,
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        window_start = window("fetched_at", "10 minutes")["start"].alias("window_start")
        html_chars = length("html").alias("html_chars")
        return classify_pages(pages).select(
            "page_id", window_start, "kind", "status", html_chars
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialized(
            batch.distinct().withColumn("hour_no", hour_no("window_start"))
        )
        counted = prefilter_by_values(
            self._counted.read(self._counted.parts_of(incoming)),
            incoming.select("hour_no"),
        )
        new_pages = incoming.join(counted, "page_id", "left_anti")

        keys = ["window_start", "kind"]
        deltas = new_pages.groupBy(*keys).agg(
            *[F.expr(f"{expr} as {name}") for name, expr in self._TALLIES.items()]
        )
        sums = [F.sum(name).alias(name) for name in self._TALLIES]
        # Write the counts first. If the job failed after storing only the IDs, a retry would skip these pages.
        self.table.upsert(
            materialized(deltas), lambda df: df.groupBy(*keys).agg(*sums), batch_id
        )
        self._counted.append(new_pages, batch_id)
