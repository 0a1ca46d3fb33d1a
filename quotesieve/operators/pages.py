"""Classify stored pages by URL and select the latest fetch of each."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, length, when

from quotesieve.columns import FIELD_GROUPS
from quotesieve.functions.expressions import built_once
from quotesieve.functions.text import get_query_parameter
from quotesieve.operators.relational import first_per_key

LISTING_PAGE_KEYS = ("run_id", "field_group", "market_id", "page_no")
HTTP_OK = 200


@dataclass(frozen=True)
class SiteLayout:
    """The quote site's URL parameters, pagination settings and CSS classes."""

    market_parameter: str = "sosok"
    page_parameter: str = "page"
    code_parameter: str = "code"
    markets: tuple[int, ...] = (0, 1)
    max_page: int = 44
    full_page_rows: int = 10
    listing_table_class: str = "type_2"
    name_link_class: str = "tltle"
    flow_table_class: str = "type2"


DEFAULT_SITE = SiteLayout()


def classify_pages(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Add each page's ``kind`` and the keys parsed from its URL.

    A ``listing`` page belongs to a field group and has a known ``market_id`` and a ``page_no`` in range.
    A ``flow`` page has a ``code`` and no field group. All remaining pages are ``other``. Keys that do not
    apply to a page's kind are null.
    """
    return pages.withColumns(_url_keys(site))


def filter_listing_pages(
    pages: DataFrame, site: SiteLayout = DEFAULT_SITE
) -> DataFrame:
    """Return all listing page fetches, regardless of HTTP status, with ``market_id`` and ``page_no``."""
    candidates = pages.filter(isnotnull("field_group"))
    return (
        classify_pages(candidates, site).filter("kind = 'listing'").drop("kind", "code")
    )


def filter_flow_pages(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Return all investor-flow page fetches, regardless of HTTP status, with their ``code``."""
    candidates = pages.filter(isnull("field_group"))
    return (
        classify_pages(candidates, site)
        .filter("kind = 'flow'")
        .drop("kind", "market_id", "page_no")
    )


def latest_fetch(fetches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest fetch per key, breaking ties by the highest (last stored) ``page_id``."""
    return first_per_key(fetches, keys, [desc("fetched_at"), desc("page_id")])


def scan_pages(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Return an index of the fetches used to build a run's tables, excluding page bodies.

    It contains the latest fetch of each listing page and the latest successful fetch of each flow page.
    """
    eligible = classify_pages(pages, site).filter(
        f"kind = 'listing' or kind = 'flow' and status = {HTTP_OK}"
    )
    latest = latest_fetch(
        eligible.withColumn("html_chars", length("html")), [*LISTING_PAGE_KEYS, "code"]
    )
    return latest.select(
        "page_id",
        "run_id",
        "kind",
        "field_group",
        "market_id",
        "page_no",
        "code",
        "html_chars",
    )


@built_once
def _url_keys(site: SiteLayout) -> dict[str, Column]:
    market = get_query_parameter("url", site.market_parameter)
    page = get_query_parameter("url", site.page_parameter)
    code = get_query_parameter("url", site.code_parameter)
    page_no = when(page.rlike(r"\A[0-9]+\z"), page.try_cast("int"))
    is_listing = (
        col("field_group").isin(*FIELD_GROUPS)
        & market.isin(*map(str, site.markets))
        & page_no.between(1, site.max_page)
    )
    is_flow = isnull("field_group") & (code != "")
    return {
        "kind": when(is_listing, "listing").when(is_flow, "flow").otherwise("other"),
        "market_id": when(is_listing, market.cast("int")),
        "page_no": when(is_listing, page_no),
        "code": when(is_flow, code),
    }
