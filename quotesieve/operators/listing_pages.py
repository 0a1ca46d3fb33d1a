"""Parse stored listing pages into one row per security.

Each page is parsed in the scan stage and stays a single row until it has been validated, so matching rows to
their links needs no join and page bodies are never shuffled.

Each page is assigned the first ``page_status`` that applies:

==================  =====================================================  ==========  ===============
status              meaning                                                accepted    ends pagination
==================  =====================================================  ==========  ===============
``no_table``        the body or its listing table is missing               no          no
``unparseable``     no table cell contains text                            no          yes
``no_name_header``  the first row lacks the name header                    no          no
``count_mismatch``  the named row count differs from the name link count   no          no
``short``           fewer named rows than a full page                      yes         yes
``full``            anything else                                          yes         no
==================  =====================================================  ==========  ===============
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    transform,
    when,
)

from quotesieve.columns import EXACT_HEADERS, LISTING_MEASURES
from quotesieve.functions import markup
from quotesieve.functions.expressions import built_once
from quotesieve.functions.numbers import zero_if_null
from quotesieve.operators.headers import header_bindings, leftmost_positions
from quotesieve.operators.html_tables import (
    IS_TEXTLESS,
    first_table,
    link_key,
    text_at,
    text_grid,
)
from quotesieve.operators.pages import (
    DEFAULT_SITE,
    LISTING_PAGE_KEYS,
    SiteLayout,
    latest_fetch,
    filter_listing_pages,
)
from quotesieve.operators.relational import first_per_key, select_existing_columns

MARKET_KEYS = ("run_id", "field_group", "market_id")
PAGE_STATUS_COLUMNS = ("page_status", "n_named", "n_links", "accepted", "ends_market")

PARSED_PAGE_SCHEMA = (
    "page_id bigint, fetched_at timestamp_ntz, run_id bigint, field_group int, market_id int, page_no int, "
    "page_status string, n_named int, n_links int, accepted boolean, ends_market boolean, "
    "headers array<string>, named_rows array<array<string>>, codes array<string>"
)
LISTED_SECURITY_SCHEMA = (
    "run_id bigint, field_group int, code string, page_id bigint, market_id int, page_no int, row_pos int, "
    + ", ".join(f"{name} string" for name in ("name", *LISTING_MEASURES))
)


def parse_listing_pages(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Parse each listing page fetch into one ``PARSED_PAGE_SCHEMA`` row. Malformed pages never raise."""
    return check_listing_pages(
        with_listing_table(filter_listing_pages(pages, site), site), site
    )


def with_listing_table(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Add the listing table's cell text ``grid`` and link ``codes``; null for pages without a field group."""
    table = when(isnotnull("field_group"), first_table(site.listing_table_class))
    table_columns = {"grid": text_grid("listing.content"), "codes": _link_codes(site)}
    return select_existing_columns(
        pages.withColumn("listing", table), table_columns
    ).drop("listing")


def check_listing_pages(
    extracted: DataFrame, site: SiteLayout = DEFAULT_SITE
) -> DataFrame:
    """Extract the named rows from the output of :func:`with_listing_table` and assign each page a status."""
    name_position = (
        f"int(nullif(array_position(get(grid, 0), '{EXACT_HEADERS['name']}'), 0))"
    )
    named_rows = f"filter(grid, (cells, index) -> index > 0 and try_element_at(cells, {name_position}) != '')"
    status = f"""
        case when grid is null then 'no_table'
             when {IS_TEXTLESS} then 'unparseable'
             when n_named is null then 'no_name_header'
             when n_named != n_links then 'count_mismatch'
             when n_named < {site.full_page_rows} then 'short'
             else 'full' end"""
    return (
        extracted.selectExpr(
            "*",
            f"{named_rows} as named_rows",
            f"{name_position} is not null as has_names",
        )
        .selectExpr("*", "if(has_names, size(named_rows), null) as n_named")
        .selectExpr("*", "if(has_names, size(codes), null) as n_links")
        .selectExpr("*", f"{status} as page_status")
        .selectExpr(
            "page_id",
            "fetched_at",
            *LISTING_PAGE_KEYS,
            "page_status",
            "n_named",
            "n_links",
            "page_status in ('short', 'full') as accepted",
            "page_status in ('unparseable', 'short') as ends_market",
            "get(grid, 0) as headers",
            "named_rows",
            "codes",
        )
    )


def get_page_statuses(parsed: DataFrame) -> DataFrame:
    """Return one row per fetch with its status and counts, excluding the page content."""
    return parsed.select("page_id", *LISTING_PAGE_KEYS, *PAGE_STATUS_COLUMNS).distinct()


def resolve_pagination(parsed: DataFrame) -> DataFrame:
    """Return the latest fetch of each page, with its market's ``stop_page`` and a ``beyond`` flag for later pages."""
    return with_market_end(latest_fetch(parsed, LISTING_PAGE_KEYS))


def with_market_end(latest_pages: DataFrame) -> DataFrame:
    """Add ``stop_page`` and ``beyond`` as described in :func:`resolve_pagination`.

    The input must have one fetch per page, which limits each market's window partition to ``max_page`` rows.
    """
    stop_page = F.min(when(col("ends_market"), col("page_no"))).over(
        Window.partitionBy(*MARKET_KEYS)
    )
    with_stop_page = latest_pages.withColumn("stop_page", stop_page)
    return with_stop_page.withColumn(
        "beyond", expr("coalesce(page_no > stop_page, false)")
    )


def extract_listed_securities(paginated: DataFrame) -> DataFrame:
    """Return one row per run, field group and code from the accepted pages up to each market's stop page.

    Measures are left as cell text. Named rows are matched to link codes by position, and duplicate codes
    keep their first occurrence.
    """
    pages = paginated.filter("accepted and not beyond").withColumn(
        "position_of", leftmost_positions()
    )
    rows = pages.select(
        "*", posexplode(arrays_zip("codes", "named_rows")).alias("row_index", "pair")
    ).selectExpr(
        "run_id",
        "field_group",
        "pair.codes as code",
        "page_id",
        "market_id",
        "page_no",
        "row_index + 1 as row_pos",
        *[
            f"nullif(try_element_at(pair.named_rows, position_of['{name}']), '') as {name}"
            for name in ("name", *LISTING_MEASURES)
        ],
    )
    # Partition by run and code so that this window and every snapshot join can reuse the same shuffle.
    by_security = rows.repartition("run_id", "code")
    return first_per_key(
        by_security,
        ["run_id", "code", "field_group"],
        ["market_id", "page_no", "row_pos"],
    )


def page_findings(paginated: DataFrame) -> DataFrame:
    """Return the pages that were rejected, ended pagination or follow the stop page, with their status."""
    flagged = paginated.filter("page_status != 'full' or beyond")
    return flagged.select("page_id", *LISTING_PAGE_KEYS, *PAGE_STATUS_COLUMNS, "beyond")


def summarize_market_ends(paginated: DataFrame) -> DataFrame:
    """Summarize the stop page, stop reason, and page and row counts for each run, field group and market."""
    accepted = col("accepted")
    beyond = col("beyond")

    def count_named_rows(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("n_named"))))

    return paginated.groupBy(*MARKET_KEYS, "stop_page").agg(
        F.max(when(col("page_no") == col("stop_page"), col("page_status"))).alias(
            "stop_reason"
        ),
        count_if(accepted & ~beyond).alias("pages_kept"),
        count_named_rows(accepted & ~beyond).alias("rows_kept"),
        count_if(~accepted & ~beyond).alias("pages_rejected"),
        count_if(beyond).alias("pages_beyond"),
        count_named_rows(accepted & beyond).alias("rows_beyond"),
    )


def count_header_usage(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Count the listing pages that use each measure-to-header mapping, per run and field group.

    A measure without a header has position 0. ``n_ambiguous`` counts pages where multiple headers match.
    """
    header_row = get(markup.rows(first_table(site.listing_table_class)["content"]), 0)
    with_headers = select_existing_columns(
        filter_listing_pages(pages, site),
        {"headers": transform(markup.cells(header_row), markup.cell_text)},
    )
    layouts = (
        with_headers.filter(array_contains("headers", EXACT_HEADERS["name"]))
        .groupBy("run_id", "field_group", "headers")
        .agg(count_distinct("page_id").alias("n_pages"))
    )
    position = zero_if_null(get("positions", 0))
    return (
        layouts.select("*", inline(header_bindings()))
        .filter("measure != 'name'")
        .groupBy(
            "run_id",
            "field_group",
            "measure",
            coalesce(text_at("headers", position), lit("")).alias("source_header"),
            position.alias("col_pos"),
            (position == 0).alias("is_absent"),
        )
        .agg(
            F.sum("n_pages").alias("n_pages"),
            expr("sum(if(size(positions) > 1, n_pages, 0)) as n_ambiguous"),
        )
    )


@built_once
def _link_codes(site: SiteLayout) -> Column:
    anchors = markup.anchors(col("listing.extent"), site.name_link_class)
    return transform(
        anchors,
        lambda anchor: link_key(
            markup.get_attribute(anchor, "href"), f"{site.code_parameter}="
        ),
    )
