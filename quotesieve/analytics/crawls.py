"""Completeness checks for crawl runs, and change detection between consecutive runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, expr, lit

from quotesieve.columns import FIELD_GROUPS, FUNDAMENTALS, VALUATIONS
from quotesieve.operators.headers import select_field_group
from quotesieve.operators.listing_pages import MARKET_KEYS
from quotesieve.operators.listings import RUN_KEYS
from quotesieve.operators.pages import (
    DEFAULT_SITE,
    HTTP_OK,
    LISTING_PAGE_KEYS,
    SiteLayout,
    classify_pages,
)
from quotesieve.operators.ranking import SortKey, with_ranks
from quotesieve.operators.relational import union_by_name
from quotesieve.operators.snapshot import ParsedCrawl, parse_all_pages
from quotesieve.operators.treasury import decode_treasury_files, parse_treasury_lines
from quotesieve.session import materialized
from quotesieve.sources import encoded_csv
from quotesieve.sources.tables import SCHEMAS, empty_table


def audit_treasury_files(runs: DataFrame, decoded_files: DataFrame) -> DataFrame:
    """Report each run's treasury file status, with counts of lines that would cause zeroed values or join fan-out."""
    decoded_df = materialized(decoded_files)
    line_count_exprs = {
        "n_lines": "count(*)",
        "n_no_code": "count_if(code is null)",
        "n_no_issued": "count_if(issued_shares <= 0)",
        "n_over_100": "count_if(treasury_ratio > 100)",
    }
    counts_df = (
        parse_treasury_lines(encoded_csv.records(decoded_df))
        .groupBy(*RUN_KEYS)
        .agg(
            *[
                expr(f"{count_sql} as {name}")
                for name, count_sql in line_count_exprs.items()
            ]
        )
        .groupBy("run_id")
        .agg(
            *[F.sum(name).alias(name) for name in line_count_exprs],
            expr("count_if(code is not null and n_lines > 1) as n_repeated_codes"),
        )
    )
    outcomes_df = runs.select("run_id").join(
        encoded_csv.file_outcomes(decoded_df), "run_id", "full"
    )
    return outcomes_df.join(counts_df, "run_id", "left").selectExpr(
        "run_id",
        "if(file_name is null, 'absent', if(encoding is null, 'unreadable', 'ok')) as file_status",
        "if(encoding = 'euc-kr', 'cp949', encoding) as charset",
        *[
            f"coalesce({name}, 0) as {name}"
            for name in (*line_count_exprs, "n_repeated_codes")
        ],
    )


def compute_coverage(
    runs: DataFrame, pages: DataFrame, decoded_files: DataFrame
) -> DataFrame:
    """Count each run's requests and securities, and how many securities have valuation, flow and treasury data.

    ``n_lost`` counts the valuation rows that the snapshot drops because they have no matching fundamentals row.
    """
    crawl = ParsedCrawl(
        pages, decoded_files, parse=partial(parse_all_pages, any_flow_row=True)
    )
    combined_df = union_by_name(
        [
            crawl.listings.selectExpr(
                *RUN_KEYS,
                f"if(field_group = {FUNDAMENTALS}, name, null) as listed_as",
                f"if(field_group = {VALUATIONS}, name, null) as valued_as",
            ),
            crawl.flows.selectExpr(*RUN_KEYS, "not flow_missing as has_flow"),
            crawl.treasury.selectExpr(*RUN_KEYS, "true as has_treasury"),
        ]
    )
    count_conditions = {
        "n_securities": "listed_as is not null",
        "n_valued": "listed_as = valued_as",
        "n_with_flow": "listed_as is not null and has_flow",
        "n_with_treasury": "listed_as is not null and has_treasury",
        "n_lost": "valued_as is not null and valued_as is distinct from listed_as",
    }
    security_counts_df = (
        combined_df.groupBy(*RUN_KEYS)
        .agg(
            *[
                F.max(name).alias(name)
                for name in combined_df.columns
                if name not in RUN_KEYS
            ]
        )
        .groupBy("run_id")
        .agg(
            *[
                expr(f"count_if({condition}) as {name}")
                for name, condition in count_conditions.items()
            ]
        )
    )
    request_stats_df = pages.groupBy("run_id").agg(
        count_distinct("page_id").alias("n_requests"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (
        runs.join(request_stats_df, "run_id", "left")
        .join(security_counts_df, "run_id", "left")
        .select(
            "run_id", "collector", "n_requests", "last_fetched_at", *count_conditions
        )
        .fillna(0, ["n_requests", *count_conditions])
    )


def find_requests_to_retry(
    runs: DataFrame, pages: DataFrame, site: SiteLayout = DEFAULT_SITE
) -> DataFrame:
    """Find the requests that each run should retry, with the ``reason`` and the attempts so far (``n_fetches``).

    These are missing or rejected listing pages up to each market's last page, and the flow pages of listed
    securities that have no flow record. Flow requests use field group 0.
    """
    crawl = ParsedCrawl(
        pages,
        decode_treasury_files(
            empty_table(pages.sparkSession, SCHEMAS["treasury_files"])
        ),
        site,
    )
    grouped_fetches = classify_pages(pages, site).groupBy(
        "kind", *LISTING_PAGE_KEYS, "code"
    )
    attempts_df = materialized(
        grouped_fetches.agg(
            count_distinct("page_id").alias("n_fetches"),
            expr(f"any(status <=> {HTTP_OK}) as answered"),
        )
    )

    markets_df = runs.select(
        "run_id", explode(lit(list(FIELD_GROUPS))).alias("field_group")
    )
    markets_df = markets_df.withColumn("market_id", explode(lit(list(site.markets))))
    stop_pages_df = markets_df.join(
        crawl.paginated.select(*MARKET_KEYS, "stop_page").distinct(),
        list(MARKET_KEYS),
        "left",
    )
    expected_pages_df = stop_pages_df.selectExpr(
        *MARKET_KEYS,
        f"explode(sequence(1, coalesce(stop_page, {site.max_page}))) as page_no",
    )
    listing_retries_df = (
        expected_pages_df.join(crawl.paginated, list(LISTING_PAGE_KEYS), "left")
        .filter("accepted is not true")
        .join(attempts_df.filter("kind = 'listing'"), list(LISTING_PAGE_KEYS), "left")
        .selectExpr(
            "run_id",
            "field_group",
            f"concat('{site.market_parameter}=', market_id, '&{site.page_parameter}=', page_no) as request",
            "'listing' as kind",
            "coalesce(page_status, 'not_stored') as reason",
            "n_fetches",
        )
    )
    flow_retries_df = (
        select_field_group(crawl.listings, FUNDAMENTALS)
        .join(crawl.flows.filter("not flow_missing"), list(RUN_KEYS), "left_anti")
        .join(attempts_df.filter("kind = 'flow'"), list(RUN_KEYS), "left")
        .join(runs, "run_id", "left_semi")
        .selectExpr(
            "run_id",
            "0 as field_group",
            f"concat('{site.code_parameter}=', code) as request",
            "'flow' as kind",
            "if(n_fetches is null, 'not_stored', if(answered, 'no_dated_row', 'bad_status')) as reason",
            "n_fetches",
        )
    )
    return listing_retries_df.union(flow_retries_df).fillna(0, ["n_fetches"])


def detect_listing_changes(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Find securities that were added, removed, renamed or moved between a collector's consecutive runs.

    Runs with no securities are skipped, so a failed crawl does not look like a mass delisting.
    """
    securities_df = materialized(
        select_field_group(listings, FUNDAMENTALS).select(
            *RUN_KEYS, "name", "market_id"
        )
    )
    nonempty_runs_df = materialized(
        runs.join(securities_df.select("run_id").distinct(), "run_id")
    )
    ranked_runs_df = with_ranks(
        nonempty_runs_df,
        ["collector"],
        {"run_no": [SortKey("started_at"), SortKey("run_id")]},
    )
    previous_runs_df = ranked_runs_df.selectExpr(
        "collector", "run_no + 1 as run_no", "run_id as previous_run_id"
    )
    run_pairs_df = ranked_runs_df.join(
        previous_runs_df, ["collector", "run_no"]
    ).select("run_id", "previous_run_id")

    def prepare_listing(prefix: str, run_column: str) -> DataFrame:
        column_mapping = {
            "run_id": run_column,
            "name": f"{prefix}_name",
            "market_id": f"{prefix}_market_id",
        }
        return securities_df.withColumnsRenamed(column_mapping).join(
            run_pairs_df, run_column
        )

    joined_df = prepare_listing("new", "run_id").join(
        prepare_listing("old", "previous_run_id"),
        [*RUN_KEYS, "previous_run_id"],
        "full",
    )
    return joined_df.selectExpr(
        *RUN_KEYS,
        "previous_run_id",
        """case when old_name is null then 'added'
                when new_name is null then 'removed'
                when old_name != new_name then 'renamed'
                when old_market_id != new_market_id then 'moved'
           end as change_kind""",
        "old_name",
        "new_name",
        "old_market_id",
        "new_market_id",
    ).filter("change_kind is not null")
