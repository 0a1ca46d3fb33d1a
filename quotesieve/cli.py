"""Command-line interface for publishing reports, screening, searching, and running batch or streaming jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotesieve.indexes.quote_store import QuoteStore
from quotesieve.indexes.trigrams import TrigramIndex
from quotesieve.operators.criteria import DEFAULT_ORDER, Bound, Screen
from quotesieve.operators.display import HTML, PLAIN, Style, format_table
from quotesieve.operators.published import screen_report_files
from quotesieve.operators.ranking import SortKey
from quotesieve.operators.screening import apply_screen, count_matches
from quotesieve.plans import (
    archives,
    audits,
    cells,
    extraction,
    flows,
    history,
    indexes,
    market,
    models,
    reports,
    screens,
    snapshots,
    streams,
)
from quotesieve.session import session_builder
from quotesieve.sources.outputs import save_table
from quotesieve.sources.tables import read_table
from quotesieve.streaming.listing_pairs import ListingPairs
from quotesieve.streaming.pages import CrawlHealth, FlowIngest, ListingIngest
from quotesieve.streaming.quotes import LatestQuotes, ScreenAlerts
from quotesieve.streaming.treasury import TreasuryIngest

_ETL_MODULES = (archives, extraction, cells, snapshots, reports, history, streams)
_ANALYTICS_MODULES = (screens, indexes, market, flows, audits, models)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _ETL_MODULES + _ANALYTICS_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "listings": ListingIngest,
    "flows": FlowIngest,
    "health": CrawlHealth,
    "quotes": LatestQuotes,
    "alerts": ScreenAlerts,
    "pairs": ListingPairs,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _publish(options: argparse.Namespace) -> None:
    style = Style(detail_url=options.detail_url, name_width_px=options.name_width)
    treasury_kwargs = {
        "treasury_dir": options.treasury_dir,
        "treasury_file": options.treasury_file,
    }
    reports.publish_market_report(
        _get_session(),
        options.data_dir,
        options.output_dir,
        style=style,
        **treasury_kwargs,
    )


def _screen(options: argparse.Namespace) -> None:
    screen = Screen(options.bound or (), options.keyword, options.sort or DEFAULT_ORDER)
    input_df = _get_session().read.parquet(options.table)
    group_cols = [
        name for name in ("run_id", "snapshot_date") if name in input_df.columns
    ]
    tiebreak_cols = [
        name for name in ("code", "match_no", "quote_id") if name in input_df.columns
    ]
    result_df = apply_screen(input_df, screen, group_cols, tiebreak_cols)
    if options.output_dir:
        result_df = save_table(result_df, options.output_dir, "screen")
    format_table(result_df, [*group_cols, "row_no", "code"], PLAIN).orderBy(
        *group_cols, "row_no"
    ).show(options.show, False)
    n_matched, n_total = count_matches(input_df, screen, groups=()).first()
    print(f"{n_matched:,} of {n_total:,} rows match")


def _screen_reports(options: argparse.Namespace) -> None:
    screen = Screen(options.bound or (), options.keyword, options.sort or ())
    result_df = screen_report_files(_get_session(), options.reports, screen)
    if options.output_dir:
        result_df = save_table(result_df, options.output_dir, "screen")
    result_df.orderBy("run_id", "row_no").show(options.show, False)


def _screen_store(options: argparse.Namespace) -> None:
    screen = Screen(options.bound or (), options.keyword, options.sort or DEFAULT_ORDER)
    result_df = apply_screen(
        QuoteStore(_get_session(), options.folder).candidates(
            [screen.ranges(as_displayed=True)]
        ),
        screen,
    )
    if options.output_dir:
        result_df = save_table(result_df, options.output_dir, "screen")
    sort_cols = ["snapshot_date", "row_no"]
    format_table(result_df, [*sort_cols, "code"], PLAIN).orderBy(*sort_cols).show(
        options.show, False
    )


def _add_quotes(options: argparse.Namespace) -> None:
    QuoteStore(_get_session(), options.folder).add(
        read_table(_get_session(), options.data_dir, "daily_quotes"), options.load
    )


def _search(options: argparse.Namespace) -> None:
    index = TrigramIndex(_get_session(), options.folder)
    if not index.exists():
        raise SystemExit(
            f"there is no index in {options.folder}; the job report_search_index builds one"
        )
    result_df = index.search([options.keyword]).drop("keyword")
    if options.output_dir:
        result_df = save_table(result_df, options.output_dir, "search")
    result_df.orderBy("report_date", "row_id").show(options.show, False)


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        _get_session(),
        options.data_dir,
        **({"output_dir": options.output_dir} if accepts_output_dir else {}),
    )
    if options.output_dir:
        result_df = save_table(result_df, options.output_dir, options.job)
    result_df.show(options.show)


def _stream(options: argparse.Namespace) -> None:
    job = STREAMS[options.stream](_get_session(), options.output_dir)
    job.start(
        options.inbox, options.interval, options.files_per_batch
    ).awaitTermination()


def _stream_treasury(options: argparse.Namespace) -> None:
    job = TreasuryIngest(_get_session(), options.output_dir, options.data_dir)
    job.start(
        options.inbox, options.interval, options.files_per_batch
    ).awaitTermination()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _get_session() -> SparkSession:
    return session_builder().getOrCreate()


def _bound(text: str) -> Bound:
    metric, _, limits = text.partition("=")
    if limits.count(":") != 1:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not like per=0:20, per=5: or per=:20"
        )
    try:
        return Bound(
            metric, *(float(limit) if limit else None for limit in limits.split(":"))
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _sort_key(text: str) -> SortKey:
    key = SortKey(text.removesuffix(":desc"), descending=text.endswith(":desc"))
    try:
        return Screen(order=[key]).order[0]
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotesieve", description="Stock screening on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(command=handler)
        return command_parser

    publish = add_command(
        "publish",
        _publish,
        "turn stored pages and treasury files into one HTML report per run",
    )
    publish.add_argument("data_dir", help="folder of input tables")
    publish.add_argument("output_dir", help="folder for the reports and logs")
    source_group = publish.add_mutually_exclusive_group()
    source_group.add_argument(
        "--treasury-dir",
        help="read treasury files from run_id=<id>/*.csv below this folder",
    )
    source_group.add_argument(
        "--treasury-file", help="use this one CSV file for every run"
    )
    publish.add_argument(
        "--detail-url",
        default=HTML.detail_url,
        help="what precedes the code in a name's link",
    )
    publish.add_argument(
        "--name-width",
        type=int,
        default=HTML.name_width_px,
        help="widest name in pixels",
    )

    screen = add_command(
        "screen",
        _screen,
        "filter, search and sort a saved snapshot or a table of quotes",
    )
    screen.add_argument("table", help="Parquet file or folder")
    screen_reports = add_command(
        "screen-reports",
        _screen_reports,
        "filter, search and sort published HTML reports",
    )
    screen_reports.add_argument(
        "reports", help="the folder 'reports' that publishing wrote"
    )
    screen_store = add_command(
        "screen-store",
        _screen_store,
        "screen the stored quote history, skipping the blocks that fail",
    )
    screen_store.add_argument(
        "folder", help="the output folder of the job screening_store"
    )
    for add_argument in (
        screen.add_argument,
        screen_reports.add_argument,
        screen_store.add_argument,
    ):
        add_argument(
            "--bound",
            type=_bound,
            action="append",
            metavar="METRIC=LOW:HIGH",
            help="may be repeated",
        )
        add_argument(
            "--keyword", default="", help="words or quoted phrases that a row must show"
        )
        add_argument(
            "--sort",
            type=_sort_key,
            action="append",
            metavar="COLUMN[:desc]",
            help="may be repeated",
        )

    add_quotes = add_command(
        "add-quotes",
        _add_quotes,
        "add a load of quotes to the stored history, rewriting none of it",
    )
    add_quotes.add_argument(
        "data_dir", help="folder whose table daily_quotes holds the new quotes"
    )
    add_quotes.add_argument(
        "folder", help="the output folder of the job screening_store"
    )
    add_quotes.add_argument(
        "load", help="a name such as the day; an earlier load of that name is replaced"
    )

    search = add_command(
        "search",
        _search,
        "find a keyword in all published reports through their substring index",
    )
    search.add_argument(
        "folder", help="the output folder of the job report_search_index"
    )
    search.add_argument("keyword", help="words or quoted phrases that a row must show")

    run = add_command("run", _run, "run one job on a folder of input tables")
    run.add_argument("job", choices=JOBS, metavar="job", help="see the command 'jobs'")
    run.add_argument("data_dir", help="folder of input tables")

    for subparser in (screen, screen_reports, screen_store, search, run):
        subparser.add_argument(
            "--output-dir", help="save the whole result as Parquet below this folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )

    stream = add_command(
        "stream",
        _stream,
        "keep stored tables current from Parquet files arriving in an inbox",
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("inbox", help="folder with one subfolder per input table")
    stream_treasury = add_command(
        "stream-treasury",
        _stream_treasury,
        "keep treasury holdings current from arriving CSV files",
    )
    stream_treasury.add_argument(
        "data_dir", help="folder of input tables, for the runs"
    )
    stream_treasury.add_argument(
        "inbox", help="folder in which run_id=<id>/*.csv arrive"
    )
    for add_argument in (stream.add_argument, stream_treasury.add_argument):
        add_argument(
            "output_dir", help="folder for the stored tables and the stream's progress"
        )
        add_argument(
            "--interval",
            help="poll like this, e.g. '1 minute', instead of stopping when drained",
        )
        add_argument("--files-per-batch", type=int)

    add_command("jobs", _list_jobs, "list the jobs")
    return parser
