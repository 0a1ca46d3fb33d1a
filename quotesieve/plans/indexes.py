"""Jobs that build indexes and storage layouts, and jobs that query them to avoid a full scan.

Query jobs reuse the index or layout in ``output_dir``, building it first if it does not exist.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from quotesieve.columns import RANGE_METRICS
from quotesieve.indexes import screen_index
from quotesieve.indexes.buckets import BucketedCells
from quotesieve.indexes.quote_store import SCREEN_SAMPLE_SIZE, QuoteStore
from quotesieve.indexes.trigrams import TrigramIndex
from quotesieve.operators.criteria import Screen
from quotesieve.operators.relational import split_by_range
from quotesieve.operators.saved_screens import iter_saved_keywords, iter_valid_screens
from quotesieve.plans.inputs import read_cell_tables, read_report_rows
from quotesieve.session import new_output_path
from quotesieve.sources.tables import read_optional_table, read_table


def report_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the published reports to the trigram index ``search_index`` and return all indexed n-grams."""
    index = TrigramIndex(spark, output_dir or new_output_path(spark, "index"))
    index.add(read_table(spark, data_dir, "report_rows"))
    return index.grams()


def indexed_keyword_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keywords: Sequence[str] | None = None,
) -> DataFrame:
    """Search the published reports for ``keywords`` (default: all saved keywords) using the trigram index."""
    index = TrigramIndex(spark, output_dir or new_output_path(spark, "index"))
    if not index.exists():
        index.add(read_table(spark, data_dir, "report_rows"))
    queries = (
        iter_saved_keywords(read_table(spark, data_dir, "saved_screens"))
        if keywords is None
        else set(keywords)
    )
    return index.search(queries).select("keyword", "row_id", "in_name")


def screening_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write quotes and their ratios to ``quote_store``, in blocks optimised for data skipping by the saved screens."""
    store = QuoteStore(spark, output_dir or new_output_path(spark, "store"))
    store.write(
        read_table(spark, data_dir, "daily_quotes"),
        _sample_screen_workload(spark, data_dir),
    )
    return store.quotes().select(
        "quote_id", "snapshot_date", "code", "block_no", *RANGE_METRICS
    )


def stored_range_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all saved range filters using a screen index, skipping store blocks that no screen can match."""
    store = QuoteStore(spark, output_dir or new_output_path(spark, "store"))
    if not store.exists():
        store.write(
            read_table(spark, data_dir, "daily_quotes"),
            _sample_screen_workload(spark, data_dir),
        )
    return _range_matches(store, spark, data_dir)


def growing_store_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Build ``quote_store`` from the earliest quotes, append the rest in batches and apply all saved range filters."""
    store = QuoteStore(spark, output_dir or new_output_path(spark, "store"))
    first_batch, *later_batches = split_by_range(
        read_table(spark, data_dir, "daily_quotes"), "quote_id", n_loads
    )
    store.write(first_batch, _sample_screen_workload(spark, data_dir))
    for batch_no, batch in enumerate(later_batches, 1):
        store.add(batch, f"load-{batch_no}")
    return _range_matches(store, spark, data_dir)


def indexed_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per saved screen and report, using a screen index to scale to thousands of screens."""
    screens = iter_valid_screens(read_table(spark, data_dir, "saved_screens"))
    return screen_index.count_matches(read_report_rows(spark, data_dir), screens)


def bucketed_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scraped cells to ``bucketed_cells`` and join them into daily snapshots without a shuffle."""
    cells = BucketedCells(spark, output_dir or new_output_path(spark, "buckets"))
    cells.write(*read_cell_tables(spark, data_dir))
    return cells.snapshot()


def _sample_screen_workload(spark: SparkSession, data_dir: str) -> list[Screen]:
    range_screens = read_optional_table(spark, data_dir, "saved_screens").filter(
        "size(bounds) > 0"
    )
    return [
        screen
        for _, screen in iter_valid_screens(
            range_screens.orderBy(xxhash64("screen_id")).limit(SCREEN_SAMPLE_SIZE)
        )
    ]


def _range_matches(store: QuoteStore, spark: SparkSession, data_dir: str) -> DataFrame:
    screens = iter_valid_screens(read_table(spark, data_dir, "saved_screens"))
    range_screens = [
        (screen_id, screen)
        for screen_id, screen in screens
        if screen.ranges(as_displayed=False)
    ]
    candidates = store.candidates(
        screen.ranges(as_displayed)
        for _, screen in range_screens
        for as_displayed in (True, False)
    )
    return screen_index.find_range_matches(candidates, range_screens)
