"""Quote history with derived ratios, clustered into *blocks* of similar quotes for data skipping.

A block is one Parquet file, and a manifest holds per-block min/max statistics for every range metric. Data is
added in *loads*, each with its own blocks and manifest, using the layout learned from the first load::

    <folder>/_layout.json
    <folder>/<load>/quotes/region=<n>/*.parquet
    <folder>/<load>/blocks/*.parquet

Ratios are stored rather than computed on read, so filters on them prune blocks like those on any other metric.
"""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, substring_index, xxhash64
from pyspark.sql.types import StructType

from quotesieve.columns import AMOUNT_COLUMNS, RANGE_METRICS, RATIOS
from quotesieve.functions.numbers import finite_or_null
from quotesieve.indexes.layout import region_sql, z_order_sql
from quotesieve.operators.criteria import Range, Screen
from quotesieve.operators.measures import with_ratios
from quotesieve.operators.ranking import SortKey, with_ranks
from quotesieve.operators.screening import filter_by_screen
from quotesieve.session import rows_per_task
from quotesieve.sources import filesystem
from quotesieve.sources.outputs import replacing
from quotesieve.sources.tables import SCHEMAS, empty_table

# Maximum quotes and screens used to learn the layout. These affect pruning efficiency, never query results.
QUOTE_SAMPLE_SIZE = 20_000
SCREEN_SAMPLE_SIZE = 200

_MIN_BLOCKS = 96
_MIN_BLOCK_SIZE = 32
_MAX_REGIONS = 256
_BLOCKS_PER_TASK = 4
_SCHEMA = ", ".join([SCHEMAS["daily_quotes"], *(f"{name} double" for name in RATIOS)])
_BLOCK_FILE_KEYS = ["load", "file"]
_FIRST_LOAD = "initial"
_LAYOUT_FILE = "_layout.json"


class _Layout(NamedTuple):
    """SQL expressions for a quote's region ID (less than ``n_regions``) and Z-order value."""

    region: str
    n_regions: int
    z: str
    block_rows: int


class QuoteStore:
    """Quote store under ``<output_dir>/<name>``. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, output_dir: str, name: str = "quote_store"
    ) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._name = name
        self._folder = f"{output_dir}/{name}"

    def exists(self) -> bool:
        """Return whether a fully written store exists."""
        return filesystem.exists(self._spark, f"{self._folder}/{_LAYOUT_FILE}")

    def write(self, quotes: DataFrame, workload: Sequence[Screen] = ()) -> None:
        """Overwrite the store, writing each quote once in a layout optimized for the workload's screens.

        Non-finite values become null. Quotes are shuffled once, and the writer starts a new file for each region and
        whenever a file is full. Region and task boundaries can produce small files, but their count is capped at the
        number of full blocks, so no block exceeds twice the mean size. Passing the store's own :meth:`quotes`
        compacts its loads under a new layout.
        """
        quotes_with_metrics = _with_range_metrics(quotes)
        n_quotes = quotes.count()
        block_rows, n_tasks = self._sizes(n_quotes, _MIN_BLOCK_SIZE)
        fraction = min(QUOTE_SAMPLE_SIZE / max(n_quotes, 1), 1.0)
        sample = _sample_by_hash(quotes_with_metrics, fraction)
        ranges = list(map(_get_pruning_ranges, workload[:SCREEN_SAMPLE_SIZE]))
        n_regions = min(max(n_quotes // block_rows - n_tasks, 1), _MAX_REGIONS)
        region_expr = region_sql(
            sample, ranges, n_regions, int(fraction * block_rows / 4)
        )
        layout = _Layout(region_expr, n_regions, z_order_sql(sample), block_rows)
        with replacing(self._spark, self._output_dir, self._name) as folder:
            self._write_load(quotes_with_metrics, n_quotes, layout, folder, _FIRST_LOAD)
            filesystem.create_text(
                self._spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(layout._asdict())
            )

    def add(self, quotes: DataFrame, load_name: str) -> None:
        """Append quotes as a named load, such as one per day, without reading or rewriting existing quotes.

        A load is written atomically and replaces any existing load of the same name, so reruns are idempotent.
        Quotes are not deduplicated across loads.
        """
        if load_name == _FIRST_LOAD or not re.fullmatch(
            r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_name
        ):
            raise ValueError(f"{load_name!r} cannot name a load")
        if not self.exists():
            raise FileNotFoundError(f"there is no store in {self._folder} to add to")
        layout = _Layout(
            **json.loads(
                filesystem.read_text(self._spark, f"{self._folder}/{_LAYOUT_FILE}")
            )
        )
        with replacing(
            self._spark, self._output_dir, self._name, [load_name]
        ) as folder:
            self._write_load(
                _with_range_metrics(quotes), quotes.count(), layout, folder, load_name
            )

    def blocks(self) -> DataFrame:
        """Return the manifest: 1-based ``block_no``, ``load, file, n_rows``, ``min_<metric>`` and ``max_<metric>``."""
        manifests = self._manifests()
        numbered = with_ranks(
            manifests, [], {"block_no": list(map(SortKey, _BLOCK_FILE_KEYS))}
        )
        return numbered.select(col("block_no").cast("int"), *manifests.columns)

    def quotes(self) -> DataFrame:
        """Return all stored quotes with their ``block_no``."""
        block_numbers = self.blocks().select("file", "block_no")
        return (
            self._scan(f"{self._folder}/*/quotes")
            .join(block_numbers, "file")
            .drop("file")
        )

    def candidates(self, range_sets: Iterable[Mapping[str, Range]]) -> DataFrame:
        """Read quotes from blocks that overlap every range in at least one range set. No other blocks are opened.

        Only the matching file names are collected to the driver, as for any scan.
        """
        valid_range_sets = [
            ranges
            for ranges in range_sets
            if all(low <= high for low, high in ranges.values())
        ]

        def prune_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                batch.select(_BLOCK_FILE_KEYS).filter(
                    _overlaps_any(batch, valid_range_sets)
                )
                for batch in batches
            )

        matching_blocks = (
            self._manifests()
            .mapInArrow(prune_blocks, "load string, file string")
            .collect()
        )
        files = [
            f"{self._folder}/{load_name}/quotes/{file}"
            for load_name, file in matching_blocks
        ]
        return (
            self._scan(*files).drop("file")
            if files
            else empty_table(self._spark, _SCHEMA)
        )

    def screen(self, screen: Screen, as_displayed: bool = True) -> DataFrame:
        """Return the quotes that pass a screen, in no guaranteed order."""
        return filter_by_screen(
            self.candidates([screen.ranges(as_displayed)]), screen, as_displayed
        )

    def _sizes(self, n_quotes: int, min_block_rows: int) -> tuple[int, int]:
        """Return the row count of a full block and the number of write tasks."""
        task_rows = rows_per_task(self._spark)
        block_rows = min(max(n_quotes // _MIN_BLOCKS, min_block_rows), task_rows)
        n_tasks = max(
            math.ceil(n_quotes / task_rows), self._spark.sparkContext.defaultParallelism
        )
        return block_rows, max(
            min(n_tasks, n_quotes // block_rows // _BLOCKS_PER_TASK), 1
        )

    def _write_load(
        self,
        quotes: DataFrame,
        n_quotes: int,
        layout: _Layout,
        folder: str,
        load_name: str,
    ) -> None:
        """Write a load. If it is too small for one block per region, adjacent regions share partitions and blocks."""
        block_rows, n_tasks = self._sizes(n_quotes, layout.block_rows)
        n_partitions = min(max(n_quotes // block_rows, 1), layout.n_regions)
        keyed_quotes = quotes.selectExpr(
            "*", f"{layout.region} as own_region", f"{layout.z} as z"
        )
        keyed_quotes = keyed_quotes.withColumn(
            "region", expr(f"own_region * {n_partitions} div {layout.n_regions}")
        )
        sort_keys = ["region", "own_region", "z", "quote_id"]
        sorted_quotes = (
            keyed_quotes.repartitionByRange(n_tasks, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("own_region", "z")
        )
        sorted_quotes.write.option("maxRecordsPerFile", block_rows).parquet(
            f"{folder}/{load_name}/quotes", partitionBy="region"
        )
        _build_manifest(
            self._scan(f"{folder}/{load_name}/quotes"), load_name
        ).write.parquet(f"{folder}/{load_name}/blocks")

    def _manifests(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/*/blocks")

    def _scan(self, *paths: str) -> DataFrame:
        """Read quotes with a ``file`` column (region folder and name). Spark file names are unique across writes."""
        quotes = self._spark.read.schema(_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )
        return quotes.withColumn(
            "file", substring_index("_metadata.file_path", "/", -2)
        )


def _with_range_metrics(quotes: DataFrame) -> DataFrame:
    df = with_ratios(quotes).select(*StructType.fromDDL(_SCHEMA).names)
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name in RANGE_METRICS
            if name not in AMOUNT_COLUMNS
        }
    )


def _overlaps_any(
    blocks: pa.RecordBatch, range_sets: list[Mapping[str, Range]]
) -> np.ndarray:
    min_values = {
        name: _to_float64_array(blocks[f"min_{name}"]) for name in RANGE_METRICS
    }
    max_values = {
        name: _to_float64_array(blocks[f"max_{name}"]) for name in RANGE_METRICS
    }
    is_candidate = np.zeros(len(blocks), bool)
    for ranges in range_sets:
        overlaps = [
            (max_values[name] >= low) & (min_values[name] <= high)
            for name, (low, high) in ranges.items()
        ]
        is_candidate |= np.all(overlaps, axis=0)
    return is_candidate


def _get_pruning_ranges(screen: Screen) -> dict[str, Range]:
    """Return the ranges outside which a quote fails the screen on both displayed and exact values."""
    displayed = screen.ranges(as_displayed=True)
    exact = screen.ranges(as_displayed=False)
    return {
        name: Range(min(low, exact[name].low), max(high, exact[name].high))
        for name, (low, high) in displayed.items()
    }


def _sample_by_hash(quotes: DataFrame, fraction: float) -> dict[str, np.ndarray]:
    """Sample a fraction of the quotes by hash, so the result is independent of partitioning."""
    sample = (
        quotes.filter(xxhash64("quote_id") / 2.0**64 + 0.5 <= fraction)
        .select(*RANGE_METRICS)
        .toArrow()
    )
    return {name: _to_float64_array(sample[name]) for name in RANGE_METRICS}


def _to_float64_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.float64)


def _build_manifest(quotes: DataFrame, load_name: str) -> DataFrame:
    def build_min_max(metric: str) -> tuple[Column, Column]:
        return F.min(metric).alias(f"min_{metric}"), F.max(metric).alias(
            f"max_{metric}"
        )

    aggregations = [
        count("*").alias("n_rows"),
        *(agg for metric in RANGE_METRICS for agg in build_min_max(metric)),
    ]
    return quotes.groupBy("file").agg(lit(load_name).alias("load"), *aggregations)
