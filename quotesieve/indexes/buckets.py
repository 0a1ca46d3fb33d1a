"""Bucketed tables for the four snapshot sources, allowing shuffle-free joins.

All four are bucketed and sorted by day and code with the same bucket count, so each task merges one bucket from
each table. Listings and flows are reduced to one row per security and day before writing, so a frequently polled
code does not skew its bucket.
"""

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from quotesieve.operators.listings import DAY_KEYS
from quotesieve.operators.snapshot import build_snapshot, sources_of_cells
from quotesieve.session import rows_per_task
from quotesieve.sources import filesystem
from quotesieve.sources.outputs import replacing

SOURCES = ("fundamentals", "valuations", "flows", "treasury")

_KEYS = ", ".join(DAY_KEYS)
_LAYOUT_FILE = "layout.json"
_BUCKET_LIMIT_CONFIGS = ("shuffle.partitions", "sources.bucketing.maxBuckets")


class BucketedCells:
    """Bucketed tables under ``<output_dir>/<name>``. Any session can register them in its own catalog."""

    def __init__(
        self, spark: SparkSession, output_dir: str, name: str = "bucketed_cells"
    ) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._name = name

    def write(self, *cell_tables: DataFrame) -> None:
        """Write the scraped fundamental, valuation, flow and treasury rows, overwriting any existing data."""
        spark = self._spark
        target_buckets = math.ceil(cell_tables[0].count() / rows_per_task(spark))
        min_buckets, max_buckets = (
            int(spark.conf.get(f"spark.sql.{name}")) for name in _BUCKET_LIMIT_CONFIGS
        )
        n_buckets = min(max(target_buckets, min_buckets), max_buckets)
        sources = dict(zip(SOURCES, sources_of_cells(*cell_tables)))
        tables = {name: f"quotesieve_{name}_{uuid.uuid4().hex}" for name in SOURCES}
        with replacing(spark, self._output_dir, self._name) as folder:
            for name, df in sources.items():
                # One task and one file per bucket, unless a code with very many treasury rows makes it too large.
                bucketed = df.withColumn(
                    "_bucket", pmod(F.hash(*DAY_KEYS), lit(n_buckets))
                )
                writer = (
                    bucketed.hint("rebalance", "_bucket")
                    .drop("_bucket")
                    .write.bucketBy(n_buckets, *DAY_KEYS)
                )
                writer.sortBy(*DAY_KEYS).saveAsTable(
                    tables[name], "parquet", path=self._location(folder, name)
                )
                # The files may still be moved. Dropping an external table removes only its catalog entry.
                spark.sql(f"drop table {tables[name]}")
            schemas = {name: df.schema.toDDL() for name, df in sources.items()}
            layout = {"n_buckets": n_buckets, "tables": tables, "schemas": schemas}
            filesystem.create_text(
                spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(layout)
            )

    def register(self) -> dict[str, str]:
        """Register the four tables in the session catalog if they do not exist, and return their names."""
        folder = f"{self._output_dir}/{self._name}"
        layout = json.loads(
            filesystem.read_text(self._spark, f"{folder}/{_LAYOUT_FILE}")
        )
        for name, table in layout["tables"].items():
            self._spark.sql(
                f"create table if not exists {table} ({layout['schemas'][name]}) using parquet "
                f"clustered by ({_KEYS}) sorted by ({_KEYS}) into {layout['n_buckets']} buckets location {{path}}",
                path=self._location(folder, name),
            )
        return layout["tables"]

    def snapshot(self) -> DataFrame:
        """Build one typed row per day, security and matching treasury row using three bucketed sort-merge joins."""
        sources = (
            self._spark.table(table).hint("merge") for table in self.register().values()
        )
        return build_snapshot(*sources, DAY_KEYS, "row_id")

    def _location(self, folder: str, name: str) -> str:
        return filesystem.qualify_path(self._spark, f"{folder}/{name}")
