"""A persistent inverted index of the published reports, mapping trigrams (*grams*) to the rows that contain them.

Each report has its own partition directory, which is overwritten as a whole and holds three tables::

    <folder>/report_date=<day>/part=texts/shard=<n>/      each row's displayed text, sorted by row id
    <folder>/report_date=<day>/part=postings/shard=<n>/   each gram's posting lists, sorted by gram
    <folder>/report_date=<day>/part=lexicon/shard=<n>/    the postings shards containing each gram, with row counts

A search looks up its grams in the lexicon, intersects the posting lists of the rarest few, and verifies the candidate
rows against their texts. Each step reads only the shards selected by the previous one. Posting lists are split into
*blocks* of consecutive ids, so a gram that occurs in every row causes neither a long list nor a skewed task.

The lexicon also provides selectivity estimates for keywords: the empty gram holds a report's total row count.
Unselective keywords fall back to a full scan that filters the texts as they are read.
"""

import math
from collections.abc import Iterable
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from quotesieve.functions.expressions import nested_literal
from quotesieve.operators.bloom import CAPACITY, BloomFilter
from quotesieve.operators.criteria import (
    CELL_SEPARATOR,
    contains_all_terms,
    parse_keyword_terms,
)
from quotesieve.operators.published import read_cells
from quotesieve.operators.relational import union_by_name
from quotesieve.session import materialized, rows_per_task
from quotesieve.sources import filesystem
from quotesieve.sources.outputs import replacing
from quotesieve.sources.tables import empty_table

GRAM_LENGTH = 3
IDS_PER_BLOCK = 4096
KEYWORDS_PER_PASS = 2000

# Reading more grams per keyword would cost more than it saves in verification.
_NUM_RAREST_PROBES = 3
# Above this fraction of the rows, joining candidates to their texts costs more than a full scan.
_MAX_CANDIDATE_FRACTION = 1 / 8
# A row has about a hundred grams, whose postings take this many times the storage of its text.
_POSTING_SHARDS_PER_TEXT_SHARD = 4

_TABLE_SCHEMAS = {
    "texts": "row_id bigint, name string, search_text string",
    "postings": "gram string, text_shard int, block bigint, row_ids array<bigint>",
    "lexicon": "gram string, postings_shard int, n_rows bigint, first_row_id bigint, last_row_id bigint",
}
_SEARCHES_SCHEMA = (
    "array<struct<keyword: string, terms: array<string>, probes: array<string>>>"
)


class TrigramIndex:
    """A trigram index at ``<output_dir>/<name>``, which need not exist yet. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, output_dir: str, name: str = "search_index"
    ) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._name = name
        self._folder = f"{output_dir}/{name}"

    def exists(self) -> bool:
        """Return whether any report has been indexed."""
        return filesystem.has_entries(self._spark, self._folder)

    def add(self, report_rows: DataFrame) -> None:
        """Index complete reports, overwriting the partitions for their dates. Other partitions are left untouched."""
        counts = dict(report_rows.groupBy("report_date").count().collect())
        if not counts:
            return
        n_shards = math.ceil(sum(counts.values()) / rows_per_task(self._spark))
        n_text_shards, n_posting_shards = (
            max(n_shards * factor, self._spark.sparkContext.defaultParallelism)
            for factor in (1, _POSTING_SHARDS_PER_TEXT_SHARD)
        )
        if not self.exists():
            # Create the folder up front so that even the first report is staged and moved in only when complete.
            filesystem.create_empty_folder(self._spark, self._folder)
        with replacing(
            self._spark,
            self._output_dir,
            self._name,
            [f"report_date={date}" for date in counts],
        ) as folder:
            by_row_id = report_rows.repartitionByRange(
                n_text_shards, "report_date", "row_id"
            )
            texts = self._write(
                _with_shard_id(read_cells(by_row_id, measures=())),
                folder,
                "texts",
                "row_id",
            )
            by_gram = _build_postings(texts).repartitionByRange(
                n_posting_shards, "report_date", "gram", "block"
            )
            postings = self._write(
                _with_shard_id(by_gram), folder, "postings", "gram", "block"
            )
            by_report = _build_lexicon(texts, postings).hint("rebalance", "report_date")
            self._write(_with_shard_id(by_report), folder, "lexicon", "gram")

    def grams(self) -> DataFrame:
        """Return the row count and the first and last row id for each report and gram."""
        return (
            self._read("lexicon")
            .filter("gram != ''")
            .groupBy("report_date", "gram")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.min("first_row_id").alias("first_row_id"),
                F.max("last_row_id").alias("last_row_id"),
            )
        )

    def search(self, keywords: Iterable[str]) -> DataFrame:
        """Return ``keyword, report_date, row_id, name, in_name`` for every match. Keywords must be distinct."""
        remaining = iter(keywords)
        batches = list(iter(lambda: list(islice(remaining, KEYWORDS_PER_PASS)), []))
        return union_by_name(map(self._search_batch, batches or [[]]))

    def _search_batch(self, keywords: list[str]) -> DataFrame:
        parsed_searches = [_parse_keyword(keyword) for keyword in keywords]
        searches = nested_literal(parsed_searches, _SEARCHES_SCHEMA)
        gram_filter = _build_pushdown_filter(
            {probe for search in parsed_searches for probe in search["probes"]}
        )
        lexicon = self._read("lexicon")
        probes = self._rarest_probes(searches, lexicon.filter(gram_filter))
        full_scan_ids = [
            search_no
            for search_no, search in enumerate(parsed_searches)
            if not search["probes"]
        ]
        full_scan_ids += _find_unselective_searches(probes, lexicon)
        probes = probes.filter(~col("search_no").isin(full_scan_ids))
        candidates = materialized(
            _intersect_postings(
                self._read("postings", only=probes).filter(gram_filter), probes
            )
        )

        bloom_filter = BloomFilter(candidates.select("row_id"), candidates.count())
        texts = bloom_filter.candidates(self._read("texts", only=candidates))
        to_verify = texts.join(candidates.drop("shard"), ["report_date", "row_id"])
        if full_scan_ids:
            to_verify = to_verify.unionByName(
                self._read("texts").withColumn("search_no", explode(lit(full_scan_ids)))
            )
        verified = to_verify.withColumn("search", get(searches, "search_no"))
        verified = verified.filter(contains_all_terms("search_text", "search.terms"))
        in_name = contains_all_terms(lower("name"), "search.terms").alias("in_name")
        return verified.select(
            "search.keyword", "report_date", "row_id", "name", in_name
        )

    def _rarest_probes(self, searches: Column, lexicon: DataFrame) -> DataFrame:
        """Return the grams, shards and ``rarity`` of each search's rarest probes, in reports with all its probes."""
        searches_df = self._spark.range(1).select(
            posexplode(searches["probes"]).alias("search_no", "probes")
        )
        probes = searches_df.select(
            "search_no",
            size("probes").alias("n_probes"),
            explode("probes").alias("probe"),
        )
        prefixes = array_distinct(
            array(*[left("gram", lit(n + 1)) for n in range(GRAM_LENGTH)])
        )
        entries = lexicon.withColumn("probe", explode(prefixes))

        locations = collect_list(
            struct("gram", col("postings_shard").alias("shard"), "n_rows")
        ).alias("places")
        per_probe = entries.join(broadcast(probes), "probe").groupBy(
            "search_no", "report_date", "n_probes", "probe"
        )
        report_window = Window.partitionBy("search_no", "report_date")
        probe_counts = per_probe.agg(F.sum("n_rows").alias("n_rows"), locations)
        rarity = row_number().over(report_window.orderBy("n_rows", "probe"))
        ranked = probe_counts.withColumns(
            {"rarity": rarity, "n_found": count("*").over(report_window)}
        )
        rarest = ranked.filter(f"n_found = n_probes and rarity <= {_NUM_RAREST_PROBES}")
        n_used = f"least(n_probes, {_NUM_RAREST_PROBES}) as n_used"
        return materialized(
            rarest.selectExpr(
                "search_no", "report_date", "rarity", n_used, "inline(places)"
            )
        )

    def _write(
        self, df: DataFrame, folder: str, part: str, *sort_cols: str
    ) -> DataFrame:
        partition_cols = ["report_date", "part", "shard"]
        projected_df = df.select(
            *empty_table(self._spark, _TABLE_SCHEMAS[part]).columns,
            "report_date",
            "shard",
        )
        # Sorting on a literal would be optimised away, and the writer would then re-sort without ``sort_cols``.
        output_df = projected_df.withColumn("part", when(col("shard") >= 0, part))
        output_df.sortWithinPartitions(*partition_cols, *sort_cols).write.parquet(
            folder, mode="append", partitionBy=partition_cols
        )
        return self._read(part, folder)

    def _read(
        self, part: str, folder: str | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, or just the shards in ``only``. The collected list is no larger than Spark's file listing."""
        folder = folder or self._folder
        schema = f"{_TABLE_SCHEMAS[part]}, report_date date, part string, shard int"
        shards = (
            [("*", "*")]
            if only is None
            else only.select("report_date", "shard").distinct().collect()
        )
        paths = [
            f"{folder}/report_date={date}/part={part}/shard={shard}"
            for date, shard in shards
        ]
        if not (paths and filesystem.has_matches(self._spark, paths[0])):
            return empty_table(self._spark, schema).drop("part")
        return (
            self._spark.read.schema(schema)
            .option("basePath", folder)
            .parquet(*paths)
            .drop("part")
        )


def _with_shard_id(df: DataFrame) -> DataFrame:
    return df.withColumn("shard", spark_partition_id())


def _build_postings(texts: DataFrame) -> DataFrame:
    """Build the posting lists. A gram starts at every character of a cell and is truncated at the end of the cell."""
    cell_char = f"[^{CELL_SEPARATOR}]"
    grams = regexp_extract_all(
        "search_text", lit(f"(?=({cell_char}{{1,{GRAM_LENGTH}}})){cell_char}"), 1
    )
    with_blocks = texts.selectExpr(
        "*", "shard as text_shard", f"row_id div {IDS_PER_BLOCK} as block"
    )
    row_grams = with_blocks.withColumn("gram", explode(array_distinct(grams)))
    row_ids = sort_array(collect_list("row_id")).alias("row_ids")
    return row_grams.groupBy("report_date", "gram", "text_shard", "block").agg(row_ids)


def _build_lexicon(texts: DataFrame, postings: DataFrame) -> DataFrame:
    entries = postings.groupBy(
        "report_date", col("shard").alias("postings_shard"), "gram"
    ).agg(
        F.sum(size("row_ids")).alias("n_rows"),
        F.min(array_min("row_ids")).alias("first_row_id"),
        F.max(array_max("row_ids")).alias("last_row_id"),
    )
    report_totals = texts.groupBy("report_date").agg(
        lit("").alias("gram"), count("*").alias("n_rows")
    )
    return entries.unionByName(report_totals, allowMissingColumns=True)


def _find_unselective_searches(probes: DataFrame, lexicon: DataFrame) -> list[int]:
    """Return the searches that need a full scan. The remaining candidates fit within one Bloom filter's capacity."""
    n_indexed = lexicon.filter("gram = ''").agg(F.sum("n_rows")).first()[0]
    per_search = probes.filter("rarity = 1").groupBy("search_no").agg(F.sum("n_rows"))
    rarest_first = sorted(
        (n_rows, search_no) for search_no, n_rows in per_search.collect()
    )
    running_totals = accumulate(n_rows for n_rows, _ in rarest_first)
    return [
        search_no
        for (n_rows, search_no), n_candidates in zip(rarest_first, running_totals)
        if n_rows > _MAX_CANDIDATE_FRACTION * n_indexed or n_candidates > CAPACITY
    ]


def _parse_keyword(keyword: str) -> dict:
    """Parse a keyword into terms and *probes*: the trigrams of each term, or the term itself if it is shorter.

    A row can match only if every probe is a prefix of one of its grams.
    """
    terms = parse_keyword_terms(keyword)
    probes = {
        term[i : i + GRAM_LENGTH]
        for term in terms
        for i in range(max(len(term) - GRAM_LENGTH, 0) + 1)
    }
    return {"keyword": keyword, "terms": terms, "probes": sorted(probes - {""})}


def _build_pushdown_filter(probes: set[str], max_predicates: int = 32) -> Column:
    """Build a predicate that lets Parquet skip most of a sorted file, or a no-op if there are too many probes."""
    if len(probes) > max_predicates:
        return lit(True)
    predicate = lit(False)
    for probe in sorted(probes):
        predicate |= col("gram").startswith(probe)
    return predicate


def _intersect_postings(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Return ``search_no, report_date, shard, row_id`` for the rows that contain all of a search's rarest probes."""
    block_keys = ["search_no", "report_date", "text_shard", "block", "n_used"]
    row_ids = array_distinct(flatten(collect_list("row_ids"))).alias("row_ids")
    per_probe = (
        postings.join(probes, ["report_date", "shard", "gram"])
        .groupBy(*block_keys, "rarity")
        .agg(row_ids)
    )
    rarest_first = sort_array(collect_list(struct("rarity", "row_ids")))[
        "row_ids"
    ].alias("lists")
    matched_blocks = (
        per_probe.groupBy(*block_keys).agg(rarest_first).filter("size(lists) = n_used")
    )
    intersection = "aggregate(slice(lists, 2, n_used), lists[0], (kept, other) -> array_intersect(kept, other))"
    return matched_blocks.selectExpr(
        "search_no",
        "report_date",
        "text_shard as shard",
        f"explode({intersection}) as row_id",
    )
