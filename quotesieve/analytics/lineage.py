"""Track firms across renames and relistings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from quotesieve.functions.text import has_text
from quotesieve.operators.components import find_component_roots
from quotesieve.operators.skew import get_max_group_size, with_group_totals
from quotesieve.session import materialized


def build_lineages(quotes: DataFrame) -> DataFrame:
    """Group codes into lineages: the connected components of codes linked by a shared name.

    Returns one row per code with its lineage's smallest code, size and first date, and the code and name from the
    lineage's latest quote.
    """
    name_history_df = materialized(
        quotes.groupBy("code", "name").agg(
            F.min("snapshot_date").alias("since"),
            F.max(struct("snapshot_date", "quote_id", "code", "name")).alias(
                "last_quote"
            ),
        )
    )
    # Linking each code to the smallest code with the same name gives the same components as linking all pairs.
    code_names_df = name_history_df.filter(has_text("name")).select("code", "name")
    edges_df = with_group_totals(
        code_names_df,
        ["name"],
        {"namesake": (F.min, "code")},
        get_max_group_size(code_names_df, ["name"]),
    )
    roots_df = find_component_roots(edges_df, "code", "namesake").withColumnRenamed(
        "node", "code"
    )

    codes_df = (
        name_history_df.groupBy("code")
        .agg(F.min("since").alias("since"), F.max("last_quote").alias("last_quote"))
        .join(roots_df, "code", "left")
        .withColumn("lineage_code", coalesce("root", "code"))
    )
    aggregations = {
        "n_codes": (F.sum, lit(1)),
        "first_date": (F.min, "since"),
        "current": (F.max, "last_quote"),
    }
    return with_group_totals(
        codes_df,
        ["lineage_code"],
        aggregations,
        get_max_group_size(roots_df, ["root"]) + 1,
    ).selectExpr(
        "code",
        "lineage_code",
        "n_codes",
        "current.code as current_code",
        "current.name as current_name",
        "first_date",
    )
