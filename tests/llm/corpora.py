"""Helpers for building small synthetic test corpora and locating the sample tables."""

import os
import random
import re
from pathlib import Path

from tests.support.tables import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def sample_data_dir(scale="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words, words_per_line=12):
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo é 한".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def edge_case_rows():
    """Return null and empty texts, null and duplicate IDs, a duplicate row, and a text larger than a task's block."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\v\f "),
        (None, generate_text("no id", 60)),
        (None, generate_text("no id either", 60)),
        (None, None),
        (9004, generate_text("shared id", 60)),
        (9004, generate_text("shared id too", 60)),
        (9005, generate_text("repeated", 60)),
        (9005, generate_text("repeated", 60)),
        (
            9006,
            generate_text("very long", 2_000)
            + " "
            + "x" * 2_200_000
            + " "
            + generate_text("and its end", 30_000),
        ),
    ]


def with_conflicting_columns(docs, *output_cols):
    """Add columns that collide with output and internal column names, plus a null column that must pass through."""
    names = [
        *output_cols,
        "key",
        "_key",
        "row",
        "words",
        "spans",
        "start",
        "label",
        "size",
    ]
    return docs.selectExpr(
        "*", *[f"'mine' as `{name}`" for name in names], "string(null) as `a.b`"
    )


def create_documents_df(spark, rows):
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)
