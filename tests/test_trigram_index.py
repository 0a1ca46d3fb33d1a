"""Tests comparing the trigram index with a brute-force substring search on synthetic reports."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from quotesieve.indexes.trigrams import TrigramIndex
from quotesieve.session import ROWS_PER_TASK
from tests.support.builders import nth_day
from tests.support.crashes import SimulatedCrash
from tests.support.sessions import plan_text, settings
from tests.support.tables import create_df, collect_tuples

pytestmark = pytest.mark.usefixtures("side_by_side")


def create_report_df(spark, day_no, names, first_id=0):
    rows = [
        {"row_id": n, "report_date": nth_day(day_no), "name": name}
        for n, name in enumerate(names, first_id)
    ]
    return create_df(spark, "report_rows", rows)


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_index_contains_expected_ngrams(spark, tmp_path):
    index = TrigramIndex(spark, str(tmp_path))
    assert (
        collect_tuples(index.grams()) == collect_tuples(index.search(["", "abc"])) == []
    )
    cells = {
        "name": '<a href="zzz">Ab  😀</a>',
        "price": "<b></b>",
        "per": "AAAA&nbsp;",
    }
    index.add(
        create_df(
            spark,
            "report_rows",
            [
                {"row_id": n, "report_date": nth_day(0)} | cells
                for n in (-9000, 5, 9000)
            ],
        )
    )
    grams = ["ab ", "b 😀", " 😀", "😀", "aaa", "aa", "a"]
    assert collect_tuples(index.grams()) == [
        (nth_day(0), gram, 3, -9000, 9000) for gram in sorted(grams)
    ]


def test_report_without_text_matches_only_empty_keyword(spark, tmp_path):
    index = TrigramIndex(spark, str(tmp_path))
    index.add(create_report_df(spark, 0, ["<a></a>"]))
    assert collect_tuples(index.grams()) == []
    assert collect_tuples(index.search(["", "a"]), "keyword", "row_id") == [("", 0)]


def test_failed_initial_write_leaves_no_index(spark, tmp_path):
    index = TrigramIndex(spark, str(tmp_path))

    def crash_on_lexicon_write(df, folder, part, *sort_columns):
        if part == "lexicon":
            raise SimulatedCrash
        return TrigramIndex._write(index, df, folder, part, *sort_columns)

    with patch.object(index, "_write", crash_on_lexicon_write), pytest.raises(
        SimulatedCrash
    ):
        index.add(create_report_df(spark, 0, ["tech"]))
    assert not index.exists()


def test_search_matches_full_scan_for_random_keywords(spark, tmp_path, small_tasks):
    rng = random.Random(2)

    def random_text(max_length):
        return "".join(rng.choices("abB전자1,😀%_", k=rng.randint(1, max_length)))

    cells = {
        n * 977: [f"{random_text(6)} {random_text(4)}", random_text(5)]
        for n in range(-20, 100)
    }
    rows = [
        {"row_id": n, "report_date": nth_day(n % 2), "name": name, "pbr": pbr}
        for n, (name, pbr) in cells.items()
    ]
    term_lists = (
        [random_text(4) for _ in range(rng.randint(0, 2))] for _ in range(300)
    )
    terms_by_keyword = {" ".join(terms): terms for terms in term_lists}
    terms_by_keyword |= {
        f'"{name}"': [name] for name, _ in list(cells.values())[:9]
    } | {'""': [], "a\nb": ["\n"]}
    index = TrigramIndex(spark, str(tmp_path))
    index.add(create_df(spark, "report_rows", rows))

    def matches(texts, terms):
        return all(
            any(term.lower() in text.lower() for text in texts) for term in terms
        )

    for keywords in (list(terms_by_keyword), list(terms_by_keyword)[:5]):
        pairs = (
            (word, terms_by_keyword[word], row_id, texts)
            for word in keywords
            for row_id, texts in cells.items()
        )
        expected = [
            (word, n, matches(texts[:1], terms))
            for word, terms, n, texts in pairs
            if matches(texts, terms)
        ]
        assert (
            collect_tuples(index.search(keywords), "keyword", "row_id", "in_name")
            == sorted(expected)
            != []
        )


def test_adding_or_replacing_report_does_not_rewrite_other_reports(spark, tmp_path):
    bulk_index = TrigramIndex(spark, str(tmp_path), "at_once")
    incremental_index = TrigramIndex(spark, str(tmp_path), "singly")
    first_df = create_report_df(spark, 0, ["tech", "bio"])
    second_df = create_report_df(spark, 1, ["biotech"], first_id=2)
    bulk_index.add(first_df.union(second_df))
    incremental_index.add(second_df)
    mtimes_before = get_file_mtimes(tmp_path / "singly")
    for report_df in (
        create_report_df(spark, 0, ["outdated tech"], first_id=7),
        first_df,
    ):
        incremental_index.add(report_df)
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "singly").items()
    assert collect_tuples(incremental_index.grams()) == collect_tuples(
        bulk_index.grams()
    )
    assert collect_tuples(incremental_index.search(["TECH"]), "row_id") == [(0,), (2,)]


def test_rare_term_search_reads_few_files(spark, tmp_path):
    index = TrigramIndex(spark, str(tmp_path))
    data_files = set()
    lexicon_files = set()
    with settings(spark, {ROWS_PER_TASK: "200"}):
        index.add(
            create_report_df(
                spark,
                0,
                [f"firm {n * 7919}" + " 똠방전자" * (n == 1234) for n in range(4000)],
            )
        )

    for path in (tmp_path / "search_index").glob("*/part=postings/*/*.parquet"):
        grams = pq.ParquetFile(path).read(["gram"])["gram"].to_pylist()
        assert grams == sorted(grams)

    def read_spy(*args, **kwargs):
        df = TrigramIndex._read(index, *args, **kwargs)
        data_files.update(name for name in df.inputFiles() if "lexicon" not in name)
        lexicon_files.update(name for name in df.inputFiles() if "lexicon" in name)
        return df

    with patch.object(index, "_read", read_spy):
        assert collect_tuples(index.search(["firm 똠방전자"]), "row_id") == [(1234,)]
        assert (
            len(data_files) <= 4
            and len(
                [
                    path
                    for path in get_file_mtimes(tmp_path)
                    if "lexicon" not in str(path)
                ]
            )
            > 80
        )
        data_files.clear()
        assert collect_tuples(index.search(["firm unheard"])) == [] and not data_files
    assert len(lexicon_files) == 1


def test_common_term_search_filters_at_scan_without_shuffle(spark, tmp_path):
    index = TrigramIndex(spark, str(tmp_path))
    index.add(
        create_report_df(
            spark, 0, [f"{'firm' if n % 2 else 'fund'} {n}" for n in range(100)]
        )
    )
    matches_df = index.search(["firm"])
    assert collect_tuples(matches_df, "row_id") == [(n,) for n in range(1, 100, 2)]
    assert "Exchange" not in plan_text(matches_df) and "Join" in plan_text(
        index.search(["firm 77"])
    )
