"""Tests for reading listings with early termination, archive pruning, and the Bloom filter both use."""

import re
import shutil

import pytest
from quotesieve.operators.bloom import BloomFilter
from tests.support.builders import (
    make_codes,
    flow_cells,
    flow_html,
    flow_page,
    listing_html,
    listing_page,
    make_page,
)
from tests.support.sessions import settings

pytestmark = pytest.mark.usefixtures("side_by_side")


def pages_for_each_outcome():
    flows = flow_html(flow_cells("2024.01.01"))
    return [
        (listing_page(listing_html(["old"]), 1), "superseded"),
        (listing_page(listing_html(make_codes(0, 10)), 1, minute=1), "kept"),
        (listing_page("<p>busy", 2, status=503), "kept"),
        (listing_page(listing_html(["last"]), 3), "kept"),
        *(
            (listing_page(listing_html(["late"]), page_no), "past_end")
            for page_no in (4, 5, 6)
        ),
        (flow_page("000001", flows), "superseded"),
        (flow_page("000001", flows, minute=1), "kept"),
        (flow_page("000001", flows, minute=2, status=None), "bad_status"),
        (flow_page("last", None), "kept"),
        *((flow_page(code, flows), "unlisted") for code in ("old", "late", "1")),
        (make_page("notice", "공지"), "other"),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 4)
    probe_df = spark.range(200_000)
    well_sized, undersized, saturated = (
        BloomFilter(keys_df, 50_000, max_blocks) for max_blocks in (10_000, 400, 10)
    )
    candidate_counts = [
        bloom_filter.candidates(probe_df).count()
        for bloom_filter in (well_sized, undersized, saturated)
    ]
    assert (
        50_000
        <= candidate_counts[0]
        < 50_500
        < candidate_counts[1]
        < candidate_counts[2]
        == 200_000
    )
    for bloom_filter, n_candidates in zip(
        (well_sized, undersized, saturated), candidate_counts
    ):
        n_rejected, n_false_negatives = (
            bloom_filter.strangers(probe_df)
            .selectExpr("count(*)", "count_if(id % 4 = 0)")
            .first()
        )
        assert (n_rejected, n_false_negatives) == (200_000 - n_candidates, 0)
