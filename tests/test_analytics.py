"""Test the iterative, approximate and ML jobs against brute-force results, error bounds or holdout accuracy."""

import math
import random
import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from quotesieve.analytics.anomalies import score_quotes
from quotesieve.analytics.flows import estimate_coverage
from quotesieve.analytics.models import predict_next_day_direction
from quotesieve.analytics.ranges import compute_clipped_ranges
from quotesieve.columns import RANGE_METRICS
from quotesieve.plans import audits, flows, market, models
from quotesieve.plans.shared_sql import (
    DATED_ROWS,
    QUOTES,
    LATEST_DAILY_QUOTES,
    deduplicate_listing,
)
from tests.support.builders import make_codes, nth_day, make_quote
from tests.support.plain_crawl import grouped, parse_number, select_fields
from tests.support.tables import (
    as_tuples,
    assert_same_rows,
    create_df,
    collect_rows,
    collect_tuples,
)


def known(value):
    return value if value is not None and math.isfinite(value) else 0


@pytest.fixture(scope="module")
def standing(run_sql):
    return run_sql(f"SELECT * FROM {LATEST_DAILY_QUOTES} ORDER BY snapshot_date")


@pytest.fixture(scope="module")
def profiles(standing):
    latest = {
        row["code"]: defaultdict(int, {k: known(v) for k, v in list(row.items())[6:]})
        for row in standing
    }
    return {
        code: np.clip(
            [
                row["dividend"] / row["price"] * 20,
                row["operating_profit"] / row["revenue"] * 4,
                row["total_debt"] / row["total_assets"],
                row["foreign_ratio"] / 50,
            ],
            -1,
            1,
        )
        for code, row in sorted(latest.items())
        if min(row["price"], row["revenue"], row["total_assets"]) > 0
    }


@pytest.mark.parametrize("job", [market.capped_screen_weights])
def test_capped_weights_match_iterative_redistribution(result, standing):
    screened = (
        row for row in standing if row["passes"] and known(row["market_cap"]) > 0
    )
    expected = []
    for members in grouped(screened, "snapshot_date").values():
        market_caps = np.array(
            [member["market_cap"] for member in members], dtype=float
        )
        raw_weights = market_caps / market_caps.sum()
        cap = max(0.05, 1 / len(members))
        weights = raw_weights.copy()
        while (weights > cap + 1e-15).any():
            excess = (weights - cap).clip(0).sum()
            below_cap = weights < cap
            weights = np.where(
                below_cap, weights + excess * weights / weights[below_cap].sum(), cap
            )
        for member, raw_weight, weight in zip(members, raw_weights, weights):
            expected.append(
                select_fields(member, "snapshot_date code market_cap")
                | {"raw_weight": raw_weight, "weight": weight}
            )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", [market.clipped_ratio_ranges])
def test_clipped_ranges_match_iterative_sigma_clipping(result, run_sql):
    expected = []
    for (market_id,), quotes in grouped(
        run_sql(f"SELECT * FROM {QUOTES}"), "market_id"
    ).items():
        for metric in (
            "per",
            "pbr",
            "dividend_yield",
            "operating_margin",
            "debt_ratio",
        ):
            values = inliers = np.array(
                [row[metric] for row in quotes if known(row[metric])]
            )
            n_iterations = 0
            while (
                n_iterations < 10
                and (
                    is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()
                ).any()
            ):
                inliers = inliers[~is_outlier]
                n_iterations = n_iterations + 1
            counts = {
                "market_id": market_id,
                "metric": metric,
                "n_values": len(values),
                "n_kept": len(inliers),
            }
            stats = {
                "low": inliers.min(),
                "high": inliers.max(),
                "mean_value": inliers.mean(),
            }
            expected.append(counts | stats | {"n_rounds": n_iterations})
    assert_same_rows(result, expected)


def test_clipping_keeps_constant_values_and_value_at_threshold(spark):
    quotes = [make_quote(code, per=0.1, pbr=0.1) for code in make_codes(0, 9)] + [
        make_quote("far", per=7.3, pbr=0.1)
    ]
    assert set(
        collect_tuples(
            compute_clipped_ranges(create_df(spark, "daily_quotes", quotes)),
            "n_kept",
            "n_rounds",
        )
    ) == {(10, 0)}


@pytest.mark.parametrize("job", [market.ratio_quantiles_approx])
def test_approx_quantiles_are_within_rank_error_bound(result, run_sql):
    values = {
        (day, metric): sorted(
            row[metric]
            for row in quotes
            if row[metric] is not None and math.isfinite(row[metric])
        )
        for (day,), quotes in grouped(
            run_sql(f"SELECT * FROM {QUOTES}"), "snapshot_date"
        ).items()
        for metric in RANGE_METRICS
    }
    estimates = as_tuples(result)
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(group)) for key, group in values.items() if group
    )
    for day, metric, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(values[day, metric], 1)
                if value == estimate
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


@pytest.mark.parametrize("job", [flows.flow_coverage_approx])
def test_coverage_estimates_are_within_tolerance(result, run_sql):
    crawls = sorted(
        grouped(run_sql(f"SELECT * FROM {DATED_ROWS}"), "snapshot_date").items()
    )
    cumulative_keys = set()
    for ((day,), rows), result in zip(crawls, as_tuples(result), strict=True):
        daily_keys = {(row["code"], row["date_text"]) for row in rows}
        cumulative_keys |= daily_keys
        assert result[:2] == (day, len(rows))
        assert result[2:] == pytest.approx(
            [
                len(dict(daily_keys)),
                len(daily_keys),
                len(dict(cumulative_keys)),
                len(cumulative_keys),
            ],
            rel=0.05,
            abs=2,
        )


def test_large_coverage_estimates_ignore_duplicates_and_partitioning(spark):
    flows_df = spark.range(60_000).selectExpr(
        "date '2024-01-01' as snapshot_date",
        "string(id) as code",
        "array_repeat('2024.01.01', 9) as cells",
    )
    baseline, with_duplicates = (
        collect_tuples(estimate_coverage(df))[0][2:]
        for df in (flows_df.coalesce(1), flows_df.union(flows_df))
    )
    assert baseline == with_duplicates == pytest.approx([60_000] * 4, rel=0.05)


@pytest.mark.parametrize("job", [market.security_lineage])
def test_lineages_match_connected_components(result, tables):
    by_code, by_name = (
        grouped(tables["daily_quotes"], key) for key in ("code", "name")
    )
    expected = {}
    for (root_code,) in sorted(by_code):
        component, frontier = set(), {root_code} - set(expected)
        while frontier:
            component |= frontier
            names = {
                row["name"]
                for code in frontier
                for row in by_code[code,]
                if row["name"].strip()
            }
            frontier = {
                row["code"] for name in names for row in by_name[name,]
            } - component
        rows = [row for code in component for row in by_code[code,]]
        rows.sort(key=lambda row: (row["snapshot_date"], row["quote_id"]))
        for code in component:
            expected[code] = (
                code,
                root_code,
                len(component),
                rows[-1]["code"],
                rows[-1]["name"],
                rows[0]["snapshot_date"],
            )
    assert as_tuples(result) == sorted(expected.values())


@pytest.mark.parametrize("job", [audits.listing_reconcile])
def test_reconciliation_matches_python_reference(result, run_sql):
    sides = [
        {
            (row["snapshot_date"], row["code"]): (
                row["name"],
                parse_number(row["price"]),
            )
            for row in run_sql(deduplicate_listing(table))
        }
        for table in ("fundamental_rows", "valuation_rows")
    ]
    expected = []
    for key in sorted(sides[0] | sides[1]):
        names, prices = zip(*(side.get(key, (None, None)) for side in sides))
        normalized_names = {
            "".join(unicodedata.normalize("NFKC", name or "").lower().split())
            for name in names
        }
        findings = {
            "only_fundamental": names[1] is None,
            "only_valuation": names[0] is None,
            "name_form": names[0] != names[1] and len(normalized_names) == 1,
            "name_differs": names[0] != names[1],
            "price_differs": None not in prices and prices[0] != prices[1],
        }
        expected += [
            (*key, finding, *names, *prices)
            for finding in filter(findings.get, findings)
        ][:1]
    assert as_tuples(result) == expected


@pytest.mark.parametrize("job", [models.similar_securities])
def test_similar_securities_match_exact_nearest_neighbours(result, profiles):
    peers = grouped(sorted(result, key=lambda row: row["place"]), "code")
    points = np.array(list(profiles.values()))
    assert sorted(peers) == [(code,) for code in profiles]
    for (code,), rows in peers.items():
        distances = [row["distance"] for row in rows]
        assert len({code, *(row["peer_code"] for row in rows)}) == 6
        assert distances == pytest.approx(
            [
                np.linalg.norm(profiles[code] - profiles[row["peer_code"]])
                for row in rows
            ]
        )
        assert distances == pytest.approx(
            np.sort(np.linalg.norm(points - profiles[code], axis=1))[1:6]
        )


@pytest.mark.parametrize("job", [models.peer_clusters])
def test_peer_clusters_converge_with_low_kmeans_cost(result, profiles):
    codes, _, cluster_ids, distances = zip(*as_tuples(result))
    points = np.array(list(profiles.values()))
    labels = np.array(cluster_ids) - 1

    def compute_centroid_distances(assignment):
        centroids = np.array(
            [
                points[assignment == cluster].mean(axis=0)
                for cluster in np.unique(assignment)
            ]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_random_init_cost(seed):
        assignment = np.random.default_rng(seed).integers(8, size=len(points))
        for _ in range(30):
            assignment = compute_centroid_distances(assignment).argmin(axis=1)
        return (compute_centroid_distances(assignment).min(axis=1) ** 2).sum()

    assert list(codes) == list(profiles)
    assert list(dict.fromkeys(cluster_ids)) == list(range(1, 9))
    assert distances == pytest.approx(
        compute_centroid_distances(labels)[np.arange(len(labels)), labels]
    )
    assert (compute_centroid_distances(labels).argmin(axis=1) == labels).mean() >= 0.98
    assert np.square(distances).sum() <= 1.1 * min(
        map(compute_random_init_cost, range(30))
    )


@pytest.mark.parametrize("job", [models.valuation_model])
def test_fair_values_match_numpy_least_squares(result, standing):
    valid_rows = (
        row
        for row in standing
        if min(
            map(known, select_fields(row, "pbr revenue total_assets equity").values())
        )
        > 0
    )
    ratio_columns = {
        "net_income": "equity",
        "operating_profit": "revenue",
        "total_debt": "total_assets",
    }
    expected = []
    for firms in grouped(valid_rows, "snapshot_date").values():
        features = [
            [
                1,
                *(
                    known(row[numerator]) / row[denominator]
                    for numerator, denominator in ratio_columns.items()
                ),
            ]
            for row in firms
        ]
        design = np.clip(features, -1, 1)
        predictions = np.exp(
            design @ np.linalg.lstsq(design, np.log([row["pbr"] for row in firms]))[0]
        )
        for row, fair_pbr in zip(firms, predictions):
            valuation = {"fair_pbr": fair_pbr, "relative_price": row["pbr"] / fair_pbr}
            expected.append(select_fields(row, "snapshot_date code pbr") | valuation)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", [models.flow_direction_model])
def test_direction_model_matches_logistic_regression_on_held_out_days(result, standing):
    next_prices = {
        (row["code"], row["day_no"] - 1): known(row["price"]) for row in standing
    }
    examples = [
        row | {"went_up": next_price > row["price"]}
        for row in sorted(standing, key=lambda row: (row["snapshot_date"], row["code"]))
        if min(
            known(row["price"]),
            known(row["volume"]),
            next_price := next_prices.get((row["code"], row["day_no"]), 0),
        )
        > 0
    ]
    features = [
        [1, *map(known, select_fields(row, "inst_net foreign_net change_pct").values())]
        for row in examples
    ]
    design = np.divide(
        features, [[1, row["volume"], row["volume"], 100] for row in examples]
    ).clip(-1, 1)
    labels = np.array([row["went_up"] for row in examples])
    train_mask = np.array(
        [row["day_no"] <= standing[-1]["day_no"] * 3 // 4 for row in examples]
    )
    weights = np.zeros(4)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = (
            design[train_mask].T
            * (probs * (1 - probs))[train_mask]
            @ design[train_mask]
        )
        weights += np.linalg.solve(
            hessian, design[train_mask].T @ (labels - probs)[train_mask]
        )

    def log_loss(p_up):
        return -np.log(np.where(labels[~train_mask], p_up, 1 - p_up)).mean()

    predictions = as_tuples(result)
    held_out = [
        (row["snapshot_date"], row["code"], row["went_up"])
        for row, is_train in zip(examples, train_mask)
        if not is_train
    ]
    assert [row[:3] for row in predictions] == held_out
    assert (
        log_loss(np.array([row[3] for row in predictions]))
        <= log_loss(probs[~train_mask]) + 0.001
    )


def test_direction_probability_is_half_without_positive_labels(spark):
    constant_price_df = create_df(
        spark, "daily_quotes", [make_quote("A", day_no) for day_no in range(8)]
    )
    assert collect_tuples(
        predict_next_day_direction(constant_price_df), "went_up", "p_up"
    ) == [(False, 0.5)]


@pytest.mark.usefixtures("side_by_side")
def test_anomaly_scores_flag_corruption_without_lookahead_and_ignore_real_changes(
    spark,
):
    # Inject synthetic corruption: an extra digit or a zeroed value. Revenue has a permanent level shift,
    # which falls on the latest day for some codes.
    rng, quotes, corrupted = random.Random(6), [], {}
    for code in make_codes(0, 40):
        price, shift_day = 10_000.0, rng.choice([15, 29])
        for day_no in range(30):
            price *= math.exp(rng.gauss(0, 0.02))
            revenue = 200 if day_no < shift_day else 900
            row = make_quote(
                code,
                day_no,
                price=int(price),
                market_cap=int(price / 2),
                revenue=revenue,
            )
            if day_no >= 3 and rng.random() < (0.4 if day_no == 29 else 0.03):
                measure = corrupted[row["quote_id"]] = rng.choice(
                    ["price", "market_cap", "total_assets"]
                )
                row[measure] *= rng.choice([0, 10])
            quotes.append(row)
    nulled_quote = make_quote("000000", 29, price=None, market_cap=None, revenue=900)
    unpriced_quote = make_quote("new", price=None)
    quotes_df = create_df(
        spark,
        "daily_quotes",
        [*quotes, nulled_quote, unpriced_quote, make_quote("alone")],
    )
    scores = collect_rows(score_quotes(quotes_df))
    assert len(scores) == len(quotes) + 3
    flagged = [row for row in scores if row["is_suspect"]]
    assert {
        row["quote_id"]: row["worst_measure"] for row in flagged if not row["n_lost"]
    } == corrupted
    missing_counts = {
        row["quote_id"]: row["n_lost"] for row in flagged if row["n_lost"]
    }
    assert missing_counts == {
        nulled_quote["quote_id"]: 2,
        unpriced_quote["quote_id"]: 1,
    }

    point_in_time_df = score_quotes(
        quotes_df.filter(quotes_df.snapshot_date <= nth_day(15))
    )
    assert_same_rows(
        point_in_time_df, [row for row in scores if row["snapshot_date"] <= nth_day(15)]
    )
