"""Test the models against holdout data and simple baselines, and check for data leakage and adversarial inputs."""

import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, pmod, when

from tests.comparison import run_sql
from tests.samples import make_bronze_df, collect_sorted_rows, make_wholesale_df
from tillroll.models import anomalies, demand, recommendations, repurchase, segments
from tillroll.operators.cleaning import parse_times
from tillroll.queries import with_shared_ctes
from tillroll.sources.tables import SCHEMAS, read_lines, read_table

PURCHASES_SQL = with_shared_ctes("""
    SELECT customerid, stockcode, min(line_time) <= max(max(line_time)) OVER () - INTERVAL 90 DAY AS in_history
    FROM customer_sales WHERE stockcode IS NOT NULL GROUP BY customerid, stockcode
""")
OUTCOMES_SQL = with_shared_ctes("""
    SELECT customerid, date_diff('minute', max(line_time) FILTER (line_time <= cutoff), cutoff) // 1440 AS recency,
        max(line_time) > cutoff AS bought_again
    FROM (SELECT *, max(line_time) OVER () - INTERVAL 90 DAY AS cutoff FROM customer_sales)
    GROUP BY customerid, cutoff HAVING recency IS NOT NULL ORDER BY customerid
""")
DEMAND_SQL = with_shared_ctes("""
    SELECT stockcode, sum(if(age BETWEEN 28 AND 55, quantity, 0))::BIGINT AS previous_units,
        sum(if(age < 28, quantity, 0))::BIGINT AS actual_units
    FROM (SELECT *, (max(line_time) OVER ())::DATE - line_time::DATE AS age FROM sales WHERE stockcode IS NOT NULL)
    GROUP BY stockcode HAVING max(age) >= 28 ORDER BY stockcode
""")


def validate_and_align_with_sql(result_df, sql, data_dir) -> pd.DataFrame:
    """Validate the columns the reference SQL provides and return the full result in the same row order."""
    expected_pdf = run_sql(sql, data_dir).to_pandas()
    actual_pdf = result_df.orderBy(expected_pdf.columns[0]).toPandas()
    pd.testing.assert_frame_equal(actual_pdf[expected_pdf.columns], expected_pdf)
    return actual_pdf


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize("shop", ["small_shop", "large_shop"])
def test_clusters_are_compact_and_ordered_by_spend(spark, request, shop):
    customers_pdf = segments.cluster_customers_by_rfm(
        read_lines(spark, request.getfixturevalue(shop))
    ).toPandas()
    features = np.log1p(customers_pdf[list(segments.RFM_COLUMNS)])
    features /= features.std()

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers_pdf.cluster).mean()
    nearest_cluster = (
        np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert customers_pdf.groupby("cluster").monetary.mean().is_monotonic_decreasing
    assert (nearest_cluster == customers_pdf.cluster).mean() >= 0.95
    assert compute_inertia(customers_pdf.cluster) < compute_inertia(
        pd.qcut(customers_pdf.monetary.rank(method="first"), 5, labels=False)
    )


def test_identical_customers_form_one_cluster(spark):
    lines_df = make_bronze_df(
        spark, [{"customerid": 1}, {"customerid": 2}, {"customerid": None}]
    )
    assert collect_sorted_rows(
        segments.cluster_customers_by_rfm(lines_df), "customerid", "cluster"
    ) == [(1, 1), (2, 1)]


def test_repurchase_model_beats_recency_and_constant_baselines(spark, large_shop):
    customers_pdf = validate_and_align_with_sql(
        repurchase.backtest_repurchase(read_lines(spark, large_shop)),
        OUTCOMES_SQL,
        large_shop,
    )
    labels = customers_pdf.bought_again
    assert customers_pdf.probability.between(0, 1).all()
    assert roc_auc(customers_pdf.probability, labels) > roc_auc(
        -customers_pdf.recency, labels
    )
    assert ((customers_pdf.probability - labels) ** 2).mean() < labels.mean() * (
        1 - labels.mean()
    )


def test_repurchase_backtest_has_no_label_leakage(spark, small_shop):
    lines_df = read_lines(spark, small_shop)
    churned = (
        repurchase.backtest_repurchase(lines_df)
        .where("NOT bought_again")
        .orderBy("customerid")
        .first()
    )
    latest_sale_time = run_sql(
        with_shared_ctes("SELECT arg_max(invoicedate, line_time) FROM customer_sales"),
        small_shop,
    )
    repurchase_df = make_bronze_df(
        spark,
        [
            {
                "customerid": churned.customerid,
                "invoicedate": latest_sale_time[0][0].as_py(),
            }
        ],
    )
    retained = (
        repurchase.backtest_repurchase(lines_df.union(repurchase_df))
        .where(col("customerid") == churned.customerid)
        .first()
    )
    assert retained.bought_again and retained.probability == pytest.approx(
        churned.probability
    )


def test_repurchase_probability_is_higher_for_recent_buyers(spark, medium_shop):
    predictions_pdf = repurchase.predict_repurchase(
        read_lines(spark, medium_shop)
    ).toPandas()
    assert (
        predictions_pdf[predictions_pdf.recency < 30].probability.mean()
        > predictions_pdf[predictions_pdf.recency > 365].probability.mean() + 0.2
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, large_shop
):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, in_history in (
        run_sql(PURCHASES_SQL, large_shop).to_pandas().itertuples(index=False)
    ):
        (history if in_history else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                islice((p for p in by_popularity if p not in products), 10)
            )
        )
        for customer, products in history.items()
    )
    recommendations_pdf = recommendations.backtest_recommendations(
        read_lines(spark, large_shop)
    ).toPandas()
    assert set(recommendations_pdf.customerid) == set(history) and set(
        recommendations_pdf.stockcode
    ) <= set(buyer_counts)
    for customer, customer_pdf in recommendations_pdf.sort_values("rank_no").groupby(
        "customerid"
    ):
        assert (
            list(customer_pdf.rank_no) == list(range(1, 11))
            and customer_pdf.score.is_monotonic_decreasing
        )
        assert len(set(customer_pdf.stockcode) - history[customer]) == 10
        assert list(customer_pdf.hit) == [
            product in holdout[customer] for product in customer_pdf.stockcode
        ]
    assert recommendations_pdf.hit.sum() > 2 * baseline_hits


def test_cooccurrence_pairs_scale_linearly_with_wholesaler_lines(spark):
    lines_df = make_wholesale_df(spark, products=40_000, wholesalers=6, own_buyers=1)
    pairs_df = recommendations.count_cooccurrences(
        lines_df.withColumnRenamed("line_id", "first")
    )
    assert pairs_df.count() <= 2 * recommendations.CONTEXT_WINDOW_SIZE * 40_000
    assert recommendations.recommend(lines_df).count() == 10 * 20_000


def test_recommends_remaining_products_when_customer_bought_nearly_all(spark):
    purchases = {1: range(40), 2: range(38), 3: [0]}
    lines_df = make_bronze_df(
        spark,
        [
            {"customerid": c, "stockcode": f"P{n:02}"}
            for c, product_ids in purchases.items()
            for n in product_ids
        ],
    )
    actual = collect_sorted_rows(
        recommendations.recommend(lines_df), "customerid", "stockcode"
    )
    assert actual == [(2, "P38"), (2, "P39"), *((3, f"P{n:02}") for n in range(1, 11))]


@pytest.mark.parametrize("shop", ["medium_shop", "large_shop"])
def test_forecast_beats_naive_and_zero_baselines(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    products_pdf = validate_and_align_with_sql(
        demand.backtest_demand(read_lines(spark, data_dir)), DEMAND_SQL, data_dir
    )

    def sum_absolute_errors(forecast):
        return (forecast - products_pdf.actual_units).abs().sum()

    assert (
        np.isfinite(products_pdf.forecast_units).all()
        and (products_pdf.forecast_units >= 0).all()
    )
    assert sum_absolute_errors(products_pdf.forecast_units) < 0.9 * min(
        sum_absolute_errors(products_pdf.previous_units), sum_absolute_errors(0)
    )


def test_forecast_has_no_leakage_from_holdout_period(spark, small_shop):
    lines_df = parse_times(read_lines(spark, small_shop))
    is_recent = (
        datediff(lines_df.agg(F.max("invoicedate")).scalar(), "invoicedate") < 20
    )
    spike_df = lines_df.withColumn(
        "quantity", col("quantity") * when(is_recent, 50).otherwise(1)
    )
    baseline_pdf, spike_pdf = (
        demand.backtest_demand(df).orderBy("stockcode").toPandas()
        for df in (lines_df, spike_df)
    )
    assert spike_pdf.actual_units.sum() > 10 * baseline_pdf.actual_units.sum()
    assert list(spike_pdf.forecast_units) == pytest.approx(
        list(baseline_pdf.forecast_units)
    )


def test_constant_demand_yields_constant_forecast(spark):
    days = pd.date_range("2023-01-01", periods=28 * 6)
    lines_df = make_bronze_df(
        spark, [{"invoicedate": f"{day:%m/%d/%Y} 9:00", "quantity": 3} for day in days]
    )
    assert collect_sorted_rows(demand.forecast_demand(lines_df)) == [
        ("P1", 84, *[pytest.approx(84)] * 3)
    ]


def test_large_underforecast_bias_in_a_band_is_fully_corrected(spark):
    # Each period has 27 single-unit orders and one of 2,773 units, so the typical quantity explains about 1% of demand.
    days = enumerate(pd.date_range("2023-01-01", periods=28 * 6))
    sales = [
        {"invoicedate": f"{day:%m/%d/%Y} 9:00", "quantity": 1 if n % 28 else 2773}
        for n, day in days
    ]
    assert demand.forecast_demand(
        make_bronze_df(spark, sales)
    ).first().forecast_units == pytest.approx(2800, rel=0.01)


def test_expected_and_order_units_are_calibrated_on_holdout_period(spark, large_shop):
    # Exclude one unpredictable outlier of 95,001 units, which accounts for a sixth of the holdout period's demand.
    lines_df = read_lines(spark, large_shop).where("quantity < 90000")
    products_pdf = demand.backtest_demand(lines_df, service_level=0.9).toPandas()
    assert products_pdf.expected_units.sum() == pytest.approx(
        products_pdf.actual_units.sum(), rel=0.2
    )
    assert (
        products_pdf.actual_units <= products_pdf.order_units
    ).mean() == pytest.approx(0.9, abs=0.04)


def test_injected_errors_are_distinguished_from_bulk_orders(spark):
    # Normal sales, followed by synthetic errors and bulk orders.
    rng = random.Random(8)
    normal_lines = [
        {
            "invoiceno": str(i),
            "customerid": rng.randrange(50),
            "quantity": rng.choice([1, 2, 3, 4, 6, 12]),
            "unitprice": rng.choice(["2.50", "2.50", "2.10", "4.95"]),
        }
        for i in range(600)
    ]
    injected_cases = [
        *(
            (
                {"invoiceno": f"L{n}", "customerid": 100 + n, "quantity": 1000},
                "bulk order",
            )
            for n in range(5)
        ),
        ({"invoiceno": "W1", "customerid": 200, "quantity": 2880}, "bulk order"),
        ({"invoiceno": "W2", "customerid": 200, "quantity": 3456}, "bulk order"),
        ({"customerid": 1, "quantity": 74215}, "keying error"),
        ({"customerid": None, "quantity": 12121}, "keying error"),
        ({"customerid": 2, "quantity": 1000}, "keying error"),
        ({"unitprice": "250"}, "keying error"),
        ({"unitprice": "0.025"}, "keying error"),
        ({"unitprice": "0", "description": "trial entry"}, "test entry"),
        ({"unitprice": "0", "quantity": -40, "description": "moth holes"}, "write-off"),
    ]
    cancellation = {"invoiceno": "C1", "customerid": 2, "quantity": -1000}
    lines_df = make_bronze_df(
        spark, [*normal_lines, *(line for line, _ in injected_cases), cancellation]
    )
    scored_rows = collect_sorted_rows(
        anomalies.anomaly_scores(lines_df), "line_id", "verdict", "score"
    )
    assert [verdict for _, verdict, _ in scored_rows] == ["ordinary"] * len(
        normal_lines
    ) + [verdict for _, verdict in injected_cases]
    assert all(
        (score >= 0.5) == (verdict in ("keying error", "test entry"))
        for _, verdict, score in scored_rows
    )


def test_standard_volume_discount_is_not_flagged_as_price_error(spark):
    wholesale_lines = [
        {"customerid": i, "quantity": 6000, "unitprice": "0.25"} for i in range(6)
    ]
    lines_df = make_bronze_df(
        spark, [*[{}] * 100, *wholesale_lines, {"unitprice": "0.25"}]
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            anomalies.anomaly_scores(lines_df), "line_id", "verdict"
        )
    ]
    assert verdicts == ["ordinary"] * 100 + ["bulk order"] * 6 + ["keying error"]


@pytest.mark.parametrize(
    ("cancelled_on", "suspect"), [("1/1/2022 9:00", []), ("4/2/2023 9:00", ["M4"])]
)
def test_cancellation_flags_only_the_preceding_sale(spark, cancelled_on, suspect):
    order = {"customerid": 9, "quantity": 1000}
    monthly_orders = [
        {**order, "invoiceno": f"M{month}", "invoicedate": f"{month}/1/2023 9:00"}
        for month in range(1, 11)
    ]
    cancellation = {
        **order,
        "invoiceno": "C1",
        "quantity": -1000,
        "invoicedate": cancelled_on,
    }
    scored_df = anomalies.anomaly_scores(
        make_bronze_df(spark, [*[{}] * 100, *monthly_orders, cancellation])
    ).where("quantity = 1000")
    assert [
        line.invoiceno for line in scored_df.collect() if line.verdict != "bulk order"
    ] == suspect


def test_learns_priced_test_entry_descriptions_and_genuine_free_items_from_reviews(
    spark,
):
    test_entries = [
        {"stockcode": f"T{i}", "description": "Do not ship"} for i in range(5)
    ]
    lines_df = make_bronze_df(spark, [*test_entries, *[{"unitprice": "0"}] * 5, {}, {}])
    findings = [(10 * n, " Test_Entry") for n in (1, 2, 3, 11)] + [
        (10 * n, "genuine") for n in (6, 7, 8)
    ]
    normal_df = make_bronze_df(spark, [{"line_id": -i} for i in range(30)])
    reviews = [*findings, (40, "unclear"), *((-i, "genuine") for i in range(30))]
    scored_df = anomalies.anomaly_scores(
        lines_df.union(normal_df),
        spark.createDataFrame(reviews, SCHEMAS["line_reviews"]),
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(
            scored_df.where("line_id > 0"), "line_id", "verdict"
        )
    ]
    assert verdicts == ["test entry"] * 5 + ["free of charge"] * 5 + ["ordinary"] * 2


def test_verdicts_agree_with_holdout_reviews(spark, large_shop):
    reviews_df = read_table(spark, large_shop, "line_reviews")
    is_holdout = pmod(F.hash("line_id"), lit(2)) == 0
    scored_df = anomalies.anomaly_scores(
        read_lines(spark, large_shop), reviews_df.where(~is_holdout)
    )
    holdout_pdf = scored_df.join(reviews_df.where(is_holdout), "line_id").toPandas()
    for verdict in ("keying error", "test entry"):
        predicted = holdout_pdf.verdict == verdict
        actual = holdout_pdf.finding.str.strip() == verdict.replace(" ", "_")
        assert (predicted & actual).sum() >= 0.8 * max(predicted.sum(), actual.sum())
