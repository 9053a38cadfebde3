"""Checks for queries without reference SQL: brute-force results, error bounds and holdout metrics.

Each check is named after its query and takes the query's result rows and a DuckDB connection.
"""

import json
import math
import re
import statistics
import string
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from ordertide.functions.clock import DAY, MICROSECOND, date_range, start_of_day, utc
from ordertide.plans import shared_sql as sql
from tests.support import assert_same_rows, collect_records

FOLD_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def run_query(db, query: str) -> list[tuple]:
    ctes = ", ".join(
        [sql.ENRICHED, sql.HISTORY, sql.PROFILES, sql.CATALOGUE, sql.MESSAGES]
    )
    return as_tuples(collect_records(db.sql(f"WITH {ctes} {query}")))


def as_tuples(rows: list[dict], *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns or row) for row in rows]


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def amounts_by_industry(db, period: str) -> dict[str, list[float]]:
    period_filter = {"history": sql.IN_HISTORY, "recent": sql.IN_RECENT}[period]
    return group_by_key(
        run_query(
            db,
            f"SELECT industry, amount FROM counted WHERE {period_filter} ORDER BY amount",
        )
    )


def products_by_customer(db, condition: str = "true") -> dict[str, set]:
    not_null_filter = "customer_id IS NOT NULL AND product_id IS NOT NULL"
    pairs = run_query(
        db,
        f"SELECT customer_id, product_id FROM lines WHERE {not_null_filter} AND {condition}",
    )
    return {
        customer: set(products) for customer, products in group_by_key(pairs).items()
    }


def official_industries_by_customer(db) -> dict[str, list]:
    return group_by_key(
        run_query(db, "SELECT * FROM bridge SEMI JOIN industries USING (industry)")
    )


def vocabulary(db) -> list[str]:
    return sorted(name for (name,) in run_query(db, "SELECT industry FROM industries"))


def approx_heavy_customers(rows, db):
    counts = Counter(
        customer for (customer,) in run_query(db, "SELECT customer_id FROM accepted")
    )
    total = counts.total()
    reported_ids = [row["customer_id"] for row in rows]
    assert len(reported_ids) == len(set(reported_ids))
    assert {customer for customer, n in counts.items() if n >= 0.005 * total} <= set(
        reported_ids
    )
    for customer, estimate, total_orders in as_tuples(rows):
        assert total_orders == total
        assert counts[customer] >= 0.004 * total
        assert abs(estimate - counts[customer]) <= 0.001 * total


def approx_active_customers(rows, db):
    exact_counts = run_query(
        db,
        """SELECT d.date, d.industry, count(DISTINCT customer_id) FILTER (e.date = d.date) AS own,
                  count(DISTINCT customer_id) AS trailing
           FROM (SELECT DISTINCT date, industry FROM enriched) d
           JOIN enriched e ON e.industry = d.industry AND e.date BETWEEN d.date - 30 AND d.date
           GROUP BY ALL""",
    )
    for row, expected in zip(
        sorted(as_tuples(rows)), sorted(exact_counts), strict=True
    ):
        assert row[:2] == expected[:2]
        assert min(row[2:]) >= 1
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def approx_amount_quantiles(rows, db):
    groups = group_by_key(((row["industry"], row["period"]), row) for row in rows)
    for period in ("history", "recent"):
        for industry, amounts in amounts_by_industry(db, period).items():
            group = groups.pop((industry, period))
            quantiles = sorted(as_tuples(group, "percent", "amount", "row_count"))
            assert [q[0] for q in quantiles] == [5, 25, 50, 75, 95, 99]
            assert [q[1] for q in quantiles] == sorted(q[1] for q in quantiles)
            for percent, amount, count in quantiles:
                assert count == len(amounts) and amount in amounts
                assert bisect_left(amounts, amount) <= (percent + 0.5) * count / 100
                assert bisect_right(amounts, amount) >= (percent - 0.5) * count / 100
    assert not groups


def sampled_industry_change(rows, db):
    assert sorted(row["industry"] for row in rows) == sorted(
        amounts_by_industry(db, "recent")
    )
    for period in ("history", "recent"):
        population = amounts_by_industry(db, period)
        for row in rows:
            amounts = population[row["industry"]]
            sample_size = row[f"{period}_sampled"]
            assert sample_size == min(len(amounts), 1000)
            tolerance = (
                6 * np.std(amounts) / math.sqrt(sample_size)
                if sample_size < len(amounts)
                else 1e-6
            )
            assert row[f"{period}_avg"] == pytest.approx(
                np.mean(amounts), abs=tolerance
            )
            assert row["difference"] == pytest.approx(
                abs(row["recent_avg"] - row["history_avg"])
            )


def clipped_industry_baseline(rows, db):
    expected = []
    for industry, amounts in amounts_by_industry(db, "history").items():
        inliers, passes = np.array(amounts), 0
        while inliers.min() < inliers.max():
            is_inlier = np.abs(inliers - inliers.mean()) <= 4 * inliers.std()
            if is_inlier.all():
                break
            inliers, passes = inliers[is_inlier], passes + 1
        expected.append(
            (industry, len(amounts), len(inliers), float(inliers.mean()), passes)
        )
    assert_same_rows(as_tuples(rows), expected)


def generate_order_history(rows, db):
    customers = {
        customer for (customer,) in run_query(db, "SELECT customer_id FROM profiles")
    }
    prices = dict(
        run_query(db, "SELECT product_id, price FROM catalogue WHERE price IS NOT NULL")
    )
    if not customers or not prices:
        assert not rows
        return
    max_daily_orders = max(200, len(customers) // 10)
    timestamps_by_day = group_by_key(
        (row["timestamp"].date(), row["timestamp"]) for row in rows
    )
    assert sorted(timestamps_by_day) == date_range(date(2022, 1, 1), date(2022, 1, 31))
    for day, timestamps in timestamps_by_day.items():
        assert max_daily_orders // 2 <= len(timestamps) <= max_daily_orders
        for index, timestamp in enumerate(sorted(timestamps)):
            assert (
                abs(timestamp - start_of_day(day) - DAY * index / len(timestamps))
                <= MICROSECOND
            )
    assert len({row["order_id"] for row in rows}) == len(rows)
    for row in rows:
        lines = row["order_lines"]
        assert re.fullmatch(
            r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row["order_id"]
        )
        assert row["customer_id"] in customers
        assert all(line["price"] == prices[line["product_id"]] for line in lines)
        assert row["amount"] == pytest.approx(
            sum(line["volume"] * line["price"] for line in lines)
        )
    line_counts = [len(row["order_lines"]) for row in rows]
    volumes = [line["volume"] for row in rows for line in row["order_lines"]]
    assert (min(line_counts), max(line_counts), min(volumes), max(volumes)) == (
        1,
        100,
        0,
        100,
    )
    assert (np.mean(line_counts), np.mean(volumes)) == pytest.approx((50.5, 50), abs=1)


def publish_order_messages(rows, db):
    expected = run_query(
        db,
        """SELECT order_id, customer_id, len(order_lines) AS lines, amount, timestamp, order_lines
           FROM history
           WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(amount)""",
    )
    published = []
    for *columns, message in as_tuples(rows):
        order = json.loads(message)
        assert "\n" not in message and re.fullmatch(
            r"[\d-]+T[\d:.]+", order["timestamp"]
        )
        assert [order["order_id"], order["customer_id"]] == columns[:2]
        assert [order["amount"], utc(order["timestamp"])] == columns[3:]
        # JSON numbers cannot represent NaN or infinity, so those prices are serialized as strings.
        for line in filter(None, order["order_lines"] or []):
            line["price"] = line["price"] and float(line["price"])
        published.append((*columns, order["order_lines"]))
    assert_same_rows(published, expected)


def replay_history_files(rows, db):
    fields = "order_id", "customer_id", "order_lines", "amount", "timestamp"
    accepted_sql = (
        f"WITH {sql.HISTORY_LINES} SELECT line_id, {', '.join(fields)} FROM accepted"
    )
    valid_lines = {
        line["line_id"]: line for line in collect_records(db.sql(accepted_sql))
    }
    first_line_ids = {
        valid_lines[line_id]["order_id"]: line_id
        for line_id in sorted(valid_lines, reverse=True)
    }
    replay_order = sorted(
        first_line_ids.values(),
        key=lambda line_id: (valid_lines[line_id]["timestamp"], line_id),
    )
    assert_same_rows(
        as_tuples(rows, "line_id"), run_query(db, "SELECT line_id FROM history_jsonl")
    )
    for line_id, outcome, order_id, position, message in as_tuples(rows):
        assert order_id == valid_lines.get(line_id, {}).get("order_id")
        if first_line_ids.get(order_id) != line_id:
            assert outcome == ("repeated" if line_id in valid_lines else "invalid")
            assert position is None and message is None
            continue
        assert (
            outcome == "published"
            and position >= 1
            and replay_order[position - 1] == line_id
        )
        order = json.loads(message)
        assert "\n" not in message and re.fullmatch(
            r"[\d-]+T[\d:.]+", order["timestamp"]
        )
        assert (
            order | {"line_id": line_id, "timestamp": utc(order["timestamp"])}
            == valid_lines[line_id]
        )


def industry_label_check(rows, db):
    @cache
    def edit_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        return min(
            edit_distance(a[1:], b) + 1,
            edit_distance(a, b[1:]) + 1,
            edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        )

    industries, expected = vocabulary(db), []
    for label, count in run_query(
        db, "SELECT industry, count(*) FROM bridge GROUP BY industry"
    ):
        lowercase_label = label.translate(FOLD_CASE)
        ranked = sorted(
            (edit_distance(lowercase_label, name.translate(FOLD_CASE)), name)
            for name in industries
        )
        best_match = next((name for distance, name in ranked if distance <= 2), None)
        expected.append(
            (
                label,
                count,
                label in industries,
                label if label in industries else best_match,
            )
        )
    assert_same_rows(as_tuples(rows), expected)


def duplicate_company_groups(rows, db):
    company_names = run_query(
        db,
        """SELECT DISTINCT customer_id, company_name
           FROM (FROM customer_list UNION ALL BY NAME FROM customer_deliveries)
           WHERE customer_id IS NOT NULL""",
    )
    groups = {customer: {customer} for customer, _ in company_names}
    customers_by_key = group_by_key(
        (re.sub("[ ,.]", "", (name or "").translate(FOLD_CASE)), customer)
        for customer, name in company_names
    )
    for match_key, customers in customers_by_key.items():
        if match_key:
            merged = set().union(*(groups[customer] for customer in customers))
            groups.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        as_tuples(rows), [(c, min(group), len(group)) for c, group in groups.items()]
    )


def similar_customers(rows, db):
    purchases = {
        customer: products
        for customer, products in products_by_customer(db).items()
        if len(products) >= 8
    }
    expected_pairs = {}
    for a, b in combinations(sorted(purchases), 2):
        intersection_size = len(purchases[a] & purchases[b])
        union_size = len(purchases[a]) + len(purchases[b]) - intersection_size
        if 5 * intersection_size >= 2 * union_size:
            expected_pairs[a, b] = (intersection_size, intersection_size / union_size)
    actual_pairs = {row[:2]: row[2:] for row in as_tuples(rows)}
    assert len(actual_pairs) == len(rows)
    assert actual_pairs.items() <= expected_pairs.items()
    missed_pairs = expected_pairs.keys() - actual_pairs.keys()
    assert len(missed_pairs) <= math.ceil(len(expected_pairs) / 50)
    assert all(expected_pairs[pair][1] < 1 for pair in missed_pairs)


def propagate_customer_industries(rows, db):
    industries = vocabulary(db)
    purchases = products_by_customer(db)
    labels = official_industries_by_customer(db)
    buyers = group_by_key(
        (product, customer) for customer in purchases for product in purchases[customer]
    )
    scores = {
        c: np.isin(industries, labels.get(c, [])) / len(labels.get(c, [0]))
        for c in purchases
    }
    unlabelled = purchases.keys() - labels.keys()
    for _ in range(10):
        product_scores = {
            p: np.mean([scores[c] for c in buyers[p]], axis=0) for p in buyers
        }
        scores |= {
            c: np.mean([product_scores[p] for p in purchases[c]], axis=0)
            for c in unlabelled
        }
    expected = [
        (c, name, float(s))
        for c in unlabelled
        for name, s in zip(industries, scores[c])
        if s
    ]
    assert_same_rows(as_tuples(rows), expected)


def predict_customer_industries(rows, db):
    labels = official_industries_by_customer(db)
    industries = vocabulary(db)
    assert sorted(row["customer_id"] for row in rows) == sorted(
        products_by_customer(db)
    )
    for customer, labelled, predicted, confidence in as_tuples(rows):
        assert (
            labelled == (customer in labels)
            and predicted in industries
            and 0 <= confidence <= 1
        )
    labelled_rows = [row for row in rows if row["labelled"]]
    if len(labelled_rows) >= 200:
        correct_count = sum(
            row["predicted_industry"] in labels[row["customer_id"]]
            for row in labelled_rows
        )
        majority_class_count = max(
            Counter(
                n for row in labelled_rows for n in labels[row["customer_id"]]
            ).values()
        )
        assert (correct_count - majority_class_count) / len(labelled_rows) >= 0.3


def forecast_industry_turnover(rows, db):
    forecast_start = date(2024, 5, 25)
    daily_rows = run_query(
        db, "SELECT industry, date, sum(amount), count(*) FROM counted GROUP BY ALL"
    )
    totals = defaultdict(
        float, {(industry, day): total for industry, day, total, _ in daily_rows}
    )
    baseline_days = date_range(forecast_start - 30 * DAY, forecast_start - DAY)
    expected = [
        (
            industry,
            day,
            totals[industry, day],
            sum(totals[industry, past_day] for past_day in baseline_days) / 30,
        )
        for industry in vocabulary(db)
        for day in date_range(forecast_start, forecast_start + 6 * DAY)
    ]
    assert_same_rows(
        as_tuples(rows, "industry", "date", "actual", "flat_baseline"), expected
    )
    assert all(0 <= row["forecast"] < math.inf for row in rows)
    if sum(count for _, day, _, count in daily_rows if day < forecast_start) >= 10_000:
        model_error, baseline_error = (
            sum(abs(row[column] - row["actual"]) for row in rows)
            for column in ("forecast", "flat_baseline")
        )
        assert model_error <= 0.9 * baseline_error


def expected_order_amount(rows, db):
    holdout_orders = run_query(
        db, "SELECT order_id, customer_id, amount FROM paid WHERE date >= '2024-05-01'"
    )
    assert_same_rows(
        as_tuples(rows, "order_id", "customer_id", "amount"), holdout_orders
    )
    assert all(0 < row["expected_amount"] < math.inf for row in rows)
    [(train_count, train_log_mean)] = run_query(
        db, "SELECT count(*), avg(ln(amount)) FROM paid WHERE date < '2024-05-01'"
    )
    if train_count >= 2000:
        log_actual, log_predicted = np.log(
            as_tuples(rows, "amount", "expected_amount")
        ).T
        assert np.mean((log_actual - log_predicted) ** 2) <= 0.9 * np.mean(
            (log_actual - train_log_mean) ** 2
        )


def customer_segments(rows, db):
    expected_features = run_query(
        db,
        """SELECT customer_id, count(*), avg(amount),
                  (epoch_us(timestamp '2024-06-01') - epoch_us(max(timestamp))) / 86400e6
           FROM paid GROUP BY customer_id""",
    )
    assert_same_rows([row[:4] for row in as_tuples(rows)], expected_features)
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) <= set(range(5))
    if len(rows) >= 200:
        features = np.array(as_tuples(rows, "order_count", "amount_avg", "idle_days"))
        features[:, :2] = np.log(features[:, :2])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(segments) == set(range(5))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            distances[np.arange(len(rows)), segments].sum()
            <= 0.45 * (features**2).sum()
        )
        assert np.mean(distances.argmin(axis=1) == segments) >= 0.95


def predict_customer_lapse(rows, db):
    expected = run_query(
        db,
        """SELECT customer_id, count(*) FILTER (date < '2024-05-18') AS orders,
                  count(*) FILTER (date BETWEEN '2024-05-18' AND '2024-05-31') = 0
           FROM history WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING orders > 0""",
    )
    assert_same_rows([row[:3] for row in as_tuples(rows)], expected)
    assert all(0 <= row["risk"] <= 1 for row in rows)
    lapsed_risks = [row["risk"] for row in rows if row["lapsed"]]
    active_risks = sorted(row["risk"] for row in rows if not row["lapsed"])
    if min(len(lapsed_risks), len(active_risks)) >= 50:
        concordant_counts = [
            (bisect_left(active_risks, risk) + bisect_right(active_risks, risk)) / 2
            for risk in lapsed_risks
        ]
        assert statistics.mean(concordant_counts) / len(active_risks) >= 0.72


def recommend_products(rows, db):
    train_purchases = products_by_customer(db, "timestamp < '2024-05-01'")
    holdout_purchases = defaultdict(
        set, products_by_customer(db, "timestamp >= '2024-05-01'")
    )
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommendations = group_by_key(
        (customer, (rank, product)) for customer, rank, product in as_tuples(rows)
    )
    assert recommendations.keys() <= train_purchases.keys()
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        eligible = [product for product in popular_products if product not in purchased]
        ranked = sorted(recommendations.get(customer, []))
        products = {product for _, product in ranked}
        assert [rank for rank, _ in ranked] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len(products) == len(ranked) and products <= set(eligible)
        hits += len(products & holdout_purchases[customer])
        baseline_hits += len(holdout_purchases[customer].intersection(eligible[:10]))
    if len(train_purchases) >= 200:
        assert hits >= 1.15 * baseline_hits


def order_anomaly_scores(rows, db):
    orders = run_query(db, "SELECT order_id, customer_id FROM history")
    assert_same_rows(as_tuples(rows, "order_id", "customer_id"), orders)
    for row in rows:
        component_scores = [
            row[f"{component}_surprise"] for component in ("basket", "amount", "time")
        ]
        assert all(0 <= score < math.inf for score in [*component_scores, row["score"]])
        assert row["main_reason"] in ("basket", "amount", "time") or row["score"] == 0
