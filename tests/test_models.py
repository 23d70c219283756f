"""Evaluate models on held-out data or on synthetic sales with known effects."""

import random
import re
import shutil
import string
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from tests.support import (
    assert_same_rows,
    expected_clusters,
    get_data_dir,
    run_reference_sql,
    create_df,
    write_staging_table,
    read_table_rows,
)
from tillhouse.contracts.retail import (
    CUSTOMERS,
    DISCOUNTS,
    PRODUCTS,
    STORES,
    TRANSACTIONS,
    WEATHER,
)
from tillhouse.crosscheck import load_reference_sql
from tillhouse.models import recommendations
from tillhouse.models.campaigns import campaign_uplift
from tillhouse.models.customers import customer_segments, predict_repeat_purchase
from tillhouse.models.demand import forecast_store_demand, weather_sensitivity
from tillhouse.models.matching import match_customers, match_similar_customers
from tillhouse.models.rates import RateModel, factors
from tillhouse.plans.star import open_star
from tillhouse.reports.customers import customer_identity_clusters

START_DATE = date(2024, 1, 1)


def stage_store_data(folder: Path, weather: list[tuple], units_sold) -> None:
    """Stage one store selling ``units_sold(day, product)`` coats (product 1) and hats (product 2)."""
    write_staging_table(
        folder, STORES, [{"str_id": "1", "str_lat": "1", "str_lon": "1"}]
    )
    categories = {"1": "Coats", "2": "Hats"}
    write_staging_table(
        folder,
        PRODUCTS,
        [
            dict(zip(PRODUCTS.columns, (n, categories[n], categories[n])))
            for n in categories
        ],
    )
    weather_rows, lines = [], []
    for offset, (temperature, rain) in enumerate(weather):
        day = START_DATE + timedelta(offset)
        weather_key = {
            "weather_date": day,
            "latitude": Decimal(1),
            "longitude": Decimal(1),
        }
        weather_rows.append(
            weather_key | {"temperature_avg": temperature, "precipitation": rain}
        )
        sale = {
            "trn_invc_id": f"{day}",
            "trn_date": f"{day} 12:00:00",
            "trn_type": "Sale",
        }
        lines += [
            sale
            | {"str_id": "1", "trn_line": n, "trn_prd_id": n, "trn_qty": str(quantity)}
            for n in categories
            if (quantity := units_sold(offset, int(n)))
        ]
    write_staging_table(folder, WEATHER, weather_rows)
    write_staging_table(folder, TRANSACTIONS, lines)


def copy_with_extra_march_sales(location: str, folder: Path) -> str:
    """Copy the tables, duplicating each March line item with another row's customer."""
    for table in (STORES, WEATHER):
        shutil.copy(f"{location}/{table.staging_table}.parquet", folder)
    rows = read_table_rows(location, TRANSACTIONS.staging_table)
    march_rows = [row for row in rows if (row["trn_date"] or "").startswith("2024-03")]
    extra_rows = [
        row
        | {
            "trn_invc_id": f"twin of {row['trn_invc_id']}",
            "cstmr_id": other["cstmr_id"],
        }
        for row, other in zip(march_rows, rows)
    ]
    write_staging_table(folder, TRANSACTIONS, rows + extra_rows)
    return str(folder)


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize(
    "model",
    [
        forecast_store_demand,
        predict_repeat_purchase,
        customer_segments,
        recommendations.recommend_products,
        campaign_uplift,
        match_similar_customers,
    ],
)
def test_models_handle_messy_and_empty_tables(spark, locations, model, tables):
    rows = model(spark, locations[tables]).collect()
    assert bool(rows) == (tables == "messy")
    assert all(
        np.isfinite(value) for row in rows for value in row if isinstance(value, float)
    )


def test_weather_sensitivity_recovers_known_coefficients(spark, tmp_path):
    weather = [(float(day), float(day % 3)) for day in range(9)]
    stage_store_data(
        tmp_path,
        weather,
        lambda day, product: 5 + 2 * day if product == 1 else day % 3 * 4,
    )
    expected = [("Coats", 9, 5.0, 2.0, 0.0), ("Hats", 9, 0.0, 0.0, 4.0)]
    assert_same_rows(weather_sensitivity(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("rain_per_degree", [0.0, 0.7])
def test_weather_sensitivity_is_null_without_a_unique_fit(
    spark, tmp_path, rain_per_degree
):
    weather = [(day * 0.1, 0.3 + day * 0.1 * rain_per_degree) for day in range(9)]
    stage_store_data(tmp_path, weather, lambda day, product: (day + 1) * (product == 1))
    assert_same_rows(
        weather_sensitivity(spark, str(tmp_path)), [("Coats", 9, None, None, None)]
    )


def test_uplift_controls_for_rain_and_seasonality(spark, tmp_path):
    """The hat campaign has a 50% uplift; the coat campaign only coincides with rain and peak season."""
    rng = random.Random(1)
    coat_days, hat_days = range(28, 42), range(70, 84)
    is_rainy = [day in coat_days or rng.random() < 0.3 for day in range(126)]

    def units_sold(day: int, product: int) -> int:
        baseline = 200 * (1.5 if day % 7 == 5 else 1) * (1.4 if day in coat_days else 1)
        lift = (
            (2 if is_rainy[day] else 1)
            if product == 1
            else (1.5 if day in hat_days else 1)
        )
        return round(baseline * lift)

    def make_campaign(category: str, days: range) -> dict:
        start, end = (str(START_DATE + timedelta(day)) for day in (days[0], days[-1]))
        return {
            "dscnt_ctgry": category,
            "dscnt_start_date": start,
            "dscnt_end_date": end,
        }

    stage_store_data(tmp_path, [(15.0, 5.0 * rainy) for rainy in is_rainy], units_sold)
    no_sales_campaign = make_campaign("Gloves", hat_days)
    write_staging_table(
        tmp_path,
        DISCOUNTS,
        [
            make_campaign("Coats", coat_days),
            make_campaign("Hats", hat_days),
            no_sales_campaign,
        ],
    )
    effects = {
        row.dscnt_ctgry: row for row in campaign_uplift(spark, str(tmp_path)).collect()
    }
    assert effects["Hats"].uplift == pytest.approx(0.5, abs=0.05)
    assert effects["Hats"].extra_units == pytest.approx(1500, rel=0.1)
    assert effects["Coats"].uplift == pytest.approx(0, abs=0.05)
    assert (effects["Gloves"].extra_units, effects["Gloves"].uplift) == (0, None)


def test_rate_model_fits_high_cardinality_factor_with_outlier(spark):
    rate = when(col("id") == 0, 1000).otherwise(5 + col("id") % 10)
    df = spark.range(5000).select("id", explode(lit([1, 2])).alias("day"))
    df = df.select(
        factors(shelf=col("id"), day=col("day")).alias("factors"),
        lit(10.0).alias("exposure"),
        (10 * rate * col("day")).alias("count"),
    )
    errors = RateModel(df).with_expected(df).select(F.abs(expr("expected / count - 1")))
    assert max(errors.toArrow()[0].to_pylist()) < 0.002


def test_trend_gives_no_significant_uplift_for_chain_wide_campaign(spark, tmp_path):
    stage_store_data(tmp_path, [(15.0, 0.0)] * 182, lambda day, product: 60 + 2 * day)
    april_campaign = {"dscnt_start_date": "2024-04-01", "dscnt_end_date": "2024-04-30"}
    write_staging_table(
        tmp_path, DISCOUNTS, [april_campaign, {"dscnt_start_date": "2024-06-10"}]
    )
    effects = campaign_uplift(spark, str(tmp_path)).collect()
    assert len(effects) == 2
    for effect in effects:
        assert (
            abs(effect.extra_units)
            < 2 * effect.standard_error
            < 0.2 * effect.actual_units
        )
        assert (
            effect.dscnt_end_date is None
            or abs(effect.extra_units) < effect.standard_error
        )


def test_campaign_without_control_has_no_estimate(spark, tmp_path):
    stage_store_data(tmp_path, [(15.0, 0.0)] * 30, lambda day, product: 200)
    write_staging_table(tmp_path, DISCOUNTS, [{"dscnt_start_date": "2023-12-01"}])
    (effect,) = campaign_uplift(spark, str(tmp_path)).collect()
    assert (effect.extra_units, effect.standard_error, effect.uplift) == (
        None,
        None,
        None,
    )
    assert (
        effect.unmeasured_units == 12_000 and "never sold without" in effect.no_estimate
    )


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "prior_purchases", lambda *_, **__: 2.0)
    monkeypatch.setattr(recommendations, "_PAGE_PLACES", 7)
    monkeypatch.setattr(recommendations, "HEAD_PLACES", 3)
    rng = random.Random(2)
    categories = {
        product: rng.choice(["a", "b", "overall", None]) for product in range(30)
    }
    purchases = {(rng.randrange(40), int(30 * rng.random() ** 2)) for _ in range(200)}
    purchases |= {(0, product) for product in range(28)}
    product_counts = Counter(product for _, product in purchases)
    category_counts = Counter(categories[product] for _, product in purchases)

    expected = []
    for customer in {customer for customer, _ in purchases}:
        history = Counter(
            categories[product] for buyer, product in purchases if buyer == customer
        )
        affinity = {
            category: history[category] / n + 2.0 / len(purchases)
            for category, n in category_counts.items()
        }
        scores = sorted(
            (
                -affinity[categories[product]]
                * product_counts[product]
                / (history.total() + 2.0),
                product,
            )
            for product in product_counts
            if (customer, product) not in purchases
        )
        for rank, (score, product) in enumerate(scores[:4], start=1):
            expected.append((customer, rank, product, categories[product], -score))

    schema = "cstmr_id long, product_id long, product_sub_category string"
    purchases_df = create_df(
        spark, schema, [(*pair, categories[pair[1]]) for pair in purchases]
    )
    assert_same_rows(recommendations.recommend(purchases_df, top=4), expected)


def test_recommendations_beat_popularity_baseline_on_holdout(spark):
    star = open_star(spark, get_data_dir("sf0.1"))
    first_purchases = (
        star.sales("cstmr_id", "product_id", "sale_day")
        .dropna()
        .join(star.products(), "product_id")
        .groupBy("cstmr_id", "product_id", "product_sub_category")
        .agg((F.min("sale_day") < lit(date(2024, 2, 1))).alias("known"))
    )
    train, holdout = set(), set()
    for customer, product, _, is_train in first_purchases.collect():
        (train if is_train else holdout).add((customer, product))
    recommended = recommendations.recommend(
        first_purchases.filter("known").drop("known"), top=5
    ).collect()

    best_sellers = [
        product
        for product, _ in Counter(product for _, product in train).most_common(60)
    ]
    baseline_hits = sum(
        (customer, product) in holdout
        for customer in {customer for customer, _ in train}
        for product in [
            product for product in best_sellers if (customer, product) not in train
        ][:5]
    )
    assert (
        sum((row.cstmr_id, row.product_id) in holdout for row in recommended)
        > 1.1 * baseline_hits
    )


def test_fuzzy_matching_requires_more_than_shared_name_or_household(spark):
    # All customer records are synthetic.
    columns = ["cstmr_id", "cstmr_name", "cstmr_email", "cstmr_tel", "cstmr_birthdate"]
    customers = [
        ("1", "Zoë Marlen", "zoe.marlen@a.test", "+999 555 010 100", "1990-02-01"),
        ("02", "MARLEN, Zoe", "new@b.test", "00999.555.010.100 x12", None),
        ("3", "Zoe Malren", "New+shop at B.test", None, None),
        ("4", "Ivo Brandt", "ivo.brandt@a.test", "+999555020200", None),
        ("5", "Ivo Brand", "ivo.brand@a.test", "+999555020201", None),
        ("6", "Una Pell", "una.pell7@a.test", None, "1980-03-04"),
        ("7", "Una Pel", "una.pell7@a.tes", None, "04/03/1980"),
        ("8", "Una Pell", "una.pell8@a.test", None, "1980-03-04"),
        ("9", "Tom Brandt", "tom@a.test", "+999555020200", None),
        ("10", "Al Roe", "unknown", "0", None),
        ("11", "Al Roe", "unknown", "0", None),
        (None, "Zoë Marlen", "zoe.marlen@a.test", None, None),
    ]
    df = create_df(
        spark, CUSTOMERS.text_schema, [dict(zip(columns, row)) for row in customers * 2]
    )
    matches = match_customers(df)
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 2),
        (5, 4, 2),
        (6, 6, 2),
        (7, 6, 2),
    ]
    assert_same_rows(matches.drop("matched_by"), expected)
    assert matches.filter("cstmr_id = 5").first().matched_by == [
        "similar phone, name and email"
    ]


def test_matching_finds_injected_duplicates_without_false_transitive_matches(spark):
    # All customer records are synthetic.
    rng = random.Random(4)

    def random_text(length: int, alphabet: str = string.ascii_lowercase) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def add_typo(value: str) -> str:
        return value[:3] + value[4:]

    records, expected_pairs = [], set()
    for person in range(300):
        name = f"a{random_text(6)} z{random_text(7)}"
        email = f"{random_text(9)}@a.test"
        phone = random_text(11, "123456789")
        birthdate = str(date(1960, 1, 1) + timedelta(rng.randrange(12_000)))
        if person % 10 == 9:
            email, phone = "till@shop.test", "5550100100"
        records.append((person, name, email, phone, birthdate))
        variants = [
            (add_typo(name), email.upper(), None, None),
            (name.upper(), f"{random_text(9)}@b.test", add_typo(phone), birthdate),
            (f"{name[:7]} {random_text(8)}", email, phone, birthdate),
        ]
        if person % 10 < len(variants):
            records.append((1000 + person, *variants[person % 10]))
            expected_pairs.add((person, 1000 + person))
    first, second = (
        [row[1:] for row in records if row[0] == person][0] for person in (5, 6)
    )
    records += [(2000, *first), (2000, add_typo(first[0]), *first[1:]), (2000, *second)]
    transitive_chain = [
        ("Ida Holm", "1970-01-01"),
        ("Ida Holm", "1999-09-09"),
        ("Ray Quist", "1999-09-09"),
    ]
    records += [
        (3000 + n, a, "home@c.test", "5550200200", b)
        for n, (a, b) in enumerate(transitive_chain)
    ]
    expected_pairs |= {(5, 2000), (3000, 3001)}

    columns = ["cstmr_id", "cstmr_name", "cstmr_email", "cstmr_tel", "cstmr_birthdate"]
    rows = [dict(zip(columns, (str(row[0]), *row[1:]))) for row in records]
    clusters = defaultdict(list)
    for match in match_customers(
        create_df(spark, CUSTOMERS.text_schema, rows)
    ).collect():
        clusters[match.person_id].append(match.cstmr_id)
    matched_pairs = {
        pair for ids in clusters.values() for pair in combinations(sorted(ids), 2)
    }
    precision, recall = (
        len(matched_pairs & expected_pairs) / len(pairs)
        for pairs in (matched_pairs, expected_pairs)
    )
    assert precision == recall == 1


@pytest.mark.parametrize("tables", ["sales", "messy", "empty"])
def test_identity_clusters_include_all_transitive_matches(spark, locations, tables):
    groups = defaultdict(set)
    for row in run_reference_sql(
        load_reference_sql("current_customers"), locations[tables]
    ).to_pylist():
        email = (row["cstmr_email"] or "").strip(" \t\r\n").lower()
        phone = re.sub("[^0-9+]", "", row["cstmr_tel"] or "")
        if (customer := row["cstmr_id"]) is not None:
            groups[email if "@" in email else customer].add(customer)
            groups[phone if len(phone) >= 7 else customer].add(customer)
    roots = expected_clusters(groups.values())
    sizes = Counter(roots.values())
    expected = [(customer, root, sizes[root]) for customer, root in roots.items()]
    assert_same_rows(customer_identity_clusters(spark, locations[tables]), expected)
