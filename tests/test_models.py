"""Tests for model quality on held-out data, label and temporal leakage, and edge cases."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from offerlake.models import demographics, domain_names, recommendations, visits
from offerlake.models.forecasts import forecast_store_vouchers
from offerlake.models.interests import InterestSpace
from offerlake.models.segments import subscriber_segments
from offerlake.models.trials import measure_trial_uplift
from offerlake.models.tuning import tune_campaign_settings
from offerlake.models.uplift import estimate_voucher_uplift
from offerlake.plans.geography_sql import VOUCHER_VISITS
from offerlake.sources.lake import read_table
from tests.awkward import HOT_MSISDN, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    records,
    run_sql,
    stored,
    to_sorted_tuples,
    write_tables,
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def read_model_report(spark, output_dir, model_name) -> dict:
    return records(stored(spark, output_dir, f"{model_name}_report"))[0]


def test_age_model_outperforms_median_baseline(spark, sample, tmp_path):
    pdf = to_pandas(demographics.infer_subscriber_age(spark, sample, str(tmp_path)))
    mae = (pdf.predicted_age - pdf.known_age).abs().mean()
    baseline_mae = (pdf.known_age - pdf.known_age.median()).abs().mean()
    assert mae <= 0.9 * baseline_mae
    assert read_model_report(spark, tmp_path, "age") == pytest.approx(
        {
            "labels": pdf.known_age.count(),
            "mean_absolute_error": mae,
            "baseline_error": baseline_mae,
        }
    )
    scored_df = demographics.score_age(
        read_table(spark, sample, "dpi_events"), str(tmp_path)
    )
    unlabelled = pdf[pdf.known_age.isna()]
    assert np.allclose(
        unlabelled.msisdn.map(dict(to_sorted_tuples(scored_df))),
        unlabelled.predicted_age,
    )


def test_gender_model_meets_auc_threshold(spark, sample, tmp_path):
    pdf = to_pandas(demographics.infer_subscriber_gender(spark, sample, str(tmp_path)))
    labelled = pdf.dropna()
    unlabelled = pdf[pdf.known_gender.isna()]
    auc = area_under_roc(labelled.p_female, labelled.known_gender == "Female")
    assert auc >= 0.75
    assert read_model_report(spark, tmp_path, "gender")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.01)
    scored_df = demographics.score_gender(
        read_table(spark, sample, "dpi_events"), str(tmp_path)
    )
    assert np.allclose(
        unlabelled.msisdn.map(dict(to_sorted_tuples(scored_df))), unlabelled.p_female
    )


def test_age_prediction_has_no_label_leakage(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    tables["crm_data"][0]["age"] = 119
    modified_dir = write_tables(tmp_path, **tables)
    before, after = (
        demographics.infer_subscriber_age(spark, path)
        for path in (awkward, modified_dir)
    )
    sql = """
        SELECT msisdn, count(*) AS events, max(age) FILTER (age BETWEEN 1 AND 120) AS known_age
        FROM dpi_events LEFT JOIN crm_data USING (msisdn) WHERE msisdn <> '' GROUP BY msisdn"""
    assert_matches_sql(before.drop("predicted_age"), sql, awkward)
    before, after = (
        dict(to_sorted_tuples(df, "msisdn", "predicted_age")) for df in (before, after)
    )
    assert all(1 <= age <= 120 for age in after.values())
    assert before != pytest.approx(after)
    assert before[HOT_MSISDN] == pytest.approx(after[HOT_MSISDN])


def test_models_score_all_rows_with_single_training_label(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        dpi_events=[
            {"msisdn": "01", "domain": "123"},
            {"msisdn": "02", "new_category": "Music"},
        ],
        crm_data=[{"msisdn": "01", "age": 30, "gender": "Male"}],
        domain_data=[{"domain": "a.example", "category": "Music"}],
    )
    ages = to_pandas(demographics.infer_subscriber_age(spark, input_dir)).predicted_age
    probabilities = to_pandas(
        demographics.infer_subscriber_gender(spark, input_dir)
    ).p_female
    domains = to_pandas(domain_names.classify_domain_names(spark, input_dir))
    assert (
        list(ages.between(1, 120)) == list(probabilities.between(0, 1)) == [True, True]
    )
    assert (
        list(domains.predicted_category) == ["Music"] * 2
        and domains.confidence.between(0, 1).all()
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_segments_have_low_inertia_and_correct_centroid_distances(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    sql = "FROM dpi_events WHERE msisdn <> '' AND new_category <> ''"
    events = run_sql(sql, input_dir).to_pandas()
    counts = pd.crosstab(events.msisdn, events.new_category)
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    pdf = (
        to_pandas(subscriber_segments(spark, input_dir))
        .set_index("msisdn")
        .sort_index()
    )
    assert pdf.events.to_dict() == counts.sum(axis=1).to_dict()
    assert set(pdf.segment) == set(range(8))
    offsets = profiles - profiles.groupby(pdf.segment).transform("mean")
    assert np.allclose(pdf.distance, np.linalg.norm(offsets, axis=1), atol=1e-7)
    assert (pdf.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_domain_classifier_meets_accuracy_threshold(spark, sample, tmp_path):
    result_df = domain_names.classify_domain_names(spark, sample, str(tmp_path))
    labelled = to_pandas(result_df).dropna()
    accuracy = (labelled.predicted_category == labelled.known_category).mean()
    assert accuracy >= 0.45
    assert read_model_report(spark, tmp_path, "domain_name")[
        "accuracy"
    ] == pytest.approx(accuracy)
    unlabelled_df = result_df.where("known_category IS NULL").drop("known_category")
    scored_df = domain_names.score_domain_names(
        unlabelled_df.select("domain"), str(tmp_path)
    )
    assert to_sorted_tuples(scored_df) == to_sorted_tuples(unlabelled_df)


def check_recommendations(result_df, interactions_sql, input_dir, top_k):
    """Validate each user's top-k unseen items and return recommended, train and test pairs."""
    interactions = to_sorted_tuples(run_sql(interactions_sql, input_dir))
    train_pairs = {(user, item) for user, item, ts in interactions if ts < at(21)}
    items = {item for _, item in train_pairs}
    user_recs = defaultdict(list)
    for user, *entry in to_sorted_tuples(result_df):
        user_recs[user].append(entry)
    assert set(user_recs) <= {user for user, _ in train_pairs}
    for user in {user for user, _ in train_pairs}:
        unseen = {item for item in items if (user, item) not in train_pairs}
        ranks, top_items, scores = (
            zip(*user_recs[user]) if user_recs[user] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(top_k, len(unseen)) + 1))
        assert len(unseen.intersection(top_items)) == len(top_items)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    recommended = {
        (user, item) for user, entries in user_recs.items() for _, item, _ in entries
    }
    return (
        recommended,
        train_pairs,
        {(user, item) for user, item, ts in interactions if ts >= at(21)},
    )


VISITS_SQL = "SELECT msisdn, domain, received_at FROM dpi_events WHERE msisdn <> '' AND domain <> ''"
VOUCHERS_SQL = "SELECT store_id, msisdn, created_at FROM log_voucher WHERE store_id || msisdn NOT NULL"


def test_recommendations_outperform_popularity_baseline(spark, sample, tmp_path):
    result_df = recommendations.recommend_domains(spark, sample, str(tmp_path))
    recommended, train_pairs, test_pairs = check_recommendations(
        result_df, VISITS_SQL, sample, 10
    )
    visitor_counts = (
        pd.Series([domain for _, domain in train_pairs]).value_counts().to_dict()
    )
    ranked_domains = sorted(
        visitor_counts, key=lambda domain: (-visitor_counts[domain], domain)
    )
    baseline_hits = sum(
        (user, domain) in test_pairs
        for user in {user for user, _ in train_pairs}
        for domain in [
            domain for domain in ranked_domains if (user, domain) not in train_pairs
        ][:10]
    )
    hits = len(recommended & test_pairs)
    assert hits > baseline_hits
    report = read_model_report(spark, tmp_path, "recommendations")
    assert report == {"hits": hits, "baseline_hits": baseline_hits}


def test_lookalike_hit_rate_is_at_least_twice_baseline(spark, sample, tmp_path):
    result_df = recommendations.lookalike_audiences(spark, sample, str(tmp_path))
    recommended, train_pairs, test_pairs = check_recommendations(
        result_df, VOUCHERS_SQL, sample, 20
    )
    stores, subscribers = map(set, zip(*train_pairs))
    candidates = {
        (store, msisdn) for store in stores for msisdn in subscribers
    } - train_pairs
    hit_rate, baseline = (
        len(pairs & test_pairs) / len(pairs) for pairs in (recommended, candidates)
    )
    assert hit_rate >= 2 * baseline
    assert read_model_report(spark, tmp_path, "lookalike_audiences") == pytest.approx(
        {"hit_share": hit_rate, "baseline_hit_share": baseline}
    )


def test_recommendations_handle_fewer_than_k_candidates(spark, awkward, large_scale):
    check_recommendations(
        recommendations.recommend_domains(spark, awkward), VISITS_SQL, awkward, 10
    )
    check_recommendations(
        recommendations.lookalike_audiences(spark, awkward), VOUCHERS_SQL, awkward, 20
    )


LATER_VISITS_SQL = f"""
    WITH {VOUCHER_VISITS} SELECT id, store_id, minutes IS NOT NULL AS visited FROM voucher_visits
    WHERE msisdn <> '' AND created_at >= '2024-01-21'"""


def test_visit_model_meets_auc_threshold(spark, sample, tmp_path):
    result_df = visits.predict_store_visits(spark, sample, str(tmp_path))
    assert_matches_sql(result_df.drop("p_visit"), LATER_VISITS_SQL, sample)
    pdf = to_pandas(result_df)
    assert area_under_roc(pdf.p_visit, pdf.visited) >= 0.75
    table_names = ("log_voucher", "dpi_events", "ads_config")
    tables = (read_table(spark, sample, name) for name in table_names)
    scored_df = visits.score_visits(visits.with_visit_features(*tables), str(tmp_path))
    assert np.allclose(
        pdf.id.map(dict(to_sorted_tuples(scored_df, "id", "p_visit"))), pdf.p_visit
    )


def test_visit_score_ignores_data_received_after_voucher(spark, awkward, tmp_path):
    cutoff = at(29)
    tables = generate_edge_case_tables()
    tables["log_voucher"] = [
        row for row in tables["log_voucher"] if row["created_at"] <= cutoff
    ]
    prior_events = [row for row in tables["dpi_events"] if row["received_at"] <= cutoff]
    late_events = [
        {
            **row,
            "event_id": -n,
            "latitude": "10",
            "longitude": "100",
            "received_at": at(30),
        }
        for n, row in enumerate(prior_events, start=100)
    ]
    modified_dir = write_tables(
        tmp_path, **{**tables, "dpi_events": prior_events + late_events}
    )
    result_df = visits.predict_store_visits(spark, awkward)
    assert_matches_sql(result_df.drop("p_visit"), LATER_VISITS_SQL, awkward)
    before = dict(to_sorted_tuples(result_df, "id", "p_visit"))
    after = dict(
        to_sorted_tuples(
            visits.predict_store_visits(spark, modified_dir), "id", "p_visit"
        )
    )
    assert after and after == pytest.approx(
        {voucher_id: before[voucher_id] for voucher_id in after}
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    pdf = to_pandas(forecast_store_vouchers(spark, sample))
    errors = pdf[["forecast", "week_before"]].sub(pdf.actual, axis=0).abs().sum()
    assert errors.forecast <= 0.9 * errors.week_before


def test_forecast_is_exact_for_constant_weekly_seasonality(spark, tmp_path):
    log = [
        {"store_id": store, "created_at": at(day)}
        for day in range(1, 27)
        for store in (1, 3)
        for _ in range(store * (day % 7))
    ]
    log += [
        {"store_id": None, "created_at": at(2)},
        {"store_id": 9, "created_at": at(25)},
    ]
    pdf = to_pandas(
        forecast_store_vouchers(spark, write_tables(tmp_path, log_voucher=log))
    )
    assert len(pdf) == 14
    assert (
        pdf.actual == pdf.store_id * (pd.to_datetime(pdf.forecast_date).dt.day % 7)
    ).all()
    assert np.allclose(pdf.forecast, pdf.actual) and pdf.actual.equals(pdf.week_before)


def test_uplift_recovers_simulated_effect_net_of_baseline_visit_rate(spark, tmp_path):
    rng = random.Random(5)
    # Per rule: (baseline daily visit probability, visit probability within a day of the voucher).
    visit_probs = {1: (0.6, 0.6), 2: (0.1, 0.4)}
    log, events = [], []
    for subscriber_id in range(1200):
        rule, voucher_day = 1 + subscriber_id % 2, rng.randrange(2, 28)
        base_row = {
            "msisdn": str(subscriber_id),
            "store_id": 1,
            "latitude": "0",
            "longitude": "0",
        }
        log += [
            {
                **base_row,
                "id": 2 * subscriber_id + i,
                "type_ad": rule,
                "created_at": at(voucher_day),
            }
            for i in (0, 1)
        ]
        for day in range(1, 31):
            if rng.random() < visit_probs[rule][day == voucher_day]:
                timestamps = dict.fromkeys(
                    ["event_time", "received_at"], at(day, hours=12)
                )
                events.append({**base_row, "event_id": len(events), **timestamps})
    store = {"store_id": 1, "latitude": 0, "longitude": 0}
    input_dir = write_tables(
        tmp_path, log_voucher=log, dpi_events=events, ads_config=[store]
    )
    totals = records(estimate_voucher_uplift(spark, input_dir).where("all_audiences"))
    assert sorted((row["type_ad"], row["episodes"]) for row in totals) == [
        (1, 600),
        (2, 600),
    ]
    for row in totals:
        baseline, treated = visit_probs[row["type_ad"]]
        assert 0.015 < row["standard_error"] < 0.035
        assert row["uplift"] == pytest.approx(
            treated - baseline, abs=3 * row["standard_error"]
        )


@pytest.mark.parametrize("clock, arrival", [(3, 40), (40, 40), (400, 20)])
def test_single_late_or_misdated_event_does_not_bias_uplift(
    spark, tmp_path, clock, arrival
):
    at_store = {"store_id": 1, "latitude": "0", "longitude": "0"}
    daily_visits = [
        (str(i), at(day, hours=12)) for i in range(20) for day in range(1, 21)
    ]
    events = [
        {
            "event_id": n,
            "msisdn": msisdn,
            "event_time": ts,
            "received_at": ts,
            **at_store,
        }
        for n, (msisdn, ts) in enumerate(daily_visits)
    ]
    events.append(
        {"event_id": -1, "event_time": at(days=clock), "received_at": at(days=arrival)}
    )
    log = [
        {"id": i, "msisdn": str(i), "created_at": at(15), **at_store} for i in range(20)
    ]
    store = {"store_id": 1, "latitude": 0, "longitude": 0}
    input_dir = write_tables(
        tmp_path, log_voucher=log, dpi_events=events, ads_config=[store]
    )
    totals_df = estimate_voucher_uplift(spark, input_dir).where("all_audiences")
    assert to_sorted_tuples(totals_df, "compared", "uplift") == [(20, 0.0)]


def test_trial_uplift_uses_first_assignment_per_subscriber_and_store(
    spark, tmp_path, empty
):
    # Per subscriber: (in the holdout group, hours from first assignment to store visit).
    subscribers = [
        (False, 1),
        (False, 24),
        (False, 5),
        (False, 25),
        (True, 2),
        (True, -1),
    ]
    assignments = [
        {"trial_id": 10 * day + i, "msisdn": str(i), "store_id": 1, "type_ad": day}
        | {"decided_at": at(day), "held_out": held_out if day == 2 else not held_out}
        for i, (held_out, _) in enumerate(subscribers)
        for day in (2, 3)
    ]
    location = {"latitude": 10.5, "longitude": 1e-7}
    pings = [
        {"ping_id": i, "msisdn": str(i), "seen_at": at(2, hours=hours), **location}
        for i, (_, hours) in enumerate(subscribers)
    ]
    input_dir = write_tables(
        tmp_path,
        voucher_trials=assignments,
        location_pings=pings,
        ads_config=[{"store_id": 1, **location}],
    )
    (total,) = to_sorted_tuples(
        measure_trial_uplift(spark, input_dir).where("all_audiences")
    )
    assert total[:6] == (2, None, None, True, 4, 2)
    assert total[6:] == pytest.approx(
        (0.75, 0.5, 0.25, math.sqrt(0.25 / 4 + 0.5 / 2), 1)
    )
    assert measure_trial_uplift(spark, empty).isEmpty()


def test_interest_vectors_have_one_dimension_per_category(spark):
    events_df = spark.range(200).selectExpr(
        "string(id) AS msisdn", "concat('c', id) AS new_category"
    )
    vectors = [
        row.features for row in InterestSpace.of(events_df).vectors(events_df).collect()
    ]
    assert {vector.size for vector in vectors} == {200}
    assert sum(vector.toArray() for vector in vectors).tolist() == [1.0] * 200


def test_tuning_adds_all_beneficial_domains_except_those_visited_by_minors(
    spark, tmp_path
):
    domain_visits = [
        (msisdn, f"{n:02}.example") for msisdn in ("01", "02") for n in range(12)
    ]
    events = [
        {
            "event_id": n,
            "msisdn": msisdn,
            "domain": domain,
            "latitude": "0",
            "longitude": "0",
        }
        | {"event_time": at(), "received_at": at()}
        for n, (msisdn, domain) in enumerate([*domain_visits, ("03", "11.example")])
    ]
    input_dir = write_tables(
        tmp_path,
        ads_config=[{"store_id": 1, "latitude": 0, "longitude": 0}],
        crm_data=[
            {"msisdn": f"0{n}", "age": age}
            for n, age in enumerate([30, 40, 17], start=1)
        ],
        dpi_events=events,
    )
    (proposal,) = records(tune_campaign_settings(spark, input_dir))
    assert proposal["domains"] == [f"{n:02}.example" for n in range(11)]


def test_tuned_campaigns_reach_more_visitors_in_holdout_period(spark, sample):
    pdf = to_pandas(tune_campaign_settings(spark, sample))
    assert (
        pdf.store_id.is_unique
        and len(pdf) == run_sql("FROM ads_config", sample).num_rows
    )
    assert pdf.to_visitors_tuned.sum() > 1.2 * pdf.to_visitors_today.sum()
    assert pdf.target_radius.max() <= 5


def test_tuning_prevents_cannibalization_by_higher_priority_store(spark, tmp_path):
    stores = [
        {
            "store_id": n,
            "latitude": n,
            "longitude": 0,
            "target_radius": 2,
            "target_category": "-",
        }
        | {"min_age": 20, "max_age": 40}
        for n in (1, 2)
    ]
    subscribers = {"01": ("1", 30), "02": ("2", 30), "03": ("2", 44), "04": ("2", 16)}
    events = [
        {
            "event_id": 10 * day + int(msisdn),
            "msisdn": msisdn,
            "latitude": latitude,
            "longitude": "0",
        }
        | {"domain": f"{msisdn}.example", "event_time": at(day), "received_at": at(day)}
        for day in range(1, 31)
        for msisdn, (latitude, _) in subscribers.items()
    ]
    input_dir = write_tables(
        tmp_path,
        ads_config=[*stores, {"store_id": 3}],
        store_target_domains=[{"id": 1, "store_id": 1, "domain": "03.example"}],
        crm_data=[
            {"msisdn": msisdn, "age": age} for msisdn, (_, age) in subscribers.items()
        ],
        dpi_events=events,
    )
    tuned_df = tune_campaign_settings(spark, input_dir)
    assert to_sorted_tuples(
        tuned_df, "store_id", "target_radius", "min_age", "max_age", "domains"
    ) == [
        (1, 1.0, 20, 40, []),
        (2, 2.0, 20, 45, []),
        (3, None, None, None, []),
    ]
    visitor_reach = to_sorted_tuples(
        tuned_df, "store_id", "to_visitors_today", "to_visitors_tuned"
    )
    assert visitor_reach == [(1, 10, 10), (2, 0, 20), (3, 0, 0)]
