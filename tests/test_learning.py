"""Test the models on holdout accuracy, the clustering objective and injected anomalies."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import unix_seconds

from rangeloom.jobs.models import learn_network_kinds, predict_network_kinds
from rangeloom.learning import rhythms
from rangeloom.learning.anomalies import detect_anomalous_hours
from rangeloom.plans import models
from rangeloom.plans.attribution_sql import NARROWEST_RANGE_ATTRIBUTION
from rangeloom.plans.shared_sql import REQUESTS, TIMED_REQUESTS
from rangeloom.sources.tables import table_dataset
from tests.support import (
    to_multiset,
    make_df,
    log_line,
    range_line,
    run_sql,
    write_tables,
)

BUSY_NETWORKS = f"""
SELECT network, count(*) AS n_requests,
    (SELECT if(count(DISTINCT kind) = 1, min(kind), NULL) FROM known_networks known
        WHERE known.network = attributed.network) AS known_kind
FROM ({NARROWEST_RANGE_ATTRIBUTION}) attributed
GROUP BY network
HAVING network IS NOT NULL AND n_requests >= 20
"""
HOURS_OF_REQUESTS = f"""
WITH {REQUESTS}, {TIMED_REQUESTS}
SELECT network, list(hour(request_time)) AS hours
FROM timed JOIN ({NARROWEST_RANGE_ATTRIBUTION}) USING (line_id)
GROUP BY network
HAVING network IS NOT NULL AND count(*) >= 50
"""


def write_network_activity_tables(data_dir, hours, known_kinds=()):
    """Write tables with one network per entry in `hours`, each with 60 requests in that hour."""
    lines = [
        log_line(address, datetime(2024, 3, 1, hour))
        for address, hour in enumerate(hours)
    ] * 60
    return write_tables(
        data_dir,
        access_log=[
            (line_id, "web", "log", None, line) for line_id, line in enumerate(lines)
        ],
        range_lines=[
            (i, "ranges", range_line(i, i, f"net {i}")) for i in range(len(hours))
        ],
        known_networks=[(f"net {i}", None, kind) for i, kind in enumerate(known_kinds)],
    )


def test_classifier_beats_baseline_and_saved_model_reproduces_predictions(
    spark, large_dir, tmp_path
):
    log, ranges = (
        table_dataset(large_dir, name) for name in ("access_log", "range_lines")
    )
    labels_path = table_dataset(large_dir, "known_networks").path
    report = learn_network_kinds(
        spark, [log], tmp_path / "run", ranges=[ranges], side_data=labels_path
    )
    rows = report.rows.collect()
    assert Counter(row[:3] for row in rows) == to_multiset(
        run_sql(large_dir, BUSY_NETWORKS)
    )

    held_out = [row for row in rows if row.held_out]
    assert len(held_out) == sum(row.known_kind is not None for row in rows) // 4 >= 50
    accuracy = np.mean([row.predicted_kind == row.known_kind for row in held_out])
    majority_baseline = max(Counter(row.known_kind for row in held_out).values()) / len(
        held_out
    )
    assert accuracy >= max(0.8, majority_baseline + 0.1)
    assert report.counters["held out"]["accuracy"] == pytest.approx(accuracy)

    model_path = tmp_path / "run" / "model"
    prediction_report = predict_network_kinds(
        spark, [log], tmp_path / "later", ranges=[ranges], model=model_path
    )
    assert to_multiset(prediction_report.rows) == to_multiset(
        report.rows.select(*prediction_report.rows.columns)
    )


@pytest.mark.parametrize(
    "query", [models.classify_network_kind, models.cluster_network_rhythms]
)
def test_seeded_results_are_independent_of_partitioning(
    spark, strained, medium_dir, query
):
    assert to_multiset(query(spark, medium_dir)) == to_multiset(
        query(strained, medium_dir)
    )


@pytest.mark.parametrize(("known", "predicted"), [([], None), (["mobile"], "mobile")])
def test_predicts_only_labels_seen_in_training(spark, tmp_path, known, predicted):
    data_dir = write_network_activity_tables(tmp_path, [3, 15], known)
    rows = models.classify_network_kind(spark, data_dir).collect()
    assert [(row.held_out, row.predicted_kind) for row in rows] == [
        (False, predicted)
    ] * 2


def test_each_hourly_profile_is_assigned_to_nearest_centroid(spark, medium_dir):
    hours_by_network = dict(
        zip(*run_sql(medium_dir, HOURS_OF_REQUESTS).to_pydict().values())
    )
    rows = models.cluster_network_rhythms(spark, medium_dir).collect()
    assert {row[:2] for row in rows} == {
        (name, len(hours)) for name, hours in hours_by_network.items()
    }
    profiles = np.array(
        [
            np.bincount(hours_by_network[name], minlength=24) / n
            for name, n, _, _ in rows
        ]
    )
    clusters = np.array([row.cluster_no for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == clusters).all()
    assert [row.distance for row in rows] == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("hours", [[], [5], [5, 5, 9], [0] * 30 + [6, 12, 18]])
def test_cluster_count_matches_distinct_profile_count(spark, tmp_path, hours):
    data_dir = write_network_activity_tables(tmp_path, hours)
    rows = models.cluster_network_rhythms(spark, data_dir).collect()
    assert len({row.cluster_no for row in rows}) == len(set(hours))
    assert [row.distance for row in rows] == [0.0] * len(hours)


def test_flags_injected_surges_and_outages_but_not_daily_peaks(any_session):
    rng = Random(2)
    counts = {
        (network, hour): rng.randint(90, 110) * (10 if hour % 24 == 12 else 1)
        for network in ("steady", "attacked", "down")
        for hour in range(24 * 14)
    }
    counts["attacked", 100] = 1000
    del counts["down", 200]
    counts |= {("tiny", hour): 1 for hour in (7, 150)}
    rows = [(*key, n) for key, n in counts.items()]
    anomalies_df = detect_anomalous_hours(
        make_df(any_session, rows, "network string, hour long, n_requests long")
    )
    hour = unix_seconds("hour_start") / 3600
    assert sorted(
        anomalies_df.select("network", hour, "n_requests", "direction").collect()
    ) == [
        ("attacked", 100, 1000, "surge"),
        ("down", 200, 0, "drop"),
    ]


def test_flags_surges_and_partial_and_total_outages_from_raw_logs(spark, tmp_path):
    start, rng = datetime(1970, 1, 1), Random(4)
    counts = {
        (address, hour): rng.randint(36, 44)
        for address in (1, 2)
        for hour in range(24 * 7)
    }
    counts |= {
        (1, 30): 200,
        (2, 60): 0,
        (1, 100): 0,
        (2, 100): 0,
        (1, 190): 1,
        (2, 90_000): 1,
    }
    lines = [
        log_line(address, start + timedelta(hours=hour))
        for (address, hour), count in counts.items()
        for _ in range(count)
    ]
    data_dir = write_tables(
        tmp_path,
        access_log=[(n, "web", "log", None, line) for n, line in enumerate(lines)],
        service_log=[(n, "log", line) for n, line in enumerate(lines)],
        range_lines=[(i, "ranges", range_line(i, i, f"net {i}")) for i in (1, 2)],
    )
    for query in (models.network_traffic_anomalies, models.service_traffic_anomalies):
        hour = unix_seconds("hour_start") / 3600
        assert sorted(
            query(spark, data_dir).select(hour, "network", "direction").collect()
        ) == [
            (30, "net 1", "surge"),
            (60, "net 2", "drop"),
            (100, "net 1", "drop"),
            (100, "net 2", "drop"),
        ]


def test_clustering_raises_on_empty_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "pyspark.ml.clustering.KMeansSummary.clusterSizes", [5, 0, 0, 0]
    )
    monkeypatch.setattr(rhythms, "_MOST_STARTS", 1)
    data_dir = write_network_activity_tables(tmp_path, range(5))
    with pytest.raises(RuntimeError, match="left a cluster empty"):
        models.cluster_network_rhythms(spark, data_dir)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_models_handle_edge_case_and_empty_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = models.classify_network_kind(spark, data_dir).collect()
    assert Counter(row[:3] for row in predictions) == to_multiset(
        run_sql(data_dir, BUSY_NETWORKS)
    )
    anomalies = models.network_traffic_anomalies(spark, data_dir).collect()
    assert all(4 <= abs(row.score) < np.inf for row in anomalies)
