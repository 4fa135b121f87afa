"""Evaluate the failure risk model on held-out nodes."""

import os
from pathlib import Path
from statistics import mean

import pytest

from fleetlens.plans.inventory import node_failure_risk
from fleetlens.sources.tables import Fleet
from tests.brute_force import load_tables
from tests.brute_force.terms import get, group
from tests.compare import collect_rows
from tests.dirty_fleet import write_fleet


def roc_auc(labeled_scores: list[tuple[int, float]]) -> float:
    positives, negatives = (
        [score for label, score in labeled_scores if label == target]
        for target in (1, 0)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def test_model_outperforms_manufacturer_failure_rate_baseline(spark, out):
    data_dir = str(
        Path(
            os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"),
            "sf0.1",
        )
    )
    manufacturers = {
        node.id: get(node, "meta.system.manufacturer")
        for node in load_tables(data_dir).nodes
    }
    splits = group(
        collect_rows(node_failure_risk(spark, data_dir, out)), lambda row: row[2]
    )
    failure_rates = {
        manufacturer: mean(row[1] for row in rows)
        for manufacturer, rows in group(
            splits["train"], lambda row: manufacturers[row[0]]
        ).items()
    }
    model_auc = roc_auc([(label, risk) for _, label, _, risk in splits["test"]])
    assert model_auc > roc_auc(
        [
            (label, failure_rates[manufacturers[node_id]])
            for node_id, label, _, _ in splits["test"]
        ]
    )
    metrics = Fleet(spark, out).table("failure_model_metrics").first()
    assert (metrics.nodes, metrics.roc_auc) == (
        len(splits["test"]),
        pytest.approx(model_auc, abs=1e-3),
    )


def test_model_is_fit_only_on_training_node_hardware(spark, tmp_path):
    def make_node(node_id, status, manufacturer):
        meta = manufacturer and {
            "system": {"manufacturer": manufacturer, "serial": str(node_id)}
        }
        return {"id": node_id, "status": status, "meta": meta}

    train_nodes = [
        make_node(n, "error" if n % 2 else "ready", "bad" if n % 2 else "good")
        for n in range(100)
        if n % 5
    ]
    flipped_test_nodes = [make_node(n, "error", "good") for n in range(100, 2_000, 5)]
    data_dir = write_fleet(
        tmp_path,
        nodes=[*train_nodes, *flipped_test_nodes, make_node(5_000, "discover", None)],
    )
    risks = {
        row[0]: row[1:] for row in collect_rows(node_failure_risk(spark, data_dir))
    }
    assert risks[100] == (1, "test", risks[2][2])
    assert risks[5_000][:2] == (None, "unlabelled")
    assert 0 < risks[2][2] < risks[5_000][2] < risks[1][2] < 1


def test_scores_fleet_without_labeled_nodes(spark, tmp_path):
    data_dir = write_fleet(tmp_path, nodes=[{"id": 1, "status": "discover"}])
    assert collect_rows(node_failure_risk(spark, data_dir)) == [
        (1, None, "unlabelled", 0.5)
    ]
