"""Quality tests for the model jobs, run with full-scale settings on over 10,000 applications."""

import numpy as np
import pandas as pd
import pytest
from riskloom.plans import rebalancing
from riskloom.plans.common_sql import APPLICATION_NUMERIC_COLUMNS
from riskloom.plans.model_inputs_sql import feature_vectors_sql
from riskloom.sources.tables import read_table
from riskloom.workspace import checkpoint
from tests.support import get_data_dir, pairwise_distances, pairwise_auc, run_sql

SCORE_TYPES = {
    "sk_id_curr": "int64",
    "target": "int32",
    "held_out": "bool",
    "probability": "float64",
    "predicted": "int32",
}


def holdout_auc(scored_pdf: pd.DataFrame) -> float:
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    return pairwise_auc(
        holdout_pdf.target.to_numpy(), holdout_pdf.probability.to_numpy()
    )


def test_approximate_neighbours_meet_target_recall_across_cells(spark):
    vectors = run_sql(
        feature_vectors_sql(APPLICATION_NUMERIC_COLUMNS), get_data_dir("sf0.1")
    ).sort_by("sk_id_curr")
    points = np.array(vectors["features"].to_pylist())
    kth_distances = pd.Series(
        np.sort(pairwise_distances(points[::10], points))[:, 5],
        vectors["sk_id_curr"][::10].to_numpy(),
    )
    pairs_pdf = rebalancing.approximate_nearest_neighbours(
        spark, get_data_dir("sf0.1")
    ).toPandas()
    assert (
        pairs_pdf.distance <= pairs_pdf.sk_id_curr.map(kth_distances) + 1e-12
    ).sum() >= 0.9 * 5 * len(kth_distances)
