from dataclasses import replace

import numpy as np
import pytest
from meterflow.ml.search import SEARCH_BOUNDS, SearchPlan, search
from meterflow.ml.settings import TreeSettings
from meterflow.ml.surrogate import posterior
from tests.made_up import collect_sorted

SHORT_PLAN = SearchPlan(
    bounds={**SEARCH_BOUNDS, "max_depth": (5, 6), "min_child_weight": (5, 20)},
    guided_trials=1,
)


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("tuning")


def test_surrogate_uncertainty_is_low_only_at_observed_points():
    observed_points = np.array([[0.1], [0.2], [0.3]])
    scores = np.array([3.0, 1.0, 2.0])
    mean, std = posterior(observed_points, scores, np.array([*observed_points, [1.0]]))
    np.testing.assert_allclose(mean[:3], scores, atol=1e-3)
    assert std[:3].max() < 0.01 < 0.5 < std[3]


def test_surrogate_encodes_num_leaves_only_as_effective_depth():
    tree_sizes = [(1030, 11), (1280, 11), (1280, 10), (1000, 11)]
    points = SearchPlan().as_points(
        [
            TreeSettings(num_leaves=leaves, max_depth=depth)
            for leaves, depth in tree_sizes
        ]
    )
    assert list(points[:, 0]) == [1, 1, 0, 0] and (points[:, 1:] == points[0, 1:]).all()
