"""Rounds of the boosting: few short jobs each, and one model however rows are dealt."""

from __future__ import annotations

import random

import numpy as np
import pytest

from emporium.models import huber


def test_leaf_values_are_medians_with_clipped_deviations():
    leaf, residuals, weights = (np.array(x) for x in ([2, 1, 2, 1, 2], [9.0, 1.0, 0.0, 1.0, 1.0], [1.0] * 5))
    # Node 2: the median is 1, and deviations from it are -1, 0 and, clipped, 2.
    assert huber._values(leaf, residuals, weights, 2.0, 3).tolist() == pytest.approx([0.0, 1.0, 1 + 1 / 3])
