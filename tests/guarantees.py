"""Invariant checks for jobs with no exact expected output: estimates, random shuffles and trained models.

Each public function validates the output of the job with the same name.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import unit

PAIR = ["user_id", "movie_id"]
# With fewer held-out rows than this, accuracy comparisons are dominated by noise.
MIN_TEST_ROWS = 1000


def _meets_pass_rate(outcomes, min_pass_rate: float) -> bool:
    return np.sum(outcomes) >= min_pass_rate * len(outcomes)
