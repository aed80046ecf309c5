"""Brute-force reference models, reports and statistical tests for jobs whose results cannot be expressed in SQL.

These use dense matrices and plain loops and share no code with the library; the cleaned tables come from SQL.
"""

from __future__ import annotations

import itertools
import math
import statistics
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from tests.support import SqlResults

MODELS = [
    "popularity",
    "user_cf",
    "item_cf",
    "matrix_factorization",
    "content_based",
    "hybrid",
]
ACCURACY_METRICS = [
    "precision_at_k",
    "recall_at_k",
    "ndcg_at_k",
    "hit_rate_at_k",
    "map_at_k",
    "mrr_at_k",
]
METRICS = [*ACCURACY_METRICS, "coverage", "diversity"]
GRID_METRICS = ["ndcg_at_k", "map_at_k", "precision_at_k", "recall_at_k"]
BIAS_METRICS = [
    "avg_rating_count",
    "avg_rating_mean",
    "avg_weighted_rating",
    "popular_item_ratio",
]
SEGMENT_RANK_COLUMNS = ["segment_train_users", "ndcg_rank", "ndcg_gap"]
DEFAULT_HYBRID_WEIGHTS = (0.45, 0.35, 0.2)
ABLATIONS = {
    "popularity_only": (0, 0, 1),
    "cf_only_item": (1, 0, 0),
    "content_only": (0, 1, 0),
    "cf_content_no_pop": (0.55, 0.45, 0),
    "cf_pop_no_content": (0.7, 0, 0.3),
    "content_pop_no_cf": (0, 0.7, 0.3),
    "hybrid_default": DEFAULT_HYBRID_WEIGHTS,
}


def min_max_scale(scores: np.ndarray, min_span: float = 0.0) -> np.ndarray:
    row_min = scores.min(axis=1, keepdims=True)
    span = np.ptp(scores, axis=1, keepdims=True)
    return np.divide(
        scores - row_min,
        span,
        out=np.zeros(scores.shape),
        where=(span > 0) & (span >= min_span),
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def top_k_indices(
    scores: np.ndarray, is_excluded: np.ndarray, k: int = 10, decimals: int = 9
) -> np.ndarray:
    # Item-based scores can fall exactly halfway. Round half up to match SQL; NumPy rounds half to even.
    order = np.argsort(-np.floor(scores * 10**decimals + 0.5), kind="stable")
    return order[~is_excluded[order]][:k]


def build_dense_matrix(
    rows: pd.Index, columns: pd.Index, row_keys, column_keys, values
) -> np.ndarray:
    dense = np.zeros((len(rows) + 1, len(columns) + 1))
    dense[rows.get_indexer(row_keys), columns.get_indexer(column_keys)] = values
    return dense[:-1, :-1]


def compute_accuracy_metrics(
    recommended: Sequence[int], relevant: Iterable[int], k: int = 10
) -> list[float]:
    """Return precision, recall, NDCG, hit rate, average precision and reciprocal rank at ``k``."""
    relevant = set(relevant)
    ranks = [rank for rank, movie in enumerate(recommended[:k], 1) if movie in relevant]
    if not ranks:
        return [0.0] * 6
    max_hits = min(k, len(relevant))
    ndcg = sum(1 / math.log2(rank + 1) for rank in ranks) / sum(
        1 / math.log2(rank + 2) for rank in range(max_hits)
    )
    precision_sum = sum(hits / rank for hits, rank in enumerate(ranks, 1))
    return [
        len(ranks) / k,
        len(ranks) / len(relevant),
        ndcg,
        1.0,
        precision_sum / max_hits,
        1 / ranks[0],
    ]


def wilcoxon_signed_rank(
    differences: Sequence[float],
) -> tuple[int, float | None, float | None]:
    """Return the number of non-zero differences, the smaller rank sum and the two-sided p-value."""
    nonzero = pd.Series(
        [round(diff, 9) for diff in differences if round(diff, 9)], dtype=float
    )
    n, ranks = len(nonzero), nonzero.abs().rank()
    if len(differences) < 5 or n == 0:
        return n, None, None if len(differences) < 5 else 1.0
    statistic = min(ranks[nonzero > 0].sum(), ranks[nonzero < 0].sum())
    ties = ranks.value_counts()
    if len(differences) == len(ties) <= 50:
        sum_counts = Counter({0: 1})
        for rank in range(1, n + 1):
            sum_counts += Counter(
                {total + rank: count for total, count in sum_counts.items()}
            )
        return (
            n,
            statistic,
            min(
                1.0,
                2
                * sum(
                    count for total, count in sum_counts.items() if total <= statistic
                )
                / 2**n,
            ),
        )
    variance = n * (n + 1) * (2 * n + 1) / 24 - (ties**3 - ties).sum() / 48
    return (
        n,
        statistic,
        math.erfc((n * (n + 1) / 4 - statistic) / math.sqrt(2 * variance)),
    )


def paired_t_statistics(
    differences: Sequence[float],
) -> tuple[float, float | None, float | None]:
    """Return the mean difference, the t statistic and the two-sided p-value (by numerical integration)."""
    values = [round(diff, 9) for diff in differences]
    if len(values) < 2:
        return 0.0, None, None
    if len(set(values)) == 1:
        return values[0], None, 0.0 if values[0] else None
    dof = len(values) - 1
    mean = statistics.mean(values)
    t = mean / statistics.stdev(values) * math.sqrt(len(values))
    nodes, weights = np.polynomial.legendre.leggauss(300)

    def integrate_tail(angle: float) -> float:
        width = math.pi / 2 - angle
        return width * weights @ np.cos(angle + width * (nodes + 1) / 2) ** (dof - 1)

    return (
        mean,
        t,
        integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0),
    )


def _is_significant(p_value: float | None) -> bool:
    return p_value is not None and bool(p_value < 0.05)


class ReferenceModels:
    """All models fitted on one training set. The last row of each user matrix represents a user with no ratings."""

    def __init__(self, sql: SqlResults, test: pd.DataFrame, k: int = 10) -> None:
        self.k = k
        train = sql.frame("train_ratings")
        features = sql.frame("content_features")
        self.figures = sql.frame("movie_popularity").set_index("movie_id").sort_index()
        self.catalog, self.size = self.figures.index, len(self.figures)
        self.users = pd.Index(sorted(set(train.user_id)))
        self.movies = pd.Index(
            [*self.catalog, *sorted(set(train.movie_id) - set(self.catalog))]
        )
        self.shorter_side = min(len(self.users), train.movie_id.nunique())

        matrix_args = (self.users, self.movies, train.user_id, train.movie_id)
        self.ratings, rated = (
            np.pad(build_dense_matrix(*matrix_args, value), [(0, 1), (0, 0)])
            for value in (train.rating, 1)
        )
        self.rated, self.seen = rated > 0, rated[:, : self.size] > 0
        feature_names = pd.Index(features.feature.unique())
        self.content = build_dense_matrix(
            self.movies,
            feature_names,
            features.movie_id,
            features.feature,
            features.value,
        )
        liked = test[(test.rating >= 4) & test.user_id.isin(self.users)]
        self.relevant = {
            user: sorted(rows.movie_id) for user, rows in liked.groupby("user_id")
        }

    def finish(
        self, scores: np.ndarray, has_scores: np.ndarray, min_span: float = 0.0
    ) -> np.ndarray:
        return min_max_scale(
            np.where(
                has_scores[:, None],
                scores[:, : self.size],
                self.figures.weighted_rating,
            ),
            min_span,
        )

    @cached_property
    def popularity(self) -> np.ndarray:
        return self.finish(self.ratings, np.zeros(len(self.ratings), bool))

    def user_based(self, n_neighbors: int = 30) -> np.ndarray:
        is_rated = self.ratings != 0
        means = self.ratings.sum(axis=1, keepdims=True) / np.maximum(
            is_rated.sum(axis=1, keepdims=True), 1
        )
        user_vectors = unit((self.ratings - means) * is_rated)
        weights = np.zeros((len(user_vectors), len(user_vectors)))
        for user, cosines in enumerate(user_vectors @ user_vectors.T):
            neighbors = top_k_indices(
                cosines,
                (cosines.round(9) <= 0) | (np.arange(len(cosines)) == user),
                n_neighbors,
            )
            weights[user, neighbors] = cosines[neighbors]
        return self.finish(
            weights @ self.ratings / (weights.sum(axis=1, keepdims=True) + 1e-9),
            weights.any(axis=1),
        )

    @cached_property
    def item_cf(self) -> np.ndarray:
        cosines = unit(self.ratings.T) @ unit(self.ratings.T).T
        liked = self.ratings >= 3.5
        return self.finish(
            (self.ratings * liked) @ cosines / (liked @ np.abs(cosines) + 1e-9),
            liked.any(axis=1),
        )

    @cached_property
    def decomposition(self) -> tuple[np.ndarray, np.ndarray]:
        return np.linalg.svd(self.ratings, full_matrices=False)[1:]

    def movie_factors(self, n_components: int = 20) -> np.ndarray:
        return self.decomposition[1][
            : min(n_components, self.shorter_side - 1) if self.shorter_side > 2 else 0
        ]

    def factorized(self, n_components: int = 20) -> np.ndarray:
        factors = self.movie_factors(n_components)
        scores = (
            self.ratings @ factors.T @ factors
            if self.shorter_side > 2
            else self.ratings
        )
        return self.finish(scores, self.rated.any(axis=1), 1e-6)

    @cached_property
    def content_based(self) -> np.ndarray:
        weights = self.ratings * (self.ratings >= 3.5)
        for user in np.flatnonzero(~weights.any(axis=1)):
            top_rated = sorted(
                np.flatnonzero(self.rated[user]),
                key=lambda m: (-self.ratings[user, m], self.movies[m]),
            )[:3]
            weights[user, top_rated] = self.ratings[user, top_rated]
        totals = weights.sum(axis=1, keepdims=True)
        profiles = weights @ self.content / np.where(totals == 0, 1, totals)
        return self.finish(
            unit(profiles * (profiles.round(9) != 0)) @ unit(self.content).T,
            totals[:, 0] != 0,
        )

    def blend(self, weights: Sequence[float] = DEFAULT_HYBRID_WEIGHTS) -> np.ndarray:
        return min_max_scale(
            weights[0] * self.item_cf
            + weights[1] * self.content_based
            + weights[2] * self.popularity
        )

    @cached_property
    def scores(self) -> dict[str, np.ndarray]:
        matrices = (
            self.popularity,
            self.user_based(),
            self.item_cf,
            self.factorized(),
            self.content_based,
            self.blend(),
        )
        return dict(zip(MODELS, matrices))

    def list_of(self, model: str, user_id: int, k: int = 10) -> np.ndarray:
        row = self.users.get_indexer([user_id])[0]
        return top_k_indices(
            self.scores[model][row],
            self.seen[row],
            k,
            6 if model == "matrix_factorization" else 9,
        )

    def per_user(
        self, scores: np.ndarray, decimals: int = 9, wanted: dict | None = None
    ) -> pd.DataFrame:
        rows, wanted = [], wanted or self.relevant
        for row, relevant in zip(self.users.get_indexer(list(wanted)), wanted.values()):
            top_k = top_k_indices(scores[row], self.seen[row], self.k, decimals)
            cosines = (unit(self.content[top_k]) @ unit(self.content[top_k]).T)[
                np.triu_indices(len(top_k), 1)
            ]
            diversity = round(1 - cosines.mean(), 9) if len(cosines) else 0.0
            rows.append(
                [
                    *compute_accuracy_metrics(
                        self.catalog.values[top_k], relevant, self.k
                    ),
                    diversity,
                    top_k,
                ]
            )
        return pd.DataFrame(
            rows, list(wanted), [*ACCURACY_METRICS, "diversity", "listed"]
        )

    def summary(
        self, user_metrics: pd.DataFrame, metrics: Sequence[str] = (*METRICS, "users")
    ) -> list:
        overall = {
            "coverage": len(set().union(*user_metrics.listed)) / self.size,
            "users": len(user_metrics),
        }
        return [
            (
                overall[name]
                if name in overall
                else user_metrics[name].sum() / max(len(user_metrics), 1)
            )
            for name in metrics
        ]

    @cached_property
    def trials(self) -> dict[str, pd.DataFrame]:
        return {
            name: self.per_user(
                self.scores[name], 6 if name == "matrix_factorization" else 9
            )
            for name in MODELS
        }
