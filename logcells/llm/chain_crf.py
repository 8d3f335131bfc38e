"""A binary linear-chain conditional random field (CRF) over concatenated sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from logcells.llm.optimize import minimize

# Clipping threshold for log odds: larger values don't change the probability and could overflow.
_MAX_EVIDENCE = 200.0


@dataclass(frozen=True)
class ChainCrf:
    """CRF log potentials: per-feature ``weights`` for label 1, and label-pair ``transitions``.

    In all methods, ``features`` holds feature indices with one row per template and one column per
    item, and ``is_first`` marks the first item of each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item."""
        return self._forward_backward(features, is_first)[0][:, 1].sum(0)

    def fitted(
        self,
        features: np.ndarray,
        is_first: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float,
    ) -> ChainCrf:
        """Fit a new model by MAP estimation, with a Gaussian prior centred on this model."""
        prior = np.append(self.weights, self.transitions)

        def unpack(params: np.ndarray) -> ChainCrf:
            return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

        def compute_counts(pair_probs: np.ndarray) -> np.ndarray:
            positive_probs = pair_probs[:, 1].sum(0)
            counts = sum(
                np.bincount(row, positive_probs, len(self.weights)) for row in features
            )
            return np.append(counts, pair_probs @ ~is_first)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            pair_probs, log_partition = unpack(params)._forward_backward(
                features, is_first
            )
            delta = params - prior
            loss = (
                log_partition
                - observed_counts @ params
                + l2_penalty / 2 * (delta @ delta)
            )
            return (
                loss,
                compute_counts(pair_probs) - observed_counts + l2_penalty * delta,
            )

        one_hot_pairs = np.zeros((2, 2, len(labels)))
        one_hot_pairs[np.roll(labels, 1), labels, np.arange(len(labels))] = 1
        observed_counts = compute_counts(one_hot_pairs)
        return unpack(minimize(objective, prior))

    def _forward_backward(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the pairwise marginals and the log partition function.

        The marginals are indexed by previous label, current label and item.
        """
        emissions = sum(self.weights[row] for row in features).clip(
            -_MAX_EVIDENCE, _MAX_EVIDENCE
        )
        # Ignore the previous label at the start of each sequence, so sequences stay independent.
        potentials = np.where(is_first, 1.0, np.exp(self.transitions)[:, :, None])
        potentials[:, 1] *= np.exp(emissions)

        uniform = np.full((2, 1), 0.5)
        forward = _prefix_products(potentials).sum(0)
        backward = _prefix_products(potentials.swapaxes(0, 1)[..., ::-1]).sum(0)[
            :, ::-1
        ]
        forward_scores = np.hstack([uniform, forward[:, :-1]])[:, None] * potentials
        pair_scores = forward_scores * np.hstack([backward[:, 1:], uniform])
        return _normalize(pair_scores), np.log(forward_scores.sum((0, 1))).sum()


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute normalized prefix products of 2 x 2 matrices; a recursive scan avoids a long loop."""
    products = _normalize(matrices)
    if products.shape[-1] > 1:
        odd = _prefix_products(_matmul(products[..., :-1:2], products[..., 1::2]))
        even_tail = products[..., 2::2]
        even_tail[:] = _normalize(_matmul(odd[..., : even_tail.shape[-1]], even_tail))
        products[..., 1::2] = odd
    return products


def _matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[:, :1] * right[0] + left[:, 1:] * right[1]


def _normalize(matrices: np.ndarray) -> np.ndarray:
    return matrices / matrices.sum((0, 1))
