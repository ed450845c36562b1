"""A skip-chain conditional random field (Sutton and McCallum, 2004) over the token graphs of a batch of texts.

Chain edges connect adjacent tokens, and skip edges connect mentions of the same word at any distance. Edges of the
same type share one table of potentials. Marginals are computed by loopy belief propagation (sum-product) with a fixed
number of sweeps, so a text's marginals do not depend on the other texts in its batch.
"""

from dataclasses import dataclass

import numpy as np

from tracklore.llm.arrays import HashLookup

NUM_SWEEPS = 6

_EPOCHS = 50
_LEARNING_RATE = 1.2
_PRIOR_PRECISION = 0.2
# Features that occur in fewer training texts are dropped as noise.
_MIN_FEATURE_TEXTS = 4


@dataclass(frozen=True)
class TokenGraph:
    """Each token's ``text`` index and hashed ``features`` (one row per template), plus the endpoints of each edge."""

    text: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


@dataclass(frozen=True)
class SkipChainModel:
    """Log potentials: ``weights`` indexed by label and known feature, ``chain`` and ``skip`` by endpoint labels."""

    known: HashLookup
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each token (columns)."""
        return self._propagate(graph, *self._active_features(graph))[0]

    @classmethod
    def fit(
        cls, graph: TokenGraph, labels: np.ndarray, num_labels: int
    ) -> "SkipChainModel":
        """Maximise the label likelihood under a Gaussian prior, using RMSProp and the approximate marginals."""
        _, unique_idx = np.unique(
            graph.features + graph.text.astype(np.uint64), return_index=True
        )
        features, doc_freqs = np.unique(
            graph.features.ravel()[unique_idx], return_counts=True
        )
        lookup = HashLookup(features[doc_freqs >= _MIN_FEATURE_TEXTS])
        model = cls(
            lookup,
            np.zeros((num_labels, len(lookup.known))),
            *np.zeros((2, num_labels, num_labels)),
        )

        one_hot, (token_idx, feature_ids) = np.eye(num_labels)[
            :, labels
        ], model._active_features(graph)
        params = (model.weights, model.chain, model.skip)
        squared_grads = [np.ones_like(param) for param in params]
        for learning_rate in np.linspace(_LEARNING_RATE, 0, _EPOCHS, endpoint=False):
            marginals, chain_pairs, skip_pairs = model._propagate(
                graph, token_idx, feature_ids
            )
            skip_gradient = (
                one_hot[:, graph.skip[0]] @ one_hot[:, graph.skip[1]].T - skip_pairs
            )
            gradients = (
                _sum_by(
                    feature_ids,
                    (one_hot - marginals).take(token_idx, axis=1),
                    len(lookup.known),
                ),
                one_hot[:, graph.chain[0]] @ one_hot[:, graph.chain[1]].T - chain_pairs,
                skip_gradient + skip_gradient.T,
            )
            for param, gradient, squared_grad in zip(params, gradients, squared_grads):
                gradient = gradient - _PRIOR_PRECISION * param
                squared_grad += gradient**2 - 0.1 * (squared_grad - 1)
                param += learning_rate * gradient / np.sqrt(squared_grad)
        return model

    def _active_features(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray]:
        positions, feature_ids = self.known.find(graph.features.ravel())
        return positions % max(1, len(graph.text)), feature_ids

    def _propagate(
        self, graph: TokenGraph, token_idx: np.ndarray, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the token marginals and the expected label-pair counts for chain and skip edges."""
        num_tokens = len(graph.text)
        unary_scores = _sum_by(
            token_idx, self.weights.take(feature_ids, axis=1), num_tokens
        )
        edge_sets = (_Edges(graph.chain, self.chain), _Edges(graph.skip, self.skip))
        beliefs = unary_scores
        for _ in range(NUM_SWEEPS):
            for edges in edge_sets:
                beliefs = beliefs + edges.pass_messages(beliefs)
        return _softmax(beliefs), *(
            edges.expected_pairs(beliefs) for edges in edge_sets
        )


class _Edges:
    """Edges of one type, with the latest log-space messages to both endpoints."""

    def __init__(self, endpoints: np.ndarray, log_potentials: np.ndarray):
        self._ends = endpoints
        self._table = np.exp(log_potentials)
        self._received = np.zeros((len(log_potentials), *endpoints.shape))

    def pass_messages(self, beliefs: np.ndarray) -> np.ndarray:
        """Update all messages and return the resulting change in the tokens' log beliefs."""
        source, target = self._without_this_edge(beliefs)
        messages = np.log(
            np.stack([self._table @ target, self._table.T @ source], axis=1)
        )
        delta, self._received = messages - self._received, messages
        return _sum_by(
            self._ends.ravel(), delta.reshape(len(beliefs), -1), beliefs.shape[1]
        )

    def expected_pairs(self, beliefs: np.ndarray) -> np.ndarray:
        source, target = self._without_this_edge(beliefs)
        return self._table * (
            (source / (source * (self._table @ target)).sum(axis=0)) @ target.T
        )

    def _without_this_edge(self, beliefs: np.ndarray) -> np.ndarray:
        return _softmax(beliefs.take(self._ends, axis=1) - self._received).swapaxes(
            0, 1
        )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    return np.stack([np.bincount(group_ids, row, num_groups) for row in values])
