"""A log-bilinear trigram network (Mnih and Hinton 2007) trained by noise-contrastive estimation (Mnih and Teh 2012).

The predicted embedding is the sum of the two context embeddings, each multiplied by a position-specific matrix.
A symbol's logit is its log-frequency plus a bias plus the dot product of that prediction with its output embedding.
"""

import math
from dataclasses import dataclass

import numpy as np

from riskloom.llm.tasks import sizes_to_offsets, sigmoid

EMBEDDING_DIM = 16
NOISE_SAMPLES = 16
# Number of examples that share noise samples, which lets the noise terms be computed as matrix products.
GROUP_SIZE = 32
BATCH_SIZE = 2048
LEARNING_RATE = 0.08


def _parameter_shapes(n_symbols: int) -> list[tuple[int, ...]]:
    return [
        (n_symbols, EMBEDDING_DIM),
        (2, EMBEDDING_DIM, EMBEDDING_DIM),
        (n_symbols, EMBEDDING_DIM),
        (n_symbols,),
    ]


def _scatter_add_rows(
    rows: np.ndarray, indices: np.ndarray, n_embeddings: int
) -> np.ndarray:
    """Scatter-add ``rows`` at ``indices`` into a flattened table of ``n_embeddings`` embeddings."""
    flat_indices = indices.reshape(-1, 1) * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
    return np.bincount(flat_indices.ravel(), rows.ravel(), n_embeddings * EMBEDDING_DIM)


@dataclass
class Network:
    """A trainable network: symbol ``frequencies`` (also the noise distribution) and a flat vector of all weights.

    ``history`` is AdaGrad's accumulator of squared gradients. Trigram arrays have three rows: the two context
    symbols in text order, then the target symbol.
    """

    frequencies: np.ndarray
    weights: np.ndarray
    history: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, seed: int) -> "Network":
        """Initialise a network that predicts the unigram frequencies regardless of context."""
        n_params = sum(map(math.prod, _parameter_shapes(len(frequencies))))
        network = cls(
            frequencies, np.zeros(n_params, np.float32), np.ones(n_params, np.float32)
        )
        input_emb, position_weights, _, _ = network.layers()
        input_emb[:] = np.random.default_rng(seed).normal(0, 0.1, input_emb.shape)
        position_weights[:] = np.eye(EMBEDDING_DIM)
        return network

    def layers(self) -> list[np.ndarray]:
        """Return views of the weights: input embeddings, position matrices, output embeddings and biases."""
        shapes = _parameter_shapes(len(self.frequencies))
        parts = np.split(
            self.weights, sizes_to_offsets([math.prod(shape) for shape in shapes])[1:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def gradient(self, trigrams: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the noise-contrastive loss. Each row of ``noise`` is shared by one example group."""
        input_emb, position_weights, output_emb, biases = self.layers()
        contexts = trigrams[:2]
        targets = trigrams[2]
        n_symbols = len(biases)
        context_emb = input_emb.take(contexts, 0)
        target_emb = output_emb.take(targets, 0)
        noise_emb = output_emb.take(noise, 0)
        predictions = (context_emb @ position_weights).sum(axis=0)
        grouped = predictions.reshape(len(noise), -1, EMBEDDING_DIM)
        # The logit's log-frequency term cancels with the log-probability under the noise distribution.
        log_odds = math.log(noise.shape[1])
        target_errors = (
            sigmoid(
                np.einsum("nd,nd->n", predictions, target_emb)
                + biases[targets]
                - log_odds
            )[:, None]
            - 1
        )
        noise_errors = sigmoid(
            noise_emb @ grouped.swapaxes(1, 2) + (biases[noise] - log_odds)[:, :, None]
        )

        pred_grad = target_errors * target_emb + (
            noise_errors.swapaxes(1, 2) @ noise_emb
        ).reshape(-1, EMBEDDING_DIM)
        return np.concatenate(
            [
                _scatter_add_rows(
                    pred_grad @ position_weights.swapaxes(1, 2), contexts, n_symbols
                ),
                (context_emb.swapaxes(1, 2) @ pred_grad).ravel(),
                _scatter_add_rows(target_errors * predictions, targets, n_symbols)
                + _scatter_add_rows(noise_errors @ grouped, noise, n_symbols),
                np.bincount(targets, target_errors[:, 0], n_symbols)
                + np.bincount(
                    noise.ravel(), noise_errors.sum(axis=2).ravel(), n_symbols
                ),
            ],
            dtype=self.weights.dtype,
        )

    def train(self, trigrams: np.ndarray, rng: np.random.Generator) -> None:
        """Run one epoch of AdaGrad over the shuffled trigrams, repeating a few to pad the last group."""
        order = np.resize(
            rng.permutation(trigrams.shape[1]),
            -(-trigrams.shape[1] // GROUP_SIZE) * GROUP_SIZE,
        )
        noise = rng.choice(
            len(self.frequencies),
            (len(order) // GROUP_SIZE, NOISE_SAMPLES),
            p=self.frequencies,
        )
        for start in range(0, len(order), BATCH_SIZE):
            batch = trigrams.take(order[start : start + BATCH_SIZE], 1)
            gradient = self.gradient(
                batch, noise[start // GROUP_SIZE : (start + BATCH_SIZE) // GROUP_SIZE]
            )
            self.history += gradient * gradient
            self.weights -= LEARNING_RATE * gradient / np.sqrt(self.history)

    def normalised(self) -> "Predictor":
        """Return a predictor with the exact softmax normaliser precomputed for every context.

        A logit is a sum of one term per context symbol. Its exponential therefore factorises, and a single matrix
        product sums it over all symbols for all contexts at once.
        """
        input_emb, position_weights, output_emb, biases = self.layers()
        contributions = input_emb @ position_weights
        offsets = biases + np.log(self.frequencies)
        logits1 = contributions[0] @ output_emb.T + offsets
        logits2 = (contributions[1] @ output_emb.T).astype(np.float64)
        log_normalisers = np.log(
            np.exp(logits1, out=logits1) @ np.exp(logits2, out=logits2).T
        )
        return Predictor(
            contributions, output_emb, offsets, log_normalisers.astype(np.float32)
        )


@dataclass(frozen=True)
class Predictor:
    """A trained network with precomputed terms for inference."""

    contributions: np.ndarray
    outputs: np.ndarray
    offsets: np.ndarray
    normalisers: np.ndarray

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each trigram's target symbol, normalised over all symbols."""
        context1, context2, targets = trigrams
        predictions = self.contributions[0].take(context1, 0) + self.contributions[
            1
        ].take(context2, 0)
        dot_products = np.einsum("nd,nd->n", predictions, self.outputs.take(targets, 0))
        return (
            dot_products + self.offsets[targets] - self.normalisers[context1, context2]
        )
