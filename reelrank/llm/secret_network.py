"""A small character-level CNN in NumPy that classifies candidate strings as secret or non-secret.

The input is a fixed-width frame: left context, a window of the candidate, and right context. A convolution over the
character embeddings is max- and mean-pooled over each of the three segments and fed into one hidden layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BEFORE, INSIDE, AFTER = 24, 40, 8

Excerpt = tuple[str, str, str]  # (left context, candidate, right context)

_ALPHABET = 128
_EMBEDDING = 8
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 32
_FRAME_SLICES = (
    slice(0, BEFORE - 2),
    slice(BEFORE - 2, BEFORE + INSIDE - 2),
    slice(BEFORE + INSIDE - 2, None),
)
_BATCH_SIZE = 64
# A non-zero negative slope avoids dying ReLUs, where one large update stops a unit from ever learning again.
_LEAKY_RELU_SLOPE = 0.1
# The learning rate warms up to its peak over this fraction of the steps, then decays linearly to zero.
_PEAK_RATE, _WARM_UP = 0.01, 0.15


def encode_frames(excerpts: Sequence[Excerpt]) -> tuple[np.ndarray, np.ndarray]:
    """Return frames of character codes that fully cover each candidate, and the excerpt index of each frame."""
    frames, excerpt_indices = [], []
    for i, (before, value, after) in enumerate(excerpts):
        before = before[-BEFORE:].rjust(BEFORE, "\0")
        after = after[:AFTER].ljust(AFTER, "\0")
        last_start = max(len(value) - INSIDE, 0)
        for start in (*range(0, last_start, INSIDE), last_start):
            frames.append(
                before + value[start : start + INSIDE].ljust(INSIDE, "\0") + after
            )
            excerpt_indices.append(i)
    codes = np.minimum(
        np.frombuffer("".join(frames).encode("utf-32-le"), np.uint32), _ALPHABET - 1
    )
    return codes.astype(np.uint8).reshape(-1, BEFORE + INSIDE + AFTER), np.array(
        excerpt_indices, np.intp
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _leaky_relu(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, _LEAKY_RELU_SLOPE * values)


def _leaky_relu_backward(grad_output: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    return np.where(outputs > 0, grad_output, _LEAKY_RELU_SLOPE * grad_output)


@dataclass(frozen=True)
class CharacterNetwork:
    parameters: dict[str, np.ndarray]

    @staticmethod
    def untrained(rng: np.random.Generator) -> CharacterNetwork:
        layers = {
            "filter": (_KERNEL * _EMBEDDING, _FILTERS),
            "hidden": (6 * _FILTERS, _HIDDEN),
            "output": (_HIDDEN, 1),
        }
        parameters = {"embedding": rng.normal(0, 0.3, (_ALPHABET, _EMBEDDING))}
        # Initialise three dimensions as digit/lowercase/uppercase flags, which are hard to learn from few examples.
        for dim, is_in_class in enumerate((str.isdigit, str.islower, str.isupper)):
            parameters["embedding"][:, dim] = [
                is_in_class(chr(code)) for code in range(_ALPHABET)
            ]
        for name, shape in layers.items():
            parameters |= {
                name: rng.normal(0, (2 / shape[0]) ** 0.5, shape),
                f"{name}_bias": np.zeros(shape[1]),
            }
        return CharacterNetwork(
            {name: values.astype(np.float32) for name, values in parameters.items()}
        )

    @staticmethod
    def fit(
        excerpts: Sequence[Excerpt], labels: np.ndarray, epochs: int, seed: int = 0
    ) -> CharacterNetwork:
        """Minimise the log loss with Adam, using linear learning rate warm-up and decay."""
        rng = np.random.default_rng(seed)
        network = CharacterNetwork.untrained(rng)
        codes, excerpt_indices = encode_frames(excerpts)
        n_batches = max(len(codes) // _BATCH_SIZE, 1)
        batches = [
            batch
            for _ in range(epochs)
            for batch in np.array_split(rng.permutation(len(codes)), n_batches)
        ]
        exp_avg = dict.fromkeys(network.parameters, 0.0)
        exp_avg_sq = dict.fromkeys(network.parameters, 0.0)
        for step, batch in enumerate(batches, 1):
            progress = step / (len(batches) + 1)
            learning_rate = _PEAK_RATE * min(
                progress / _WARM_UP, (1 - progress) / (1 - _WARM_UP)
            )
            learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in network.gradients(
                codes[batch], labels[excerpt_indices[batch]]
            ).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                network.parameters[name] -= (
                    learning_rate * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
        return network

    def margins(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        """Return the uncalibrated log-odds that each candidate is a secret, taking the maximum over its frames."""
        codes, excerpt_indices = encode_frames(excerpts)
        margins = np.full(len(excerpts), -np.inf)
        for start in range(0, len(codes), 4 * _BATCH_SIZE):
            batch = slice(start, start + 4 * _BATCH_SIZE)
            np.maximum.at(
                margins,
                excerpt_indices[batch],
                self.activations(codes[batch])[-1][:, 0],
            )
        return margins

    def activations(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the convolution's input patches and each layer's output."""
        weights = self.parameters
        patches = weights["embedding"].take(
            sliding_window_view(codes, _KERNEL, axis=1), axis=0
        )
        patches = patches.reshape(-1, _KERNEL * _EMBEDDING)
        conv_out = _leaky_relu(
            patches @ weights["filter"] + weights["filter_bias"]
        ).reshape(len(codes), -1, _FILTERS)
        pooled = np.hstack(
            [
                pool(conv_out[:, part], axis=1)
                for part in _FRAME_SLICES
                for pool in (np.max, np.mean)
            ]
        )
        hidden = _leaky_relu(pooled @ weights["hidden"] + weights["hidden_bias"])
        return (
            patches,
            conv_out,
            pooled,
            hidden,
            hidden @ weights["output"] + weights["output_bias"],
        )

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagate the mean log loss and return the gradient for each parameter."""
        weights = self.parameters
        patches, conv_out, pooled, hidden, margins = self.activations(codes)
        grad_output = (sigmoid(margins) - labels[:, None]).astype(margins.dtype) / len(
            codes
        )
        grad_hidden = _leaky_relu_backward(grad_output @ weights["output"].T, hidden)
        grad_pooled = (grad_hidden @ weights["hidden"].T).reshape(
            len(codes), len(_FRAME_SLICES), 2, 1, _FILTERS
        )

        grad_conv = np.empty_like(conv_out)
        for i, part in enumerate(_FRAME_SLICES):
            values = conv_out[:, part]
            grad_part = grad_conv[:, part]
            grad_part[:] = grad_mean = grad_pooled[:, i, 1] / values.shape[1]
            np.put_along_axis(
                grad_part,
                values.argmax(axis=1)[:, None],
                grad_mean + grad_pooled[:, i, 0],
                axis=1,
            )
        grad_conv = _leaky_relu_backward(grad_conv, conv_out).reshape(-1, _FILTERS)

        char_codes = sliding_window_view(codes, _KERNEL, axis=1).ravel().astype(np.intp)
        grad_chars = (grad_conv @ weights["filter"].T).reshape(-1, _EMBEDDING)
        gradients = {
            "embedding": np.stack(
                [np.bincount(char_codes, grad, _ALPHABET) for grad in grad_chars.T], 1
            )
        }
        layers = {
            "filter": (patches, grad_conv),
            "hidden": (pooled, grad_hidden),
            "output": (hidden, grad_output),
        }
        for name, (inputs, grad) in layers.items():
            gradients |= {name: inputs.T @ grad, f"{name}_bias": grad.sum(axis=0)}
        return gradients
