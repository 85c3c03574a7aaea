"""A small network that classifies bags of feature vectors, trained on bag-level labels only.

Implements the gated attention pooling of Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance
Learning" (2018). Each instance is embedded, and the attention-weighted sum of each bag's embeddings is
classified. Bags are passed as one instance matrix plus bag offsets, and must not be empty.
"""

from typing import NamedTuple

import numpy as np

from closemark.llm import ragged

_CODE_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS, _BAGS_PER_STEP = 800, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.005, 0.1


class Activations(NamedTuple):
    inputs: np.ndarray
    codes: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """A gated attention classifier: input standardization statistics, and weights keyed by name."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
        steps: int = _STEPS,
    ) -> "GatedAttention":
        """Minimize bag-level log loss with AdamW on random mini-batches, decaying the learning rate to zero."""
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (instances.shape[1] + 1, _CODE_SIZE),
            "content": (_CODE_SIZE, _ATTENTION_SIZE),
            "gate": (_CODE_SIZE, _ATTENTION_SIZE),
            "attention": (_ATTENTION_SIZE,),
            "head": (_CODE_SIZE + 1,),
        }
        weights = {
            name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
            for name, shape in shapes.items()
        }
        model = cls(instances.mean(axis=0), instances.std(axis=0) + 0.05, weights)
        first_moments, second_moments = (
            {name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2)
        )
        for step in range(1, steps + 1):
            sampled_bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
            sizes = offsets[sampled_bags + 1] - offsets[sampled_bags]
            batch = instances[ragged.concat_ranges(offsets[sampled_bags], sizes)]
            for name, gradient in model.gradients(
                batch, ragged.lengths_to_offsets(sizes), labels[sampled_bags]
            ).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                update = (
                    first_moments[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
                )
                weights[name] -= (
                    _LEARNING_RATE
                    * (1 - step / steps)
                    * (update + _WEIGHT_DECAY * weights[name])
                )
        return model

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        weights = self.weights
        starts = offsets[:-1]
        bag_ids = ragged.parent_indices(np.diff(offsets))
        inputs = _add_bias_column((instances.astype(float) - self.center) / self.scale)
        embeddings = np.tanh(inputs @ weights["encoder"])
        content = np.tanh(embeddings @ weights["content"])
        gate = _sigmoid(embeddings @ weights["gate"])
        attention_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits - np.maximum.reduceat(attention_logits, starts)[bag_ids]
        )
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = _add_bias_column(
            np.add.reduceat(attention[:, None] * embeddings, starts)
        )
        return Activations(
            inputs,
            embeddings,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ weights["head"]),
        )

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean log loss, keyed by weight name."""
        weights = self.weights
        bag_ids = ragged.parent_indices(np.diff(offsets))
        inputs, embeddings, content, gate, attention, pooled, scores = self.forward(
            instances, offsets
        )
        grad_logits = (scores - labels) / len(labels)
        grad_embeddings = np.outer(
            attention * grad_logits[bag_ids], weights["head"][:-1]
        )
        grad_attention_logits = (
            grad_embeddings * (embeddings - pooled[bag_ids, :-1])
        ).sum(axis=1)
        grad_product = np.outer(grad_attention_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_embeddings += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": inputs.T @ (grad_embeddings * (1 - embeddings**2)),
            "content": embeddings.T @ grad_content,
            "gate": embeddings.T @ grad_gate,
            "attention": (content * gate).T @ grad_attention_logits,
            "head": pooled.T @ grad_logits,
        }


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
