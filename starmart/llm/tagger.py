"""A character-level bidirectional LSTM-CRF, with training and inference in NumPy.

The architecture follows Huang, Xu and Yu, "Bidirectional LSTM-CRF Models for Sequence Tagging"
(2015). Tags use the BIO scheme: tag 0 is outside any span, and each kind has a begin and an inside
tag. Arrays batch windows along the last axis, so each time step is a few dense operations.

Texts are scored in overlapping windows, and each character takes its scores from the window that
gives it the most context. Viterbi decoding then runs over the whole text, so spans may cross
window boundaries and windows cannot produce conflicting tags.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.workers import chunk_by_size

EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12

# Each window has a core, whose scores are used, and a context margin on either side.
CORE_CHARS = 320
MARGIN_CHARS = 32
TRAINING_CHARS = 80

# About a million characters are decoded at a time. Longer texts are split into sections whose
# overlap far exceeds any span's length; a span is assigned to the section in which it starts.
_SECTION_CHARS = 4096 * CORE_CHARS
_SECTION_OVERLAP = 16 * CORE_CHARS
_INFERENCE_BATCH_SIZE = 1024
_CERTAINTY = 1e4

# Character classes in the input vocabulary. The first also encodes padding, the last unknowns.
_ALPHABET = (
    *("\n\r", " \t", string.digits, "aA", "dD", "oO", "tT", "bcefBCEF", "g"),
    *(".", ",", "-", "_%", "+", "@", ":", "/", "([{", ")]}", "="),
)

Weights = dict[str, np.ndarray]


class Span(NamedTuple):
    """A labelled text range, in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@cache
def _get_symbol_table() -> np.ndarray:
    is_letter = [chr(code).isalpha() for code in range(2**16)]
    table = np.where(is_letter, _ALPHABET.index("g"), len(_ALPHABET) - 1).astype(
        np.uint8
    )
    for symbol, characters in enumerate(_ALPHABET):
        table[list(characters.encode())] = symbol
    return table


def _encode_text(text: str) -> np.ndarray:
    return _get_symbol_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def _compute_emissions(
    weights: Weights, symbols: np.ndarray, activations: list | None = None
) -> np.ndarray:
    """Compute scores of shape (time, tag, window), optionally saving ``activations`` for backprop."""
    length, n_windows = symbols.shape
    w_gates = weights["recurrence"]
    w_output = weights["output"]
    _, n_tags, hidden_size = w_output.shape
    embedded = weights["embedding"].take(symbols, axis=1)
    scores = np.empty((length, n_tags, n_windows), w_output.dtype)
    scores[:] = weights["bias"][:, None]

    # Run both directions together. Inputs are the previous hidden state, embedding and a bias of 1.
    inputs = np.ones((2, w_gates.shape[2], n_windows), w_output.dtype)
    hidden = inputs[:, :hidden_size]
    cell = np.zeros((2, hidden_size, n_windows), w_output.dtype)
    hidden[:] = 0
    for t in range(length):
        inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
            embedded[:, t],
            embedded[:, ~t],
        )
        prev_state = None if activations is None else (inputs.copy(), cell.copy())
        gates = w_gates @ inputs
        np.tanh(gates, out=gates)
        sigmoids = gates[:, hidden_size:]
        sigmoids *= 0.5
        sigmoids += 0.5
        candidate, in_gate, forget_gate, out_gate = gates.reshape(
            2, 4, hidden_size, n_windows
        ).swapaxes(0, 1)
        cell *= forget_gate
        cell += in_gate * candidate
        cell_tanh = np.tanh(cell)
        np.multiply(out_gate, cell_tanh, out=hidden)
        forward, backward = w_output @ hidden
        scores[t] += forward
        scores[~t] += backward
        if activations is not None:
            activations.append(
                (*prev_state, candidate, in_gate, forget_gate, out_gate, cell_tanh)
            )
    return scores


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the tags' negative log-likelihood and its gradients w.r.t. scores and transitions."""
    scores = scores - scores.max(axis=1, keepdims=True)
    likelihood = np.exp(scores, dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    forward = likelihood.copy()
    backward = np.ones_like(likelihood)
    scale = np.empty_like(likelihood[:, :1])
    for t in range(len(scores)):
        if t:
            forward[t] *= exp_trans.T @ forward[t - 1]
        scale[t] = forward[t].sum(axis=0)
        forward[t] /= scale[t]
    likelihood /= scale
    for t in range(len(scores) - 1, 0, -1):
        backward[t - 1] = exp_trans @ (likelihood[t] * backward[t])

    def count_pairs(source: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (source[:-1] @ target[1:].swapaxes(1, 2)).sum(axis=0)

    one_hot_tags = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(
        scores.dtype
    )
    true_pairs = count_pairs(one_hot_tags, one_hot_tags)
    loss = (
        np.log(scale).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * true_pairs).sum()
    )
    grad_scores = (forward * backward - one_hot_tags).astype(scores.dtype)
    return (
        loss,
        grad_scores,
        exp_trans * count_pairs(forward, likelihood * backward) - true_pairs,
    )


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the CRF loss for a batch of windows and backpropagate it through time."""
    activations: list = []
    scores = _compute_emissions(weights, symbols, activations)
    loss, grad_scores, grad_transitions = _crf_loss(
        scores, weights["transitions"], tags
    )
    gradients = {name: np.zeros_like(value) for name, value in weights.items()}
    gradients["transitions"] += grad_transitions
    gradients["bias"] += grad_scores.sum(axis=(0, 2))

    hidden_size = weights["output"].shape[2]
    grad_outputs = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_embedded = np.zeros((len(weights["embedding"]), *symbols.shape), scores.dtype)
    grad_hidden = grad_cell = 0
    for t in reversed(range(len(activations))):
        inputs, prev_cell, candidate, in_gate, forget_gate, out_gate, cell_tanh = (
            activations[t]
        )
        gradients["output"] += grad_outputs[t] @ (out_gate * cell_tanh).mT
        grad_hidden = grad_hidden + weights["output"].mT @ grad_outputs[t]
        grad_cell = grad_cell + grad_hidden * out_gate * (1 - cell_tanh**2)
        per_gate_grads = (
            grad_cell * in_gate * (1 - candidate**2),
            2 * grad_cell * candidate * in_gate * (1 - in_gate),
            2 * grad_cell * prev_cell * forget_gate * (1 - forget_gate),
            2 * grad_hidden * cell_tanh * out_gate * (1 - out_gate),
        )
        grad_gates = np.concatenate(per_gate_grads, axis=1)
        gradients["recurrence"] += grad_gates @ inputs.mT
        grad_inputs = weights["recurrence"].mT @ grad_gates
        grad_embedded[:, t] += grad_inputs[0, hidden_size:-1]
        grad_embedded[:, ~t] += grad_inputs[1, hidden_size:-1]
        grad_hidden = grad_inputs[:, :hidden_size]
        grad_cell = grad_cell * forget_gate
    one_hot = np.eye(len(_ALPHABET), dtype=scores.dtype)[symbols]
    gradients["embedding"] += np.tensordot(grad_embedded, one_hot)
    return loss, gradients


def _find_candidate_ranges(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each range that may contain a span.

    A run of nonzero tags is on the best path only if it scores at least as high as all zeros. A
    position is therefore guaranteed to be 0 unless some interval around it can reach that score.
    """
    relative_trans = transitions - transitions[0, 0]

    def compute_max_gain(incoming_scores: np.ndarray) -> np.ndarray:
        max_scores = np.full_like(scores[0], -np.inf)
        buffer = np.empty_like(scores[0])
        for tag_scores, transition_score in zip(scores[1:], incoming_scores[1:]):
            np.maximum(
                max_scores,
                np.add(tag_scores, transition_score, out=buffer),
                out=max_scores,
            )
        return max_scores - scores[0]

    cumulative_gain = np.cumsum(
        compute_max_gain(relative_trans[1:].max(axis=0)), dtype=np.float64
    )
    best_start = np.maximum.accumulate(
        compute_max_gain(relative_trans[0]) - cumulative_gain
    )
    best_end = np.maximum.accumulate(cumulative_gain[::-1])[::-1]
    is_candidate = best_start + best_end >= -relative_trans[1:, 0].max()
    is_candidate[-1] = False
    return np.flatnonzero(np.diff(is_candidate, prepend=False)).reshape(-1, 2)


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path for (tag, position) scores, starting after and ending on tag 0.

    Ranges separated by positions known to be 0 are independent, so they are decoded as a batch.
    """
    ranges = _find_candidate_ranges(scores, transitions)
    starts, ends = ranges[np.argsort(ranges[:, 0] - ranges[:, 1])].T
    steps = np.arange((ends - starts).max(initial=0) + 1)
    n_active = (starts - ends).searchsorted(-steps, "right")

    trellis = [transitions[0][:, None] + scores[:, starts]]
    for step in steps[1:]:
        path_scores = trellis[-1][:, None, : n_active[step]] + transitions[:, :, None]
        best_scores = (
            path_scores.max(axis=0) + scores[:, starts[: n_active[step]] + step]
        )
        trellis.append(best_scores - best_scores[0])

    tags = np.zeros(scores.shape[1], np.uint8)
    for step in steps[:0:-1]:
        positions = starts[: n_active[step]] + step
        path_scores = (
            trellis[step - 1][:, : n_active[step]] + transitions[:, tags[positions]]
        )
        tags[positions - 1] = path_scores.argmax(axis=0)
    return tags


@dataclass(frozen=True)
class Tagger:
    """A trained sequence tagger with a few thousand parameters."""

    kinds: tuple[str, ...]
    weights: Weights

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text, independently of the other texts in the batch."""
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        sections = [
            (spans, text, start)
            for spans, text in zip(spans_by_text, texts)
            for start in range(0, len(text), _SECTION_CHARS)
        ]
        sizes = [
            min(len(text) - start, _SECTION_CHARS) + CORE_CHARS
            for _, text, start in sections
        ]
        for chunk_slice in chunk_by_size(np.array(sizes), _SECTION_CHARS):
            section_texts = [
                text[
                    max(start - _SECTION_OVERLAP, 0) : start
                    + _SECTION_CHARS
                    + _SECTION_OVERLAP
                ]
                for _, text, start in sections[chunk_slice]
            ]
            for index, (kind, span_start, span_end) in self._decode(section_texts):
                spans, _, start = sections[chunk_slice.start + index]
                offset = max(start - _SECTION_OVERLAP, 0)
                if start <= span_start + offset < start + _SECTION_CHARS:
                    spans.append(Span(kind, span_start + offset, span_end + offset))
        return spans_by_text

    def _decode(self, texts: Sequence[str]) -> Iterator[tuple[int, Span]]:
        """Yield (text index, span) pairs. Each text is padded to a multiple of ``CORE_CHARS``."""
        sizes = [
            -(-(len(text) + MARGIN_CHARS) // CORE_CHARS) * CORE_CHARS for text in texts
        ]
        offsets = np.cumsum([0, *sizes])
        padded = "".join(text.ljust(size, "\n") for text, size in zip(texts, sizes))
        scores = self._scores(_encode_text(padded), offsets[1:])
        for text, start, end in zip(texts, offsets, offsets[1:]):
            scores[0, start + len(text) : end] = _CERTAINTY

        for kind, start, end in self._spans(
            viterbi_decode(scores, self.weights["transitions"])
        ):
            index = offsets.searchsorted(start, "right") - 1
            yield index, Span(
                kind, int(start - offsets[index]), int(end - offsets[index])
            )

    def _scores(self, symbols: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        """Compute (tag, position) scores, masking the next text out of each text's last window."""
        width = CORE_CHARS + 2 * MARGIN_CHARS
        windows = sliding_window_view(np.pad(symbols, MARGIN_CHARS), width)[
            ::CORE_CHARS
        ].copy()
        windows[text_ends // CORE_CHARS - 1, -MARGIN_CHARS:] = 0
        scores = np.empty(
            (len(self.weights["bias"]), len(windows), CORE_CHARS), np.float32
        )
        for batch in np.array_split(
            np.arange(len(windows)), -(-len(windows) // _INFERENCE_BATCH_SIZE)
        ):
            core_scores = _compute_emissions(self.weights, windows[batch].T)[
                MARGIN_CHARS:-MARGIN_CHARS
            ]
            for tag, tag_scores in enumerate(scores):
                tag_scores[batch[0] : batch[-1] + 1] = core_scores[:, tag].T
        return scores.reshape(len(scores), -1)

    def _spans(self, tags: np.ndarray) -> Iterator[Span]:
        kind_ids = (tags + 1) // 2
        boundaries = np.flatnonzero(
            (tags % 2 == 1) | (np.diff(kind_ids, prepend=np.uint8(0)) != 0)
        )
        for start, end in zip(boundaries, boundaries[1:]):
            if kind_ids[start]:
                yield Span(self.kinds[kind_ids[start] - 1], start, end)


def init_weights(n_tags: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights, with positive biases for the forget gate and for tag 0."""
    shape = 2, 4 * HIDDEN_SIZE, HIDDEN_SIZE + EMBEDDING_SIZE + 1
    weights = {
        "embedding": rng.normal(size=(EMBEDDING_SIZE, len(_ALPHABET))),
        "recurrence": rng.normal(scale=0.15, size=shape),
        "output": rng.normal(scale=0.2, size=(2, n_tags, HIDDEN_SIZE)),
        "bias": 2.0 * (np.arange(n_tags) == 0),
        "transitions": np.zeros((n_tags, n_tags)),
    }
    weights["recurrence"][:, 2 * HIDDEN_SIZE : 3 * HIDDEN_SIZE, -1] = 1
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _build_training_windows(
    examples: Sequence[tuple[str, Sequence[Span]]], kinds: Sequence[str]
) -> np.ndarray:
    """Build (time, window) arrays of symbols and tags; long examples yield overlapping windows.

    Examples are left-padded by varying amounts, since texts are also left-padded at inference.
    """
    windows = []
    stride = TRAINING_CHARS - MARGIN_CHARS
    for index, (text, spans) in enumerate(examples):
        symbols_and_tags = np.zeros((2, len(text)), np.uint8)
        symbols_and_tags[0] = _encode_text(text)
        for kind, start, end in spans:
            symbols_and_tags[1, start:end] = 2 * kinds.index(kind) + 2
            symbols_and_tags[1, start] = 2 * kinds.index(kind) + 1
        left_pad = index % MARGIN_CHARS
        padded = np.zeros((2, left_pad + len(text) + TRAINING_CHARS), np.uint8)
        padded[:, left_pad : left_pad + len(text)] = symbols_and_tags
        starts = range(0, max(left_pad + len(text) - MARGIN_CHARS, 1), stride)
        windows += (padded[:, start : start + TRAINING_CHARS] for start in starts)
    return np.stack(windows, axis=2)


def train(
    examples: Sequence[tuple[str, Sequence[Span]]],
    steps: int = 800,
    batch_size: int = 48,
    learning_rate: float = 0.025,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on texts with labelled spans, using Adam with learning rate decay to zero."""
    kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
    if not kinds:
        raise ValueError("The examples have no labelled span")
    rng = np.random.default_rng(seed)
    windows = _build_training_windows(examples, kinds)
    weights = init_weights(2 * len(kinds) + 1, rng)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch = windows[:, :, rng.integers(windows.shape[2], size=batch_size)]
        _, gradients = loss_and_gradients(weights, *batch)
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
        step_size = learning_rate * min(1, 2 * (1 - step / steps))
        for name, gradient in gradients.items():
            clipped = gradient / max(grad_norm, batch_size)
            first_moment[name] += 0.1 * (clipped - first_moment[name])
            second_moment[name] += 0.01 * (clipped**2 - second_moment[name])
            denominator = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= (
                step_size * first_moment[name] / (1 - 0.9**step) / denominator
            )
    return Tagger(kinds, weights)
