"""A character-level bidirectional LSTM with CRF transitions, in NumPy.

Tag 0 is "outside"; kind `k` has the tags `2k + 1` (begins) and `2k + 2` (goes on). Arrays hold time
first and windows last, so that one step of many windows is a few operations on contiguous memory.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from ledger_audit.llm.arrays import lengths_to_offsets, row_and_position_indices
from ledger_audit.llm.pii_patterns import Span

# A window scores `STRIDE` characters and reads `MARGIN` more on each side, where it overlaps others.
STRIDE, MARGIN = 384, 32
# No transition earns more than this and ending a span costs no more, which keeps the search local.
MAX_TRANSITION = 1.0

_WINDOWS_AT_ONCE = 1024
_OUTSIDE_TAG = 0
# k, p, q, c and d of a minimax fit of x (k + (p x^2 + q) / (x^4 + c x^2 + d)) to tanh(x).
_TANH_COEFFICIENTS = (0.051092926, 6.341354, 76.262092, 34.865477, 80.388201)
# As arrays, since NumPy would convert plain numbers anew in every step.
_K, _P, _Q, _C, _D = (np.array(value, np.float32) for value in _TANH_COEFFICIENTS)
_HALF, _ONE, _MINUS_ONE = (np.array(value, np.float32) for value in (0.5, 1, -1))
# Symbols are ASCII, with all digits alike and one case, and one symbol for everything beyond it.
_BEYOND_ASCII, _PADDING = 128, ord("\n")
_SYMBOLS = np.frombuffer(
    bytes(range(_BEYOND_ASCII + 1))
    .lower()
    .translate(bytes.maketrans(b"123456789", b"0" * 9)),
    np.uint8,
)


@dataclass(frozen=True)
class Tagger:
    """The weights. `lstm` and `output` have one matrix for each reading direction.

    An LSTM matrix maps (state, embedding, 1) to the forget, input and output gates and the update.
    """

    kinds: tuple[str, ...]
    embedding: np.ndarray
    lstm: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, kinds: Sequence[str], hidden: int, chance: np.random.Generator
    ) -> "Tagger":
        """Random weights that tag nothing yet."""
        tags = 2 * len(kinds) + 1
        lstm = chance.normal(0, 0.3, (2, 4 * hidden, 2 * hidden + 1))
        lstm[:, :hidden, -1] = np.linspace(0, 3, hidden)
        weights = (
            chance.normal(0, 0.3, (hidden, len(_SYMBOLS))),
            lstm,
            chance.normal(0, 0.1, (2, tags, hidden)),
            np.eye(tags, 1) * 3,
            np.zeros((tags, tags)),
        )
        return cls(tuple(kinds), *(weight.astype(np.float32) for weight in weights))

    @classmethod
    def train(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        hidden: int = 8,
        steps: int = 600,
        batch: int = 32,
        rate: float = 0.04,
        seed: int = 0,
    ) -> "Tagger":
        """Fit, by Adam, to short texts with their spans. Without any span, it learns no kind."""
        chance = np.random.default_rng(seed)
        kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
        model = cls.untrained(kinds, hidden, chance)
        if not kinds:
            return model
        symbols = np.full(
            (max(len(text) for text, _ in examples), len(examples)), _PADDING
        )
        tags = np.full(symbols.shape, _OUTSIDE_TAG)
        for column, (text, spans) in enumerate(examples):
            symbols[: len(text), column] = _encode_chars(text)
            for kind, start, end in spans:
                tags[start:end, column] = 2 * kinds.index(kind) + 2
                tags[start, column] -= 1

        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in model.weights
        ]
        memory = np.zeros((2, 2, hidden, batch), np.float32)
        losses = np.full(len(examples), np.inf)
        for step in range(1, steps + 1):
            # Examples that went badly last time are drawn more often.
            urgency = np.minimum(losses, 3) + 0.3
            chosen = chance.choice(len(examples), batch, p=urgency / urgency.sum())
            # Most examples start where another ended, as they would in a long window.
            memory *= chance.random(batch) < 0.8
            losses[chosen], gradients = model.loss(
                symbols[:, chosen], tags[:, chosen], memory
            )
            norm = max(
                1.0, float(np.sqrt(sum((gradient**2).sum() for gradient in gradients)))
            )
            pace = (
                rate
                * min(1, 2 * (1 - step / steps))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, gradient, (mean, square) in zip(
                model.weights, gradients, moments
            ):
                mean += 0.1 * (gradient / norm - mean)
                square += 0.01 * ((gradient / norm) ** 2 - square)
                weight -= pace * mean / (np.sqrt(square) + 1e-6)
            exits = model.transitions[:, _OUTSIDE_TAG]
            exits.clip(min=-MAX_TRANSITION, out=exits)
            model.transitions.clip(max=MAX_TRANSITION, out=model.transitions)
        return model

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.lstm, self.output, self.bias, self.transitions

    def loss(
        self, symbols: np.ndarray, tags: np.ndarray, memory: np.ndarray | None = None
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """The loss on each window with known tags, and the gradient of their sum by `weights`.

        It is the CRF's negative log-likelihood plus that of each character on its own. The second
        part makes the scores of plain text clear enough to be settled without a search. `memory`
        holds the LSTM's first state and cell, by default 0, and is left with its last.
        """
        embedded = self.embedding[:, symbols].transpose(1, 0, 2)
        run = _LstmForwardPass(self.lstm, _stack_directions(embedded), memory)
        scores = _sum_directions(self.output @ run.states) + self.bias
        loss, d_scores, d_transitions = _tag_loss(scores, self.transitions, tags)

        d_each_way = _stack_directions(d_scores)
        d_output = (d_each_way @ run.states.swapaxes(2, 3)).sum(axis=0)
        d_lstm, d_inputs = run.backward(self.output.swapaxes(1, 2) @ d_each_way)
        d_embedded = (
            _sum_directions(d_inputs)
            .transpose(1, 0, 2)
            .reshape(len(self.embedding), -1)
        )
        d_embedding = np.array(
            [np.bincount(symbols.ravel(), d, len(_SYMBOLS)) for d in d_embedded]
        )
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        return loss, (d_embedding, d_lstm, d_output, d_bias, d_transitions)

    def find_spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """The spans on each text's best path of tags.

        Every character is read by the LSTM, in overlapping windows, and takes its scores from the
        window in whose middle it lies. The path is then chosen over the whole text, so windows
        cannot disagree and a span may cross any number of them.
        """
        found: list[list[Span]] = [[] for _ in texts]
        lengths = np.array([len(text) for text in texts], np.int64)
        if not self.kinds or not lengths.any():
            return found
        # Texts lie on one line, each from the start of a window and followed by padding.
        windows = -(-(lengths + MARGIN) // STRIDE)
        starts = lengths_to_offsets(windows) * STRIDE
        line = np.full(starts[-1] + 2 * MARGIN, _PADDING, np.uint8)
        for start, text in zip(starts + MARGIN, texts):
            line[start : start + len(text)] = _encode_chars(text)
        views = np.lib.stride_tricks.sliding_window_view(line, STRIDE + 2 * MARGIN)[
            ::STRIDE
        ]
        text_of_window, number = row_and_position_indices(windows)
        filled = lengths[text_of_window] - number * STRIDE

        places, scores = self._doubtful(views, filled)
        tags = viterbi_decode(
            scores, np.flatnonzero(np.diff(places, prepend=-2) > 1), self.transitions
        )

        places = places[tags != _OUTSIDE_TAG]
        tags = tags[tags != _OUTSIDE_TAG]
        kinds = (tags - 1) // 2
        goes_on = (np.diff(places, prepend=-2) == 1) & (np.diff(kinds, prepend=-1) == 0)
        begins = (tags % 2 == 1) | ~goes_on
        for kind, first, last in zip(
            kinds[begins], places[begins], places[np.roll(begins, -1)]
        ):
            text = text_of_window[first // STRIDE]
            span = int(first - starts[text]), int(last + 1 - starts[text])
            found[text].append((self.kinds[kind], *span))
        return found

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """The scores of the middle `STRIDE` symbols of each window, by place, tag and window."""
        hidden = self.output.shape[2]
        symbols = np.ascontiguousarray(windows.T, np.intp)
        scores = np.empty((STRIDE, len(self.bias), len(windows)), np.float32)
        scores[:] = self.bias
        for lstm, output, way in zip(_halved_gates(self.lstm), self.output, (1, -1)):
            inputs = np.zeros((lstm.shape[1], len(windows)), np.float32)
            inputs[-1] = 1
            state = inputs[:hidden]
            cell = np.zeros((hidden, len(windows)), np.float32)
            gates = np.empty((len(lstm), len(windows)), np.float32)
            target = scores[::way]
            for place, read in enumerate(symbols[::way][:-MARGIN], start=-MARGIN):
                self.embedding.take(read, axis=1, out=inputs[hidden:-1], mode="clip")
                _lstm_step(lstm, inputs, gates, cell, state, rational_tanh)
                if place >= 0:
                    target[place] += output @ state
        return scores

    def _doubtful(
        self, windows: np.ndarray, filled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The places, and their scores, where the best path may be anything but outside.

        If no stretch from a place onwards can beat outside, even with the best tag and transition
        at each step, then a span there would do better to end before it. So it needs no search.
        """
        moves = self.transitions
        best_way_in = (moves.max(axis=0) - moves[_OUTSIDE_TAG, _OUTSIDE_TAG])[1:, None]
        places, kept, ahead = [], [], 0.0
        for first in reversed(range(0, len(windows), _WINDOWS_AT_ONCE)):
            scores = self.scores(windows[first : first + _WINDOWS_AT_ONCE])
            lead = np.stack(
                [(step[1:] + best_way_in).max(axis=0) - step[0] for step in scores], 1
            )
            sums = np.cumsum(np.concatenate([[0.0, ahead], lead.ravel()[::-1]]))
            onwards = (sums[2:] - np.minimum.accumulate(sums)[1:-1])[::-1]
            ahead = max(onwards[0], 0.0)

            doubtful = np.flatnonzero(onwards + np.ptp(moves[:, _OUTSIDE_TAG]) >= 0)
            doubtful = doubtful[doubtful % STRIDE < filled[first + doubtful // STRIDE]]
            places.append(first * STRIDE + doubtful)
            kept.append(scores[doubtful % STRIDE, :, doubtful // STRIDE])
        return np.concatenate(places[::-1]), np.concatenate(kept[::-1])


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi decoding of stretches of rows of scores, side by side, each between outside tags."""
    lengths = np.diff(starts, append=len(scores))
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
    best = np.full((len(starts), len(transitions)), -np.inf)
    best[:, _OUTSIDE_TAG] = 0
    came_from = np.zeros(scores.shape, np.int16)
    for step, live in enumerate(running):
        at = starts[:live] + step
        paths = best[:live, :, None] + transitions
        came_from[at], best[:live] = (
            paths.argmax(axis=1),
            paths.max(axis=1) + scores[at],
        )
    tags = np.zeros(len(scores), np.int64)
    current = (best + transitions[:, _OUTSIDE_TAG]).argmax(axis=1)
    for step, live in reversed(list(enumerate(running))):
        at = starts[:live] + step
        tags[at] = current[:live]
        current[:live] = came_from[at, current[:live]]
    return tags


def rational_tanh(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """tanh to within 0.0001, by arithmetic alone. NumPy's own would take most of a scan's time."""
    ratio = np.square(values)
    below = ratio + _C
    below *= ratio
    below += _D
    ratio *= _P
    ratio += _Q
    ratio /= below
    ratio += _K
    ratio *= values
    return ratio.clip(_MINUS_ONE, _ONE, out=out)


def _encode_chars(text: str) -> np.ndarray:
    return _SYMBOLS.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def _stack_directions(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


def _sum_directions(both_ways: np.ndarray) -> np.ndarray:
    return both_ways[:, 0] + both_ways[::-1, 1]


def _halved_gates(lstm: np.ndarray) -> np.ndarray:
    """The logistic function is `tanh(x / 2) / 2 + 1 / 2`, so one tanh can serve all four parts."""
    halved = lstm.copy()
    halved[:, : 3 * lstm.shape[1] // 4] /= 2
    return halved


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    size = gates.shape[-2] // 4
    return [gates[..., at : at + size, :] for at in range(0, 4 * size, size)]


def _lstm_step(
    halved: np.ndarray,
    inputs: np.ndarray,
    gates: np.ndarray,
    cell: np.ndarray,
    state: np.ndarray,
    tanh: Callable[..., np.ndarray] = np.tanh,
) -> None:
    """Read `inputs`: fill `gates` and `state`, and update `cell`."""
    tanh(np.matmul(halved, inputs, out=gates), out=gates)
    logistic = gates[..., : 3 * cell.shape[-2], :]
    logistic *= _HALF
    logistic += _HALF
    forget, admit, show, update = _split_gates(gates)
    cell *= forget
    cell += np.multiply(admit, update, out=state)
    tanh(cell, out=state)
    state *= show


class _LstmForwardPass:
    """A pass over inputs, by time, direction, feature and window, kept for backpropagation."""

    def __init__(
        self, lstm: np.ndarray, embedded: np.ndarray, memory: np.ndarray | None
    ):
        steps, ways, _, windows = embedded.shape
        self.lstm, self.hidden = lstm, lstm.shape[1] // 4
        self.inputs = np.zeros((steps + 1, ways, lstm.shape[2], windows), lstm.dtype)
        self.inputs[:-1, :, self.hidden : -1], self.inputs[:, :, -1] = embedded, 1
        self.states = self.inputs[1:, :, : self.hidden]
        self.gates = np.empty((steps, ways, lstm.shape[1], windows), lstm.dtype)
        self.cells = np.zeros((steps + 1, ways, self.hidden, windows), lstm.dtype)
        memory = np.zeros_like(self.cells[:2]) if memory is None else memory
        self.inputs[0, :, : self.hidden], self.cells[0] = memory
        halved = _halved_gates(lstm)
        for t in range(steps):
            self.cells[t + 1] = self.cells[t]
            _lstm_step(
                halved, self.inputs[t], self.gates[t], self.cells[t + 1], self.states[t]
            )
        memory[:] = self.states[-1], self.cells[-1]

    def backward(self, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gradients of the matrices and of the embedded inputs."""
        forget, admit, show, update = _split_gates(self.gates)
        squashed = np.tanh(self.cells[1:])
        state_by_cell = show * (1 - squashed**2)
        slopes = (
            self.cells[:-1] * forget * (1 - forget),
            update * admit * (1 - admit),
            squashed * show * (1 - show),
            admit * (1 - update**2),
        )
        d_gates = np.concatenate(slopes, axis=2)
        transposed = self.lstm.swapaxes(1, 2).copy()
        d_state = d_cell = 0
        for t in reversed(range(len(d_gates))):
            d_state = d_state + d_states[t]
            d_cell = d_cell + d_state * state_by_cell[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_state = transposed[:, : self.hidden] @ d_gates[t]
            d_cell = d_cell * forget[t]
        d_lstm = (d_gates @ self.inputs[:-1].swapaxes(2, 3)).sum(axis=0)
        return d_lstm, transposed[:, self.hidden : -1] @ d_gates


def _tag_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The losses, by the scaled forward-backward algorithm, and the gradients for both inputs."""
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    odds /= odds.sum(axis=1, keepdims=True)
    # One more step at either end, which can only be outside.
    edge = np.broadcast_to(
        np.eye(len(transitions), 1, dtype=odds.dtype), odds[:1].shape
    )
    chain = np.concatenate([edge, odds, edge])
    truth = np.concatenate(
        [edge, tags[:, None] == np.arange(len(transitions))[:, None], edge]
    )

    moves = np.exp(transitions)
    forward = chain.copy()
    ahead = chain.copy()
    scale = np.ones_like(chain[:, 0])
    backward = np.ones_like(chain)
    for t in range(1, len(chain)):
        forward[t] *= moves.T @ forward[t - 1]
        scale[t] = forward[t].sum(axis=0)
        forward[t] /= scale[t]
    ahead /= scale[:, None]
    for t in reversed(range(1, len(chain))):
        ahead[t] *= backward[t]
        np.matmul(moves, ahead[t], out=backward[t - 1])

    true_moves = np.tensordot(truth[:-1], truth[1:], axes=([0, 2], [0, 2]))
    expected_moves = moves * np.tensordot(
        forward[:-1], ahead[1:], axes=([0, 2], [0, 2])
    )
    path = truth.argmax(axis=1)
    own_losses = -np.log((chain * truth).sum(axis=1))
    losses = (np.log(scale) + 2 * own_losses).sum(0) - transitions[
        path[:-1], path[1:]
    ].sum(0)
    return (
        losses,
        (forward * backward + chain - 2 * truth)[1:-1],
        expected_moves - true_moves,
    )
