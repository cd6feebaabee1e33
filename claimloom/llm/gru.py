"""A gated recurrent network with a class-factored softmax, as it runs inside a task.

The network reads and predicts *units*, which are numbered by falling frequency and grouped into
classes of consecutive numbers. The chance of a unit is that of its class times that of the unit
within the class, so a prediction costs about two square roots of the vocabulary's size. Documents
are runs of units that each close with the end unit.

States have a row per token and each gate has a matrix of its own, so that lookups move whole rows
and arithmetic runs in place over unbroken memory. Logits have a column per token, which keeps
numpy's inner loops long. Working arrays are kept from one window to the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from claimloom.llm.ragged import lengths_to_offsets, iter_row_slices

_SCORED_TOKENS = 2**15
_SCORED_LANES = 2**9
# Logits and parameters are worked on in blocks of this many values, which stay in the CPU's cache.
_BLOCK = 3 * 2**14
_CACHE_LINE = 64
# Sums of exponentials between these bounds are far from the limits of single precision.
_LEAST_TOTAL, _GREATEST_TOTAL = 1e-20, 1e30
# The decay rates of Adam's two moving averages.
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.99


class Weights(NamedTuple):
    """Views of one parameter vector. Gates are in the order update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    class_biases: np.ndarray
    units: np.ndarray
    unit_biases: np.ndarray


@dataclass(frozen=True)
class Network:
    """The shape of a network. Its parameters are one vector, so that tasks can average them.

    Attributes:
        class_bounds: The first unit of each class, followed by the number of units.
        end_unit: The unit that closes a document. It is also the input before a document's first.
        width: The size of the state.
    """

    class_bounds: np.ndarray
    end_unit: int
    width: int

    def initial_parameters(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Small random weights, with biases that predict each unit by its count."""
        random = np.random.default_rng(seed)
        size = sum(np.prod(shape) for shape in self._shapes())
        parameters = random.normal(0, 0.05, size).astype(np.float32)
        weights = self.view(parameters)
        # Update gates start at different degrees of closure, for memories of different lengths.
        weights.inputs[:, : self.width] += np.linspace(2, -3, self.width)
        weights.class_biases[:, 0] = np.log(
            np.add.reduceat(counts, self.class_bounds[:-1])
        )
        weights.unit_biases[:, 0] = np.log(counts)
        return parameters

    def view(self, parameters: np.ndarray) -> Weights:
        """The matrices within a vector of parameters or of their gradients."""
        shapes = self._shapes()
        bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return Weights(
            *(parameters[a:b].reshape(shape) for (a, b), shape in zip(bounds, shapes))
        )

    def log_likelihoods(
        self, parameters: np.ndarray, units: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """The natural log of each document's probability.

        Documents of similar length advance side by side. Each starts from a zero state, which is
        carried from window to window up to its end.
        """
        weights = self.view(parameters)
        by_length = np.argsort(-np.diff(offsets), kind="stable")
        memory = BufferPool(parameters.dtype)
        totals = np.zeros(len(by_length))
        cell = _GruCell(weights, memory)
        for first in range(0, len(by_length), _SCORED_LANES):
            documents = by_length[first:][:_SCORED_LANES]
            starts = offsets[documents]
            stops = offsets[documents + 1]
            for lanes, states, targets in cell.read(units, starts, stops - starts):
                logs, places = self._predict(weights, states, targets, memory)
                np.add.at(totals, documents.take(lanes), logs.take(places))
        return totals

    def backpropagate(
        self,
        parameters: np.ndarray,
        window: np.ndarray,
        state: np.ndarray,
        memory: BufferPool | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the summed loss over a window, and the state after it.

        Args:
            window: A row per step and a column per lane. Each row predicts the next.
            state: The state before the window, a column per lane. No gradient flows into it.
            memory: Where to work. The gradient lies there too, until the memory's next use.
        """
        memory = memory or BufferPool(parameters.dtype)
        read = window[:-1]
        gradient, (steps, lanes) = memory.array("gradient", len(parameters)), read.shape
        weights = self.view(parameters)
        slopes = self.view(gradient)
        cell = _GruCell(weights, memory)
        ends = [row.nonzero() for row in read == self.end_unit]
        states = memory.array("states", steps + 1, lanes, self.width)
        traces = memory.array("traces", steps, _GruCell.TRACED, lanes, self.width)
        by_inputs = memory.array("by inputs", steps * lanes + 1, 3 * self.width)
        states[0] = state.T
        with np.errstate(over="ignore"):
            for step, (rows, before, ended) in enumerate(
                zip(_gate_rows(read), states, ends)
            ):
                # A document's last state predicts its end, but the next document starts from zero.
                last, before[ended] = before[ended], 0
                cell.advance(rows, before, traces[step], states[step + 1])
                before[ended] = last
        predicting = states[1:].reshape(-1, self.width)
        targets = window[1:].ravel()
        from_output, places = self._predict(
            weights, predicting, targets, memory, slopes
        )

        by_state, by_output = memory.array("by state", 2, lanes, self.width)
        by_state[:], slopes.recurrent[:], places = 0, 0, places.reshape(read.shape)
        for step in reversed(range(steps)):
            by_state += _take_rows(from_output, places[step], by_output)
            before = states[step]
            own = by_inputs[step * lanes : (step + 1) * lanes]
            before[ends[step]] = 0
            slopes.recurrent[:] += cell.go_back(before, traces[step], by_state, own)
            by_state[ends[step]] = 0
        cell.sum_by_unit(by_inputs, read.ravel(), slopes.inputs)
        return gradient, states[-1].copy().T

    def _shapes(self) -> list[tuple[int, int]]:
        units = self.class_bounds[-1]
        classes = len(self.class_bounds) - 1
        width = self.width
        gates = [(units, 3 * width), (3 * width, width)]
        return [*gates, (classes, width), (classes, 1), (units, width), (units, 1)]

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        units: np.ndarray,
        memory: BufferPool,
        slopes: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each unit's log probability or, with ``slopes`` to fill, the gradient of the states.

        They are sorted by unit, and come with the place of each token among them.
        """
        order = np.argsort(units, kind="stable")
        states = _take_rows(states, order, memory.array("sorted states", *states.shape))
        units = units.take(order)
        softmax = _Softmax(states, memory)
        bounds = np.searchsorted(units, self.class_bounds)
        classes = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        found = (
            memory.array("found", 2, *states.shape)
            if slopes
            else np.empty((2, len(units)))
        )
        softmax.apply(
            (weights.classes, weights.class_biases),
            slopes and (slopes.classes, slopes.class_biases),
            classes,
            _split_into_blocks([0, len(bounds) - 1], [0, len(units)]),
            found[0],
        )
        softmax.apply(
            (weights.units, weights.unit_biases),
            slopes and (slopes.units, slopes.unit_biases),
            units,
            _split_into_blocks(self.class_bounds.tolist(), bounds.tolist()),
            found[1],
        )
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        return np.add(*found, out=found[0]), places


class BufferPool:
    """Working arrays by name, so that all windows work in the same few megabytes."""

    def __init__(self, dtype: np.dtype) -> None:
        self._dtype = dtype
        self._arrays = {}
        self._views = {}

    def array(self, name: str, *shape: int) -> np.ndarray:
        """An array of any content. It takes the place of the last one of that name."""
        if name not in self._views or self._views[name].shape != shape:
            size = math.prod(shape)
            if name not in self._arrays or len(self._arrays[name]) < size:
                self._arrays[name] = _aligned((size,), self._dtype)
            self._views[name] = self._arrays[name][:size].reshape(shape)
        return self._views[name]


class _GruCell:
    """Steps of the recurrent layer, forwards and backwards, for many tokens at once."""

    # A step leaves a trace of this many matrices: the reciprocals of the update and reset gates,
    # what the reset gate let through, and the candidate.
    TRACED = 4

    def __init__(self, weights: Weights, memory: BufferPool) -> None:
        self._width = weights.recurrent.shape[1]
        self._dtype = weights.recurrent.dtype
        self._inputs = weights.inputs.reshape(-1, self._width)
        self._recurrent = weights.recurrent.reshape(3, self._width, self._width)
        self._mixing = memory.array("mixing", *self._recurrent.shape)
        self._mixing[:] = self._recurrent.mT
        self._mixing[:2] *= -1
        self._memory, self._one = memory, np.ones((), self._dtype)
        # Numpy copies a short row faster as one opaque value than as numbers.
        self._row = np.dtype((np.void, self._width * self._dtype.itemsize))

    def advance(
        self, rows: np.ndarray, before: np.ndarray, trace: np.ndarray, after: np.ndarray
    ) -> None:
        """Fill ``after`` with the next state, and ``trace`` with what its gradient needs.

        The reciprocal of a gate may overflow to infinity, which shuts the gate.
        """
        spare = self._memory.array("spare", 6, *before.shape)
        inputs = _take_rows(self._inputs, rows, spare[:3])
        mixed = np.matmul(before, self._mixing, out=spare[3:])
        exponents = mixed[:2]
        change = mixed[2]
        gates = trace[:2]
        exponents -= inputs[:2]
        np.exp(exponents, out=gates)
        gates += self._one
        recalled = np.divide(change, gates[1], out=trace[2])
        candidate = np.tanh(np.add(recalled, inputs[2], out=change), out=trace[3])
        np.subtract(candidate, before, out=change)
        change /= gates[0]
        np.add(before, change, out=after)

    def read(
        self, units: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Lanes, states and the units to predict, window by window. Lengths must not rise."""
        running = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        state = np.zeros((len(starts), self._width), self._dtype)
        numbers = np.arange(len(starts))
        for steps in iter_row_slices(lengths_to_offsets(running), _SCORED_TOKENS):
            counts = running[steps]
            lanes = np.concatenate([numbers[:count] for count in counts.tolist()])
            places = starts.take(lanes) + np.repeat(
                np.arange(steps.start, steps.stop), counts
            )
            rows = _gate_rows(units.take(places - 1))
            state = state.copy()
            states = self._memory.array("states", len(places), self._width)
            with np.errstate(over="ignore"):
                for first, stop in pairwise(lengths_to_offsets(counts).tolist()):
                    before, state = state[: stop - first], states[first:stop]
                    trace = self._memory.array("traces", self.TRACED, *state.shape)
                    self.advance(rows[:, first:stop], before, trace, state)
            yield lanes, states, units.take(places)

    def go_back(
        self,
        before: np.ndarray,
        trace: np.ndarray,
        by_state: np.ndarray,
        by_inputs: np.ndarray,
    ) -> np.ndarray:
        """Take ``by_state`` one step back in place, and return the recurrent weights' gradient.

        Args:
            by_inputs: A row per token, to fill with the gradients of its three inputs.
        """
        update, reset, recalled, candidate = trace
        spare = self._memory.array("spare", 7, *before.shape)
        by_update, by_reset, by_recall, by_candidate, admitted = spare[:5]
        by_state -= np.divide(by_state, update, out=admitted)
        np.subtract(candidate, before, out=by_update)
        by_update /= update
        by_update *= by_state
        np.subtract(self._one, np.square(candidate, out=by_candidate), out=by_candidate)
        by_candidate *= admitted
        np.divide(by_candidate, reset, out=by_recall)
        np.subtract(by_candidate, by_recall, out=by_reset)
        by_reset *= recalled
        np.matmul(spare[:3], self._recurrent, out=spare[4:])
        for gate in range(4, 7):
            by_state += spare[gate]
        rows = by_inputs.view(self._row)
        gates = spare.view(self._row)[..., 0]
        rows[:, 0], rows[:, 1], rows[:, 2] = gates[0], gates[1], gates[3]
        return (spare[:3].mT @ before).reshape(-1, self._width)

    def sum_by_unit(
        self, by_inputs: np.ndarray, units: np.ndarray, slopes: np.ndarray
    ) -> None:
        """Fill in the gradient of the input weights, from the rows that ``go_back`` filled.

        Units whose counts are within a factor of two are padded to a rectangle and summed together.
        """
        order = np.append(np.argsort(units, kind="stable"), len(units))
        counts = np.bincount(units)
        present = np.flatnonzero(counts > 0)
        ones = np.ones(len(units), self._dtype)
        bands = np.frexp(counts[present] - 1)[1].astype(np.uint8)
        present = present[np.argsort(bands, kind="stable")]
        starts = lengths_to_offsets(counts)[present]
        counts = counts[present]
        sums = self._memory.array("sums", len(slopes) + 1, 3 * self._width)
        # The spare last rows stand for padding, and for the units that were not read.
        by_inputs[-1], sums[-1] = 0, 0
        for first, stop in pairwise(
            dict.fromkeys(lengths_to_offsets(np.bincount(bands)).tolist())
        ):
            turns = np.arange(counts[first:stop].max())[:, None]
            rows = order.take(
                np.where(turns < counts[first:stop], starts[first:stop] + turns, -1)
            )
            if len(turns) == 1:
                _take_rows(by_inputs, rows[0], sums[first:stop])
            else:
                found = by_inputs.take(rows, axis=0).reshape(len(turns), -1)
                ones[: len(turns)].dot(found, out=sums[first:stop].ravel())
        places = np.full(len(slopes), len(slopes))
        places[present] = np.arange(len(present))
        _take_rows(sums, places, slopes)


class _Softmax:
    """Predictions from states whose tokens are sorted by unit."""

    def __init__(self, states: np.ndarray, memory: BufferPool) -> None:
        self._memory, (tokens, width) = memory, states.shape
        # A row of ones adds the biases. Spare columns keep the rows out of each other's cache sets.
        self._columns = memory.array("columns", width + 1, tokens + 16)[:, :tokens]
        self._states, self._columns[:-1], self._columns[-1] = states, states.T, 1

    def apply(
        self,
        layer: tuple[np.ndarray, np.ndarray],
        slopes: tuple[np.ndarray, np.ndarray] | None,
        targets: np.ndarray,
        blocks: np.ndarray,
        found: np.ndarray,
    ) -> None:
        """Fill ``found`` with log probabilities or, with ``slopes`` to fill, the states' gradient.

        Args:
            layer: A matrix and its biases, with a row per outcome.
        """
        with np.errstate(all="ignore"):
            totals = self._run(layer, slopes, targets, blocks, found, shifted=False)
        if not _LEAST_TOTAL < totals.min() <= totals.max() < _GREATEST_TOTAL:
            # Only extreme logits need each token's greatest one to be subtracted first.
            self._run(layer, slopes, targets, blocks, found, shifted=True)

    def _run(
        self,
        layer: tuple[np.ndarray, np.ndarray],
        slopes: tuple[np.ndarray, np.ndarray] | None,
        targets: np.ndarray,
        blocks: np.ndarray,
        found: np.ndarray,
        shifted: bool,
    ) -> np.ndarray:
        """Do the work of ``apply``, and return each token's sum of exponentials."""
        states, extended, (lows, highs, firsts, stops) = (
            self._states,
            np.hstack(layer),
            blocks.T,
        )
        counts = stops - firsts
        totals = np.empty(len(states), states.dtype)
        cells = targets * counts.repeat(counts) - (lows * counts + firsts).repeat(
            counts
        )
        cells += np.arange(len(states))
        logits = self._memory.array("logits", ((highs - lows) * counts).max())
        ones = np.ones(max(len(extended), len(states)), states.dtype)
        for slope in slopes or ():
            slope.fill(0)
        for low, high, first, stop in blocks.tolist():
            rows = slice(low, high)
            own = slice(first, stop)
            count = stop - first
            values = logits[: (high - low) * count].reshape(-1, count)
            np.matmul(extended[rows], self._columns[:, own], out=values)
            if shifted:
                values -= values.max(axis=0)
            if not slopes:
                found[own] = logits.take(cells[own])
            total = ones[: high - low].dot(np.exp(values, out=values), out=totals[own])
            if slopes:
                logits[cells[own]] -= total
                values *= np.reciprocal(total)
                slopes[0][rows] += values.dot(states[own])
                slopes[1][rows, 0] += values.dot(ones[:count])
                np.matmul(values.T, layer[0][rows], out=found[own])
        if not slopes:
            found -= np.log(totals)
        return totals


def train(
    network: Network,
    parameters: np.ndarray,
    streams: Iterable[np.ndarray],
    lanes: int,
    steps: int,
    learning_rate: float,
) -> tuple[np.ndarray, int]:
    """Learn from streams of whole documents by truncated backpropagation and Adam.

    A stream is cut into lanes that are read side by side, ``steps`` units at a time. States are
    carried from one such window to the next, gradients are not.

    Returns:
        The new parameters and the number of units read.
    """
    shape = parameters.shape
    dtype = parameters.dtype
    memory = BufferPool(parameters.dtype)
    parameters, mean, variance = (
        _aligned(shape, dtype, start) for start in (parameters, 0, 0)
    )
    updates = read = 0
    for stream in streams:
        read += len(stream)
        length = max(-(-len(stream) // lanes), min(steps, len(stream)))
        places = np.arange(-1, steps)[:, None] + np.arange(0, len(stream), length)
        state = np.zeros((network.width, places.shape[1]), parameters.dtype)
        for first in range(0, length, steps):
            window = stream.take(first + places[: length - first + 1], mode="wrap")
            gradient, state = network.backpropagate(parameters, window, state, memory)
            updates += 1
            for start in range(0, len(parameters), _BLOCK):
                blocks = (
                    part[start:][:_BLOCK]
                    for part in (parameters, gradient, mean, variance)
                )
                _apply_adam_step(*blocks, updates, learning_rate)
    return parameters, read


def _apply_adam_step(
    parameters: np.ndarray,
    gradient: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
    updates: int,
    learning_rate: float,
) -> None:
    """Take one step in place, using up ``gradient``. The averages are kept as decaying sums."""
    to_mean = (1 - _MOMENTUM) / (1 - _MOMENTUM**updates)
    to_deviation = math.sqrt(
        (1 - _VARIANCE_MOMENTUM) / (1 - _VARIANCE_MOMENTUM**updates)
    )
    mean *= _MOMENTUM
    mean += gradient
    variance *= _VARIANCE_MOMENTUM
    variance += np.square(gradient, out=gradient)
    scale = np.sqrt(variance, out=gradient)
    # Adding 1 to the deviation keeps a unit that was seen once from taking a full step.
    scale += 1 / to_deviation
    step = np.divide(mean, scale, out=scale)
    step *= learning_rate * to_mean / to_deviation
    parameters -= step


def _gate_rows(units: np.ndarray) -> np.ndarray:
    """Where the inputs of each gate lie, in input weights that have a row per unit and gate."""
    return 3 * units[..., None, :].astype(np.intp) + np.arange(3)[:, None]


def _split_into_blocks(
    outcome_bounds: list[int], token_bounds: list[int]
) -> np.ndarray:
    """Cut groups of rival outcomes by their tokens. A row holds both ranges of one block."""
    blocks = []
    for (low, high), (first, stop) in zip(
        pairwise(outcome_bounds), pairwise(token_bounds)
    ):
        size = 16 * (_BLOCK // (16 * max(high - low, 16)) + 1)
        blocks += [
            (low, high, at, min(at + size, stop)) for at in range(first, stop, size)
        ]
    return np.array(blocks)


def _aligned(
    shape: tuple[int, ...], dtype: np.dtype, fill: np.ndarray | float | None = None
) -> np.ndarray:
    """A new array that starts on a cache line, where vector instructions are fastest."""
    memory = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE, np.uint8)
    array = np.ndarray(shape, dtype, memory, -memory.ctypes.data % _CACHE_LINE)
    if fill is not None:
        array[...] = fill
    return array


def _take_rows(matrix: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Copy rows straight into ``out``. In its default mode, numpy would go through a buffer."""
    return matrix.take(rows, axis=0, out=out, mode="clip")
