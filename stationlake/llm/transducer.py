"""A minimal acyclic finite-state transducer from byte strings to id sequences, with batch lookup.

Ids are emitted as soon as the input prefix determines them, so strings with the same suffix and
the same remaining output share their trailing states (Mihov and Maurel, "Direct construction of
minimal acyclic subsequential transducers", 2001). The automaton is stored as a few flat arrays,
so it can be used directly from a memory-mapped file.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby, pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationlake.llm.arrays import (
    byte_view,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

_Entry = tuple[bytes, tuple[int, ...]]
_NOT_FINAL = -1


class Transducer(NamedTuple):
    """State, arc and output arrays. The last state is the initial state, and output 0 is empty."""

    # A bitmap of four 64-bit words per state, with one bit set for each outgoing arc's byte.
    labels: np.ndarray
    # For each bitmap word, the index of the arc for its lowest set bit.
    first_arcs: np.ndarray
    final_outputs: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise for :func:`mmap_transducer`: the array lengths, followed by the arrays."""
        return (
            np.concatenate([[len(array) for array in self], *self])
            .astype("<i8")
            .tobytes()
        )

    def lookup(self, strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the strings that match an entry, and a list array of their ids."""
        data, offsets = byte_view(strings)
        is_match = np.zeros(len(strings), bool)
        row_chunks = [np.zeros(0, np.int64)]
        output_chunks = [np.zeros(0, np.int64)]
        for active, positions, outputs, final_outputs in self._walk(
            data, offsets[:-1], offsets[1:]
        ):
            accepted = (positions == offsets[active + 1]) & (
                final_outputs != _NOT_FINAL
            )
            is_match[active[accepted]] = True
            row_chunks += [active[outputs > 0], active[accepted]]
            output_chunks += [outputs[outputs > 0], final_outputs[accepted]]

        rows = np.concatenate(row_chunks)
        outputs = np.concatenate(output_chunks)
        order = np.argsort(rows, kind="stable")
        order = order[is_match[rows[order]]]
        starts = self.output_offsets[outputs[order]]
        lengths = self.output_offsets[outputs[order] + 1] - starts
        counts = np.bincount(rows[order], lengths, len(is_match))[is_match]
        ids = self.output_ids[concat_ranges(starts, lengths)].astype(np.int32)
        return is_match, list_array(ids, lengths_to_offsets(counts))

    def occurrences(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of all substring matches. Assumes one id per entry."""
        starts = np.arange(len(data))
        emitted = np.zeros(len(data), np.int64)
        matches = [np.zeros((3, 0), np.int64)]
        ends = np.repeat(offsets[1:], np.diff(offsets))
        for active, positions, outputs, final_outputs in self._walk(data, starts, ends):
            emitted[active] += outputs
            accepted = final_outputs != _NOT_FINAL
            ids = self.output_ids[
                self.output_offsets[emitted[active[accepted]] + final_outputs[accepted]]
            ]
            matches.append(np.stack([active[accepted], positions[accepted], ids]))
        return np.concatenate(matches, axis=1)

    def _walk(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Yield the active input indices, new positions, arc outputs and final outputs per step."""
        active = np.flatnonzero(starts < ends)
        positions = starts[active]
        states = np.full(len(active), len(self.final_outputs) - 1)
        while len(active):
            byte = data[positions]
            word_indices = states * 4 + (byte >> 6)
            # Shift this byte's bit into the sign bit. The popcount is then the arc's 1-based rank.
            bits = self.labels[word_indices] << (63 - (byte & 63))
            has_arc = bits < 0
            arcs = (
                self.first_arcs[word_indices[has_arc]]
                + np.bitwise_count(bits[has_arc].view(np.uint64))
                - 1
            )
            active = active[has_arc]
            positions = positions[has_arc] + 1
            states = self.arc_targets[arcs]
            yield active, positions, self.arc_outputs[arcs], self.final_outputs[states]
            has_input = positions < ends[active]
            active = active[has_input]
            positions = positions[has_input]
            states = states[has_input]


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> Transducer:
    """Build the minimal transducer for non-empty strings of up to a few hundred bytes each."""
    outputs: dict[tuple[int, ...], int] = {(): 0}
    states: dict[tuple, int] = {}

    def intern_output(ids: tuple[int, ...]) -> int:
        return outputs.setdefault(ids, len(outputs))

    def build_state(subtree: list[_Entry], depth: int, num_emitted: int) -> int:
        final_output, arcs = _NOT_FINAL, []
        if subtree and len(subtree[0][0]) == depth:
            final_output = intern_output(subtree[0][1][num_emitted:])
            subtree = subtree[1:]
        for byte, group in groupby(subtree, lambda entry: entry[0][depth]):
            branch = list(group)
            output_prefix = commonprefix([ids for _, ids in branch])
            arcs.append(
                (
                    byte,
                    build_state(branch, depth + 1, len(output_prefix)),
                    intern_output(output_prefix[num_emitted:]),
                )
            )
        return states.setdefault((final_output, *arcs), len(states))

    build_state(sorted((string, tuple(ids)) for string, ids in entries.items()), 0, 0)
    arcs = [
        (source, *arc)
        for source, (_, *state_arcs) in enumerate(states)
        for arc in state_arcs
    ]
    sources, arc_bytes, targets, arc_outputs = (
        np.array(arcs, np.int64).reshape(-1, 4).T.copy()
    )
    labels = np.zeros(4 * len(states), np.int64)
    np.bitwise_or.at(labels, sources * 4 + (arc_bytes >> 6), 1 << (arc_bytes & 63))
    return Transducer(
        labels=labels,
        first_arcs=lengths_to_offsets(np.bitwise_count(labels.view(np.uint64)))[:-1],
        final_outputs=np.array([final_output for final_output, *_ in states], np.int64),
        arc_targets=targets,
        arc_outputs=arc_outputs,
        output_offsets=lengths_to_offsets(np.array([len(ids) for ids in outputs])),
        output_ids=np.fromiter(chain.from_iterable(outputs), np.int64),
    )


def mmap_transducer(path: str) -> Transducer:
    """Memory-map a serialised transducer. Processes on the same host share its pages."""
    buffer = np.asarray(np.memmap(path, "<i8", "r"))
    header_length = len(Transducer._fields)
    bounds = header_length + lengths_to_offsets(buffer[:header_length])
    return Transducer(*(buffer[start:end] for start, end in pairwise(bounds)))
