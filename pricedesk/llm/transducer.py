"""A minimal acyclic finite-state transducer (FST) from words to id sequences, stored in one memory-mappable array.

Words share the states of their common prefixes, as in a trie. Output ids are emitted as early as possible, so words
with the same suffix and the same trailing ids have equivalent suffix states, which are also shared. The FST is built
in one pass over the sorted words (Mihov and Maurel, 2000).
"""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from pricedesk.llm.arrays import lengths_to_offsets, concat_ranges

# Every word is terminated by this byte, which never occurs in UTF-8, so no word is a prefix of another.
_END_MARKER = 0xFF


class Transducer(NamedTuple):
    """An FST stored as arcs sorted by key (source state * 256 + input byte). The last state is the start state."""

    keys: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, tuple[int, ...]]]) -> Transducer:
        """Build the minimal transducer that maps the given distinct UTF-8 words to their ids and rejects all others."""
        states: dict[tuple, int] = {}
        # The [byte, output, target] arcs of the states along the previous word, which are not yet frozen.
        path: list[list[list]] = [[]]

        def freeze_states(depth: int) -> None:
            while len(path) > depth:
                state = states.setdefault(tuple(map(tuple, path.pop())), len(states))
                if path:
                    path[-1][-1][2] = state

        prev_word = b""
        for word, ids in sorted(
            (word + bytes([_END_MARKER]), tuple(ids)) for word, ids in entries
        ):
            prefix_len = len(commonprefix([prev_word, word]))
            freeze_states(prefix_len + 1)
            for arcs, next_arcs in zip(path, path[1:]):
                output = arcs[-1][1]
                output_prefix_len = len(commonprefix([output, ids])) if output else 0
                arcs[-1][1], ids = output[:output_prefix_len], ids[output_prefix_len:]
                for arc in next_arcs if output_prefix_len < len(output) else ():
                    arc[1] = output[output_prefix_len:] + arc[1]
            for byte in word[prefix_len:]:
                path[-1].append([byte, ids, None])
                path.append([])
                ids = ()
            prev_word = word
        freeze_states(0)

        arcs = [
            (state * 256 + byte, target, ids)
            for state_arcs, state in states.items()
            for byte, ids, target in state_arcs
        ]
        keys, targets, outputs = zip(*arcs) if arcs else ((), (), ())
        columns = (
            keys,
            targets,
            lengths_to_offsets([len(ids) for ids in outputs]),
            [token_id for ids in outputs for token_id in ids],
        )
        return cls(*(np.array(column, np.int64) for column in columns))

    @classmethod
    def map_file(cls, path: str) -> Transducer:
        """Memory-map a file in the ``to_bytes`` format, so that all processes on a machine share one copy."""
        data = np.asarray(np.memmap(path, "<i8", "r"))
        n_arcs = data[0]
        return cls(*np.split(data[1:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]))

    def to_bytes(self) -> bytes:
        """Serialize the arc count followed by the four arrays, as little-endian 64-bit integers."""
        return np.concatenate([[len(self.keys)], *self]).astype("<i8").tobytes()

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up a batch of words. Return a known-word mask, the ids and per-word offsets. Unknown words get no ids."""
        lengths = np.diff(offsets)
        is_known = np.zeros(len(lengths), bool)
        word_idx = np.arange(len(lengths) if len(self.keys) else 0)
        states = np.repeat(self.keys[-1:] // 256, len(word_idx))
        transitions = [np.empty((2, 0), np.int64)]
        while len(word_idx):
            depth = len(transitions) - 1
            has_next = lengths[word_idx] > depth
            keys = states * 256 + _END_MARKER
            keys[has_next] += (
                data[offsets[word_idx[has_next]] + depth].astype(np.int64) - _END_MARKER
            )
            arcs = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            has_arc = self.keys[arcs] == keys
            transitions.append(np.stack([word_idx, arcs])[:, has_arc])
            is_known[word_idx[has_arc & ~has_next]] = True
            word_idx = word_idx[has_arc & has_next]
            states = self.targets[arcs[has_arc & has_next]]

        word_idx, arcs = np.concatenate(transitions, axis=1)
        counts = (self.output_offsets[arcs + 1] - self.output_offsets[arcs]) * is_known[
            word_idx
        ]
        emitting_idx = np.flatnonzero(counts)
        emitting_idx = emitting_idx[np.argsort(word_idx[emitting_idx], kind="stable")]
        ids = self.outputs[
            concat_ranges(self.output_offsets[arcs[emitting_idx]], counts[emitting_idx])
        ]
        return (
            is_known,
            ids,
            lengths_to_offsets(
                np.bincount(word_idx[emitting_idx], counts[emitting_idx], len(lengths))
            ),
        )
