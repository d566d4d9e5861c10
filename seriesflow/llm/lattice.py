"""Lattices of all SentencePiece segmentations of a text, with their probabilities."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from seriesflow.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from seriesflow.llm.words import GOLDEN_RATIO_64, mix64

NO_PIECE = -1

# Processing is vectorized across cells until at most this many remain. These long cells, such as
# one letter repeated a million times, are faster to finish individually.
_SMALL_CELL_COUNT = 16

_SPACE_MARKER = "▁"
_PROBE_TEXT = " A  ﬁne\tｔest\n "


def uniform(counters: np.ndarray) -> np.ndarray:
    """Return a deterministic pseudorandom number in the open interval (0, 1) for each counter."""
    return (
        (mix64(counters.view(np.uint64) * GOLDEN_RATIO_64) >> 12).view(np.int64) + 0.5
    ) * 2.0**-52


class PieceTrie:
    """Byte trie over a model's vocabulary, with each piece's log weight scaled by ``alpha``.

    Unigram scores are already log probabilities. BPE scores are only ranks, so they are converted
    to probabilities using Zipf's law. Byte fallback applies only to out-of-vocabulary characters.
    """

    def __init__(self, model: SentencePieceProcessor, alpha: float = 1.0):
        ids = list(range(len(model)))
        is_byte = np.array(model.is_byte(ids))
        is_special = np.any(
            [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], 0
        )
        is_lossless = model.normalize(_PROBE_TEXT) == f" {_PROBE_TEXT}".replace(
            " ", _SPACE_MARKER
        )
        if is_byte.sum() != 256 or not is_lossless:
            raise ValueError(
                "The model must have byte fallback and keep texts as they are."
            )
        surfaces = [
            piece.replace(_SPACE_MARKER, " ").encode()
            for piece in model.id_to_piece(ids)
        ]
        byte_ids = np.flatnonzero(is_byte)
        for value, piece in enumerate(byte_ids):
            surfaces[piece] = bytes([value])
        for piece in np.flatnonzero(is_special):
            surfaces[piece] = b""

        is_text = ~(is_byte | is_special)
        scores = np.array(model.get_score(ids))
        if np.all(scores == np.round(scores)):
            zipf_weights = 1 / np.maximum(np.cumsum(is_text), 1)
            scores = np.log(zipf_weights / zipf_weights[is_text].sum())
        self.weights = alpha * np.where(is_text, scores, scores[is_text].min())
        self.lengths = np.array([len(surface) for surface in surfaces])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._build_trie(
            {surfaces[piece]: piece for piece in np.flatnonzero(is_text)}, byte_ids
        )

    def longest_matches(self, data: np.ndarray) -> np.ndarray:
        """Return the longest piece starting at each byte. Follow ``shorter`` for other matches."""
        # Byte 255 is a safe sentinel: it never occurs in UTF-8, so it cannot extend a match.
        data = np.append(data, np.uint8(255))
        deepest_nodes = data[:-1] + np.int64(1)
        starts = np.arange(len(deepest_nodes))
        nodes = deepest_nodes
        depth = 1
        while len(starts):
            nodes = self._children.take(
                self._rows.take(nodes) + data[depth:].take(starts)
            )
            active = np.flatnonzero(nodes != 0)
            starts = starts.take(active)
            nodes = nodes.take(active)
            depth = depth + 1
            deepest_nodes[starts] = nodes
        return self._longest.take(deepest_nodes)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, stripping the leading space added by encoding."""
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        data, bounds = utf8_bytes(self._surfaces.take(ids.flatten()).fill_null(b""))
        decoded = to_binary_array(data, bounds[offsets])
        stripped = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)

    def _build_trie(self, piece_ids: dict[bytes, int], byte_ids: np.ndarray) -> None:
        prefixes = {
            surface[:end] for surface in piece_ids for end in range(2, len(surface) + 1)
        }
        paths = [b"", *(bytes([value]) for value in range(256)), *sorted(prefixes)]
        nodes = {path: node for node, path in enumerate(paths)}
        parents = [nodes[path[:-1]] for path in paths]
        self.shorter = np.full(len(self.lengths), NO_PIECE)
        longest = [NO_PIECE]
        for path, parent in zip(paths[1:], parents[1:]):
            fallback = longest[parent] if parent else byte_ids[path[0]]
            longest.append(piece_ids.get(path, fallback))
            if path in piece_ids and len(path.decode()) > 1:
                self.shorter[longest[-1]] = fallback
        self._longest = np.array(longest)

        # Only internal nodes get a row in the transition table; leaves share the empty first row.
        internal_nodes = np.unique(parents)
        self._rows = np.zeros(len(paths), np.int64)
        self._rows[internal_nodes] = 256 * np.arange(1, len(internal_nodes) + 1)
        self._children = np.zeros(
            256 * (len(internal_nodes) + 1), np.min_scalar_type(len(paths))
        )
        slots = self._rows[parents[1:]] + [path[-1] for path in paths[1:]]
        self._children[slots] = np.arange(1, len(paths))


class Lattice:
    """Segmentation lattices for a batch of texts, concatenated and delimited by ``offsets``.

    Each lattice is split into cells at the positions that no piece spans. Cells are independent,
    so path weights are summed once per distinct word and sampling is vectorized across cells.
    """

    def __init__(self, pieces: PieceTrie, texts: pa.Array):
        self.pieces = pieces
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, self.offsets = utf8_bytes(prefixed)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[self.offsets] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()

        # Append a sentinel byte to each distinct word. No piece spans it, so it forms its own cell.
        distinct_bytes, bounds = utf8_bytes(words.dictionary)
        self._longest = pieces.longest_matches(
            np.insert(distinct_bytes, bounds[1:], 255)
        )
        bounds = bounds + np.arange(len(bounds))
        positions = np.arange(len(self._longest))
        max_ends = np.maximum.accumulate(positions + pieces.lengths.take(self._longest))
        cell_bounds = np.append(0, np.flatnonzero(max_ends == positions + 1) + 1)
        self._sum_paths(cell_bounds)

        word_ids = words.indices.to_numpy().astype(np.int64)
        first_cell = np.searchsorted(cell_bounds, bounds)
        cell_counts = (np.diff(first_cell) - 1).take(word_ids)
        cells = concat_ranges(first_cell.take(word_ids), cell_counts)
        self._shifts = np.repeat(bounds.take(word_ids) - word_bounds[:-1], cell_counts)
        self._starts = cell_bounds.take(cells) - self._shifts
        self._ends = cell_bounds.take(cells + 1) - self._shifts
        self._cells_per_text = np.diff(np.searchsorted(self._starts, self.offsets))

    def choices(self, position: int) -> Iterator[tuple[int, float]]:
        """Yield each piece starting at byte ``position`` with its conditional log probability."""
        node = position + self._shifts[self._starts.searchsorted(position, "right") - 1]
        piece = self._longest[node]
        while piece != NO_PIECE:
            yield int(piece), float(self._through(node, piece) - self._total[node])
            piece = self.pieces.shorter[piece]

    def walk(
        self,
        starts: np.ndarray,
        seeds: np.ndarray,
        sampled: np.ndarray,
        log_p: np.ndarray,
    ):
        """Sample a segmentation from ``starts`` to the end of each text.

        Writes each piece and its log probability to ``sampled`` and ``log_p`` at its start offset.
        """
        pos = np.maximum(self._starts, np.repeat(starts, self._cells_per_text))
        state = (pos, self._ends, self._shifts, np.repeat(seeds, self._cells_per_text))
        while len(active := np.flatnonzero(state[0] < state[1])) > _SMALL_CELL_COUNT:
            pos, ends, shifts, seeds = (column.take(active) for column in state)
            piece, log_p[pos] = self._draw(pos + shifts, uniform(seeds + pos))
            sampled[pos] = piece
            state = (pos + self.pieces.lengths.take(piece), ends, shifts, seeds)

        for start, end, shift, seed in zip(*(column.take(active) for column in state)):
            pos = np.arange(start, end)
            piece, cell_log_p = self._draw(pos + shift, uniform(seed + pos))
            lengths = self.pieces.lengths.take(piece).tolist()
            path = [0]
            while (next_offset := path[-1] + lengths[path[-1]]) < len(lengths):
                path.append(next_offset)
            sampled[pos[path]], log_p[pos[path]] = piece[path], cell_log_p[path]

    def _draw(
        self, nodes: np.ndarray, draws: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sampled = self._longest.take(nodes)
        sampled_log_p = self._longest_log_p.take(nodes)
        rows, piece, log_p = np.arange(len(nodes)), sampled, sampled_log_p
        while len(rows):
            draws = draws - np.exp(log_p)
            piece = self.pieces.shorter.take(piece)
            active = np.flatnonzero((draws > 0) & (piece != NO_PIECE))
            rows, nodes, piece, draws = (
                arr.take(active) for arr in (rows, nodes, piece, draws)
            )
            log_p = self._through(nodes, piece) - self._total.take(nodes)
            sampled[rows], sampled_log_p[rows] = piece, log_p
        return sampled, sampled_log_p

    def _through(self, nodes: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return the log of the total path weight from each node via ``piece`` to its cell end."""
        return (
            self.pieces.weights[piece] + self._rest[nodes + self.pieces.lengths[piece]]
        )

    def _sum_paths(self, cell_bounds: np.ndarray) -> None:
        """Sum path weights from each node to its cell end in a vectorized backward pass."""
        self._total, self._rest, self._longest_log_p = np.zeros(
            (3, len(self._longest) + 1)
        )
        starts = cell_bounds[:-1]
        nodes = cell_bounds[1:] - 1
        while len(nodes) > _SMALL_CELL_COUNT:
            rows = np.arange(len(nodes))
            piece = self._longest.take(nodes)
            longest_score = self._through(nodes, piece)
            ratio = np.ones(len(nodes))
            while len(
                active := np.flatnonzero(
                    (piece := self.pieces.shorter[piece]) != NO_PIECE
                )
            ):
                rows = rows.take(active)
                piece = piece.take(active)
                ratio[rows] += np.exp(
                    self._through(nodes.take(rows), piece) - longest_score.take(rows)
                )
            log_ratio = np.log(ratio)
            self._longest_log_p[nodes] = -log_ratio
            self._total[nodes] = total = longest_score + log_ratio
            unfinished = np.flatnonzero(nodes > starts)
            starts = starts.take(unfinished)
            nodes = nodes.take(unfinished)
            self._rest[nodes] = total.take(unfinished)
            nodes -= 1
        for start, last in zip(starts.tolist(), nodes.tolist()):
            self._sum_one_cell(start, last)

    def _sum_one_cell(self, start: int, last: int) -> None:
        pieces = self.pieces
        suffix_score = self._rest.item
        for node in range(last, start - 1, -1):
            piece, scores = self._longest.item(node), []
            while piece != NO_PIECE:
                scores.append(
                    pieces.weights.item(piece)
                    + suffix_score(node + pieces.lengths.item(piece))
                )
                piece = pieces.shorter.item(piece)
            log_ratio = math.log(sum([math.exp(score - scores[0]) for score in scores]))
            self._longest_log_p[node] = -log_ratio
            self._total[node] = self._rest[node] = scores[0] + log_ratio
        self._rest[start] = 0
