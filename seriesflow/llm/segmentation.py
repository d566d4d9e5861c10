"""Sample distinct SentencePiece segmentations of each text, and decode token ids back to text.

Adding Gumbel noise to the log probability of every segmentation and keeping the top k samples k
of them without replacement (Kool, van Hoof and Welling, 2019). The noise is generated top-down, as
in A* sampling (Maddison, Tarlow and Minka, 2014): each agenda (priority queue) entry is a set of
segmentations with a common prefix, keyed by the maximum perturbed score in that set. The heuristic
is exact, so the best entry expands to a full path without backtracking. Each piece on that path
yields an entry for the paths that branch off there, keyed by a Gumbel truncated at the popped key.
"""

import heapq
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from seriesflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    text_udf,
)
from seriesflow.llm.columns import sanitize_text, with_struct_fields
from seriesflow.llm.lattice import NO_PIECE, Lattice, PieceTrie, uniform
from seriesflow.llm.vocabulary import Vocabulary
from seriesflow.llm.words import mix64

_SAMPLES_SCHEMA = (
    "array<struct<sample int, ids array<int>, n_tokens bigint, log_probability double, "
    "log_inclusion double, round_trip boolean>>"
)

# The search uses about 100 bytes of memory per byte of text, so input slices are kept small.
_SLICE_BYTES = 1 << 18

# Each use of randomness gets an independent random stream per row and sample.
_ROOT, _TURN, _WALK, _NOISE = _STREAMS = range(4)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, without a shuffle.

    Returns one row per segmentation, with the document id and:

    - ``sample``: the zero-based index in sampling order;
    - ``ids`` and ``n_tokens``: the piece ids and their count, excluding BOS and EOS tokens;
    - ``log_probability``: normalised over all segmentations, with scores scaled by ``alpha``;
    - ``log_inclusion``: the log inclusion probability, given the highest unsampled key. Weights
      of ``exp(log_probability - log_inclusion)`` make sums over the samples unbiased;
    - ``round_trip``: whether the ids decode to exactly the input text.

    Sampling depends only on ``seed``, the id and the text, so task retries and duplicate rows give
    the same results; a null id is a valid key. If a text has fewer segmentations than requested,
    all are returned with inclusion probability 1. A null or empty text has one empty segmentation.
    """
    if samples < 1:
        raise ValueError("At least one sample is needed.")

    def make_sampler():
        trie = PieceTrie(vocabulary.processor(), alpha)
        return lambda texts, keys: _SegmentationSearch(
            trie, texts, keys.to_numpy(), samples
        ).run()

    sample_udf = text_udf(make_sampler, _SAMPLES_SCHEMA, _SLICE_BYTES)
    sampled = sample_udf(sanitize_text(text_col), xxhash64(lit(seed), id_col))
    return docs.select(id_col, sampled.alias("_drawn")).select(id_col, inline("_drawn"))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode the token ids in ``ids_col`` into ``text_col``.

    Null arrays, null ids and control tokens produce no text. Invalid UTF-8 bytes become U+FFFD.
    """

    def make_decoder():
        return PieceTrie(vocabulary.processor()).decode

    decoded = text_udf(make_decoder, "binary")(coalesce(ids_col, array()))
    return with_struct_fields(
        df, struct(make_valid_utf8(decoded.cast("string")).alias(text_col))
    )


class _AgendaEntry(NamedTuple):
    """Paths that match sample ``parent`` up to ``position``, then use a piece not in ``taken``."""

    cost: float
    parent: int
    position: int
    taken: tuple[int, ...]


@dataclass(frozen=True)
class _SampledPaths:
    """One sampled path per text: the piece starting at each byte offset and its log probability."""

    pieces: np.ndarray
    log_p: np.ndarray


class _SegmentationSearch:
    """Batched A* sampling over a slice of texts, drawing one sample per text in each round.

    An entry's cost is its negated key, so each agenda can be a min-heap.
    """

    def __init__(
        self, trie: PieceTrie, texts: pa.Array, keys: np.ndarray, samples: int
    ):
        self.lattice = Lattice(trie, texts)
        self.texts = texts.cast(pa.large_binary())
        self.keys = mix64(keys.view(np.uint64))
        self.samples = samples
        self.starts, self.ends = self.lattice.offsets[:-1], self.lattice.offsets[1:]
        self.found: list[_SampledPaths] = []
        costs = np.log(-np.log(uniform(self._seeds(_ROOT) + self.starts)))
        self.agendas = [
            [_AgendaEntry(cost, -1, start, ())]
            for cost, start in zip(costs, self.starts)
        ]

    def run(self) -> pa.Array:
        """Run the search and return a list of samples for each text."""
        rounds = [self._next_sample() for _ in range(self.samples)]
        rows, log_probability = (
            np.concatenate([result[i] for result in rounds]) for i in (0, 1)
        )
        sort_order = np.argsort(rows, kind="stable")
        rows = rows[sort_order]
        log_probability = log_probability[sort_order]
        ids = pa.concat_arrays([result[2] for result in rounds]).take(sort_order)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(self.texts)))

        next_costs = np.array(
            [agenda[0].cost if agenda else np.inf for agenda in self.agendas]
        )
        margin = log_probability + next_costs[rows]
        log_inclusion = np.where(
            margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
        )
        samples = to_struct_array(
            sample=np.arange(len(rows)) - offsets[rows],
            ids=ids,
            n_tokens=pc.list_value_length(ids),
            log_probability=log_probability,
            log_inclusion=log_inclusion,
            round_trip=pc.equal(self.lattice.pieces.decode(ids), self.texts.take(rows)),
        )
        return to_list_array(offsets, samples)

    def _next_sample(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Expand each agenda's best entry to a full path; return rows, log probabilities and ids."""
        best_entries = {
            row: heapq.heappop(agenda)
            for row, agenda in enumerate(self.agendas)
            if agenda
        }
        paths = _SampledPaths(
            np.full(self.ends[-1], NO_PIECE, np.int32), np.zeros(self.ends[-1])
        )
        walk_starts = self.ends.copy()
        draws = uniform(self._seeds(_TURN) + self.starts)
        remaining_at_branch = {}
        for row, entry in best_entries.items():
            walk_starts[row] = entry.position
            if entry.taken:
                remaining_at_branch[row] = self._turn_off(
                    paths, self.starts[row], entry, draws[row]
                )
                walk_starts[row] += self.lattice.pieces.lengths[
                    paths.pieces[entry.position]
                ]
        self.lattice.walk(walk_starts, self._seeds(_WALK), paths.pieces, paths.log_p)

        positions = np.flatnonzero(paths.pieces != NO_PIECE)
        offsets = np.searchsorted(positions, self.lattice.offsets)
        ids = paths.pieces.take(positions)
        log_p = paths.log_p.take(positions)
        remaining_mass = np.maximum(-np.expm1(log_p), 0)
        for row, mass in remaining_at_branch.items():
            first_step = offsets[row]
            branch_step = positions.searchsorted(best_entries[row].position)
            remaining_mass[first_step:branch_step], remaining_mass[branch_step] = (
                0,
                mass,
            )
        exp_noise = -np.log(
            uniform(np.repeat(self._seeds(_NOISE), np.diff(offsets)) + positions)
        )
        with np.errstate(divide="ignore"):
            costs = log_p - np.log(remaining_mass / exp_noise)

        log_probability = np.zeros(len(best_entries))
        for index, (row, entry) in enumerate(best_entries.items()):
            span = slice(offsets[row], offsets[row + 1])
            cum_log_p = log_p[span].cumsum()
            if len(cum_log_p):
                log_probability[index] = cum_log_p[-1]
                self._push(
                    self.agendas[row],
                    entry,
                    costs[span] - cum_log_p,
                    positions[span],
                    ids[span],
                )
        self.found.append(paths)
        rows = np.fromiter(best_entries, np.int64)
        return rows, log_probability, to_list_array(offsets, ids).take(rows)

    def _turn_off(
        self, paths: _SampledPaths, start: int, entry: _AgendaEntry, draw: float
    ) -> float:
        """Copy the parent's prefix, sample an untried piece and return the remaining probability."""
        parent = self.found[entry.parent]
        prefix = slice(start, entry.position)
        paths.pieces[prefix], paths.log_p[prefix] = (
            parent.pieces[prefix],
            parent.log_p[prefix],
        )
        choices = self.lattice.choices(entry.position)
        probs = {
            piece: math.exp(log_p)
            for piece, log_p in choices
            if piece not in entry.taken
        }
        draw *= sum(probs.values())
        for piece, prob in probs.items():
            draw -= prob
            if draw <= 0:
                break
        paths.pieces[entry.position] = piece
        paths.log_p[entry.position] = math.log(probs.pop(piece))
        return sum(probs.values())

    def _push(
        self,
        agenda: list,
        entry: _AgendaEntry,
        costs: np.ndarray,
        positions: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Push a path's lowest-cost branches onto the agenda; the rest can never be reached."""
        max_branches = min(self.samples - len(self.found), len(costs))
        for step in costs.argpartition(max_branches - 1)[:max_branches]:
            if costs[step] < np.inf:
                excluded = entry.taken if positions[step] == entry.position else ()
                cost = np.logaddexp(entry.cost, costs[step])
                branch = _AgendaEntry(
                    cost, len(self.found), positions[step], (*excluded, int(ids[step]))
                )
                heapq.heappush(agenda, branch)

    def _seeds(self, stream: int) -> np.ndarray:
        """Return one seed per text; adding a byte position to it gives that byte's RNG counter."""
        stream_id = np.uint64(len(self.found) * len(_STREAMS) + stream)
        return mix64(self.keys + stream_id).view(np.int64) - self.starts
