"""A bounded-size Bloom filter for pruning non-matching rows before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

# Maximum filter size in 64-bit words (16 MB). Additional keys only raise the false positive rate.
MAX_WORDS = 1 << 21

_WORDS_PER_KEY = 8

# Each key sets three bits in one word, selected by the key's 6-bit fields at these offsets.
_SHIFTS = (40, 46, 52)


class BloomFilter:
    """A broadcast Bloom filter built from a single column of uniformly distributed 64-bit hashes."""

    def __init__(self, keys_df: DataFrame):
        num_words = min(1 << (_WORDS_PER_KEY * keys_df.count()).bit_length(), MAX_WORDS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
        )
        masks_df = (
            keys_df.toDF("key")
            .groupBy(expr(f"key & {num_words - 1}"))
            .agg(bit_or(expr(mask_expr)))
        )
        word_indices, masks = masks_df.toArrow().columns
        words = np.zeros(num_words, np.int64)
        words[word_indices.to_numpy()] = masks.to_numpy()
        self._words = keys_df.sparkSession.sparkContext.broadcast(words)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that may be in the filter, with no false negatives."""
        words = self._words.value
        hashes = hashes.view(np.int64)
        probed_words = words.take(hashes & (len(words) - 1))
        candidates = np.flatnonzero(probed_words != 0)
        for shift in _SHIFTS:
            candidates = candidates[
                (probed_words[candidates] >> (hashes[candidates] >> shift & 63)) & 1
                == 1
            ]
        return candidates
