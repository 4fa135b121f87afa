"""Word-level token cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS = pa.list_(pa.int32())


class WordCache:
    """Cache token IDs by word. Once the cache reaches ``max_bytes``, new words are encoded but not cached.

    ``initial_entries`` pre-populates the cache from a table with ``word`` and ``token_ids`` columns.
    """

    def __init__(
        self, initial_entries: pa.Table | None = None, max_bytes: int = 24 << 20
    ):
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.large_binary())
        self.token_ids = pa.array([], TOKEN_IDS)
        if initial_entries:
            self.words = (
                initial_entries["word"].combine_chunks().cast(pa.large_binary())
            )
            self.token_ids = (
                initial_entries["token_ids"].combine_chunks().cast(TOKEN_IDS)
            )

    def encode(
        self,
        batch_words: pa.DictionaryArray,
        offsets: np.ndarray,
        encode_words: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return the token IDs of each text, where text ``n`` is ``batch_words[offsets[n]:offsets[n + 1]]``."""
        # Use the cache as the probe side so the hash table is only as large as the batch.
        matches = (
            pc.index_in(self.words, batch_words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(batch_words.dictionary), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = batch_words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        token_ids = pa.concat_arrays([self.token_ids, encode_words(new_words)])
        if self.words.nbytes + self.token_ids.nbytes < self.max_bytes:
            self.words, self.token_ids = (
                pa.concat_arrays([self.words, new_words]),
                token_ids,
            )
        ids_per_word = token_ids.take(cache_indices[batch_words.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(offsets), ids_per_word.values
        )
