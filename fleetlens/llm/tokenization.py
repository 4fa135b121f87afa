"""Encoding text columns with a tokenizer of the ``tokenizers`` library."""

import itertools
import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetlens.llm.batches import NOT_SPACE, Texts, byte_class
from fleetlens.llm.word_cache import TOKEN_IDS, WordCache

_SMALL_LETTERS = byte_class(b"abcdefghijklmnopqrstuvwxyz")
_STOPS = byte_class(b".,")
_STRINGS_PER_CALL = 128


class TextEncoder:
    """Gives the ids of each text, without special tokens, truncation or padding. A null text is empty."""

    def __init__(self, definition: str):
        # A task has one core, and the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self._in_chunks(self._each, texts)

    def _each(self, strings: Sequence[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS)

    @staticmethod
    def _in_chunks(
        encode: Callable[[Sequence[str]], pa.ListArray], texts: pa.Array
    ) -> pa.ListArray:
        strings = (
            texts.cast(pa.large_string()).fill_null("").to_numpy(zero_copy_only=False)
        )
        return pa.chunked_array(
            map(encode, itertools.batched(strings, _STRINGS_PER_CALL)), TOKEN_IDS
        ).combine_chunks()


class WordEncoder(TextEncoder):
    """The same ids with a fraction of the work, by encoding each distinct word once.

    The tokenizer must drop white space, part letters from punctuation and mark the last token of each word.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        if not (suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError(
                "this tokenizer does not mark word ends in place of white space"
            )
        vocabulary = self.tokenizer.get_vocab()
        self._word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._word_ends[
            [number for token, number in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self._cache = WordCache()
        probe = pa.array(["Some  words,\nspaced\tin 4 ways... and so.on"])
        if self(probe) != super().__call__(probe):
            raise ValueError(
                "this tokenizer does not end words at white space and punctuation"
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        batch = Texts.of(texts)
        stops = np.flatnonzero(batch.mask(_STOPS))
        words = batch.words(
            NOT_SPACE, cuts=stops[_SMALL_LETTERS[batch.data[stops - 1]]]
        )
        return self._cache.encode(
            words.values.dictionary_encode(), words.offsets, self._new_words
        )

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.utf8_is_alpha(words.cast(pa.large_string())).to_numpy(
            zero_copy_only=False
        )
        others = self._in_chunks(self._each, words.filter(~is_plain))
        encoded = pa.concat_arrays(
            [others, self._in_chunks(self._as_one_text, words.filter(is_plain))]
        )
        return encoded.take(
            np.where(is_plain, len(others) + np.cumsum(is_plain), np.cumsum(~is_plain))
            - 1
        )

    def _as_one_text(self, words: Sequence[str]) -> pa.ListArray:
        """One text costs half as much as its words alone. Its ids can be cut up if each word has just one end."""
        ids = self._each([" ".join(words)]).values
        ends = np.flatnonzero(self._word_ends[ids.to_numpy()]) + 1
        return (
            pa.ListArray.from_arrays(np.append(0, ends), ids)
            if len(ends) == len(words)
            else self._each(words)
        )
