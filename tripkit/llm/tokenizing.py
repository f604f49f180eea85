"""Encode texts as token ids using a pretrained tokenizer."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripkit.llm.texts import lengths_to_offsets, split_words

# An encoder caches token ids for this many words (about 40 bytes each) before clearing its cache.
REMEMBERED_WORDS = 1_500_000
WORDS_PER_CALL = 2000

PROBE = "One  two,\tthree.\nIt's 45 é\r\n\x0b\x0c(six) "


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(tokenizer_dir, name))


class Encoder:
    """Encodes texts with a tokenizer loaded from its JSON ``definition``, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. Words repeat so often that caching is many
    times faster than tokenizing them again, so only cache misses are tokenized. Other tokenizers receive full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._by_word = self._ids(PROBE) == [
            token for word in PROBE.split() for token in self._ids(word)
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if not self._by_word:
            ids_per_text = [
                np.array(self._ids(text), np.int32) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words = split_words(texts)
        cache_indices = self._entries(words.distinct)
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[words.codes]
        offsets = lengths_to_offsets(lengths)
        token_indices = np.repeat(
            starts[words.codes] - offsets[:-1], lengths
        ) + np.arange(offsets[-1])
        return self._tokens.take(token_indices), offsets[words.bounds]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words, self._tokens, self._bounds = (
            pa.array([], pa.string()),
            np.zeros(0, np.int32),
            np.zeros(1, int),
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and caching any misses."""
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses).cast(pa.string())
        tokens = [self._tokens]
        lengths = [np.diff(self._bounds)]
        for start in range(0, len(misses), WORDS_PER_CALL):
            batch = (
                new_words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            tokens.append(np.array(encoded.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        self._words = pa.concat_arrays([self._words, new_words])
        self._tokens, self._bounds = np.concatenate(tokens), lengths_to_offsets(
            np.concatenate(lengths)
        )
        return cache_indices
