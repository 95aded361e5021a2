"""Encode batches of texts as token ids using the ``tokenizers`` library."""

import os
import re
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airtally.llm.arrays import Ragged
from airtally.llm.frames import iter_text_chunks

REMEMBERED_BYTES = 64 * 1024**2
"""An encoder clears its cache when the cached words and token ids exceed this size."""

_BYTES_PER_CALL = 32 * 1024
_PROBE_TEXT = "It's  a\ttest,\n of 12 WORDS: naïve ΟΔΟΣ 語 -- (done) "

# A plain word is Latin-1 letters, optionally followed by ASCII punctuation except apostrophes.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")


class Encoder:
    """Encodes texts without truncation or special tokens, and appends ``end_id`` to each.

    Special token strings are encoded as ordinary text, so a document cannot inject an end-of-text
    token. If the tokenizer discards whitespace, a text's ids are the concatenated ids of its
    words. In that case ``by_word`` encodes each distinct word once and caches the result, which
    is several times faster.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False) -> None:
        self._definition = Path(tokenizer_file).read_text("utf-8")
        self._end_id, self._by_word = end_id, by_word
        self._start()
        text_ids, *word_ids = self._call([_PROBE_TEXT, *_PROBE_TEXT.split()])
        if by_word and text_ids != list(chain.from_iterable(word_ids)):
            raise ValueError(
                f"{tokenizer_file} encodes white space, so it cannot work by word"
            )

    def __getstate__(self) -> tuple:
        return self._definition, self._end_id, self._by_word

    def __setstate__(self, state: tuple) -> None:
        self._definition, self._end_id, self._by_word = state
        self._start()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null and empty texts produce only ``end_id``."""
        texts = texts.cast(pa.string()).fill_null("")
        ids = self._encode_by_word(texts) if self._by_word else self._encode_each(texts)
        pa.default_memory_pool().release_unused()
        return Ragged.of(
            np.insert(ids.values, ids.bounds[1:], self._end_id), ids.lengths + 1
        )

    def _start(self) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(self._end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._spelling = self._learn_spelling() if self._by_word else {}
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode_each(self._words).to_arrow()

    def _learn_spelling(self) -> dict[int, str]:
        """Map each plain-word character to its normalized, pre-tokenized form.

        Normalization and pre-tokenization cost several times as much as the model itself, so
        plain words bypass them using this translation table. Returns an empty table if that fast
        path does not reproduce the tokenizer's ids.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for char in _LETTERS + _PUNCTUATION:
            text = normalizer.normalize_str(char) if normalizer else char
            pieces = (
                pre_tokenizer.pre_tokenize_str(text)
                if pre_tokenizer
                else [(text, None)]
            )
            char_map[ord(char)] = "".join(piece for piece, _ in pieces)
        probes = [
            *_LETTERS,
            _LETTERS + _PUNCTUATION,
            *(f"Word{mark * 3}" for mark in _PUNCTUATION),
        ]
        return (
            char_map
            if self._call_plainly(probes, char_map) == self._call(probes)
            else {}
        )

    def _call(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _call_plainly(
        self, words: list[str], char_map: dict[int, str]
    ) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = iter(
            self._call([word for word, match in zip(words, matches) if not match])
        )

        def encode_word(letters: str, punctuation: str) -> list[int]:
            tokens = tokenize(letters.translate(char_map))
            if punctuation:
                tokens += tokenize(punctuation.translate(char_map))
            return [token.id for token in tokens]

        return [
            encode_word(*match.groups()) if match else next(fallback_ids)
            for match in matches
        ]

    def _encode_each(self, texts: pa.Array) -> Ragged:
        values, lengths = [np.zeros(0, self.id_type)], []
        for chunk in iter_text_chunks(texts, _BYTES_PER_CALL):
            batch = chunk.to_numpy(zero_copy_only=False).tolist()
            ids = (
                self._call_plainly(batch, self._spelling)
                if self._spelling
                else self._call(batch)
            )
            values.append(np.fromiter(chain.from_iterable(ids), self.id_type))
            lengths.extend(map(len, ids))
        return Ragged.of(np.concatenate(values), np.array(lengths, np.int64))

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = Ragged.from_arrow(self._recall(words.dictionary).take(words.indices))
        return Ragged(ids.values, ids.bounds[word_lists.offsets.to_numpy()])

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_each(new_words).to_arrow()]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices)
