"""Encode texts as token ids, using a cache to tokenize each distinct word once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from landfall.llm.batches import binary_column
from landfall.llm.words import is_space, text_bytes, in_ascii_range

ID_TYPE = np.dtype("<u4")
# Number of words cached per worker, at about 40 bytes each. Long words rarely repeat and are not cached.
WORD_CACHE_SIZE = 1_000_000
_LONG_WORD_BYTES = 40
_WORDS_PER_CALL = 2_000
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_PROBE_TEXTS = [
    "The cat's hat, isn't it?\nIt IS:  3.14\te-mail (Déjà vu)... iPhone's #1!",
    " x",
    "",
    "Ünï çödé 語.",
]


class Encoder:
    """Encodes text as little-endian uint32 token ids, without adding special tokens.

    A tokenizer that ignores case and whitespace, and never merges a letter with the punctuation after it, can run word
    by word, where most words are cache hits. Probe texts detect whether the tokenizer qualifies; otherwise it runs on
    full texts. A special token that appears literally in a text is encoded as that token's id.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = _CACHE_SCHEMA.empty_table()
        self.by_word = self._encode_words(pa.array(_PROBE_TEXTS)).to_pylist() == list(
            map(self._whole, _PROBE_TEXTS)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as one binary value. Texts must not be null."""
        if not self.by_word:
            return pa.array(map(self._whole, texts.to_pylist()), pa.binary())
        encoded = self._encode_words(texts)
        lowercased = pc.ascii_lower(texts)
        for special_token in self._special:
            has_token = pc.match_substring(
                lowercased, special_token.encode().lower().decode()
            )
            if has_token.true_count:
                reencoded = pa.array(
                    map(self._whole, texts.filter(has_token).to_pylist()), pa.binary()
                )
                encoded = pc.replace_with_mask(encoded, has_token, reencoded)
        return encoded

    def _whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = text_bytes(texts)
        next_bytes = np.roll(data, -1)
        # Do not lowercase a letter followed by U+0300 or above, which may be a combining mark that composes with it.
        data = (
            data
            | (in_ascii_range(data, "A", "Z") & (next_bytes < 0xCC)).view(np.uint8) << 5
        )
        space_mask = is_space(data)
        letter_mask = in_ascii_range(data | 0x20, "a", "z")
        punctuation_mask = (
            (data < 0x80) & ~letter_mask & ~in_ascii_range(data, "0", "9")
        )
        starts = np.flatnonzero(
            (np.roll(space_mask, 1) | np.roll(letter_mask, 1) & punctuation_mask)[
                ~space_mask
            ]
        )
        packed = data[~space_mask]
        words = binary_column(
            packed, np.append(starts, len(packed))
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        word_offsets = np.searchsorted(
            starts,
            text_offsets - np.searchsorted(np.flatnonzero(space_mask), text_offsets),
        )
        _, id_offsets, id_data = ids.buffers()
        return binary_column(
            np.frombuffer(id_data, np.uint8),
            np.frombuffer(id_offsets, np.int32)[word_offsets],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        hits = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        batches = [
            self._tokenize(misses[start : start + _WORDS_PER_CALL])
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        new_entries = pa.Table.from_batches(batches, _CACHE_SCHEMA).combine_chunks()
        cacheable = new_entries.filter(
            pc.less(pc.binary_length(new_entries["word"]), _LONG_WORD_BYTES)
        )
        self._known = pa.concat_tables(
            [self._known if len(self._known) < WORD_CACHE_SIZE else hits, cacheable]
        )
        entries = pa.concat_tables([hits, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _tokenize(self, words: pa.Array) -> pa.RecordBatch:
        word_strings = words.cast(pa.string()).to_pylist()
        encoding = self._tokenizer.encode(
            word_strings, is_pretokenized=True, add_special_tokens=False
        )
        byte_offsets = ID_TYPE.itemsize * np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        ids = binary_column(
            np.array(encoding.ids, ID_TYPE).view(np.uint8), byte_offsets
        )
        return pa.record_batch([words, ids], schema=_CACHE_SCHEMA)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a ``tokenizers`` JSON definition, cached across tasks on the same worker."""
    return Encoder(definition)
