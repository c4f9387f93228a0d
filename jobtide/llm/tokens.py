"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from jobtide.llm.words import as_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

REMEMBERED_WORDS = 2**20
LONGEST_REMEMBERED_WORD = 48
WORDS_PER_CALL = 128
WORD_IDS = pa.schema({"word": pa.binary(), "ids": pa.binary()})
# Sentinel that is rare in real text. Its token id marks the word boundaries within a batch.
WORD_END = b" \x01 "
# A whitespace-sensitive tokenizer encodes this string differently as a whole than word by word.
PROBE = b" One  probe's\twords,\n\n42 of\r\nthem. "


def default_tokenizer_path() -> str:
    """Return the path of the default word BPE tokenizer file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass a tokenizer file, or set TOKENIZER_DIR to the folder that has one"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


class Encoder:
    """Encodes texts as packed token ids, without adding special tokens.

    If the tokenizer ignores whitespace, a text's ids are the concatenation of its words' ids. The
    encoder then uses a bounded per-word cache, which avoids tokenizing about 90% of words.
    """

    def __init__(self, definition: str):
        self.remembered = WORD_IDS.empty_table()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_end = self._ids(WORD_END)
        self._by_word = (
            b"".join(self._tokenise(PROBE.split())) == self._ids(PROBE).tobytes()
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Nulls produce no tokens."""
        if not self._by_word:
            return [self._ids(text).tobytes() for text in as_bytes(texts)]
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = pc.dictionary_encode(word_lists.flatten())
        ids = self._look_up(words.dictionary.cast(pa.binary())).take(words.indices)
        return as_bytes(
            pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, tokenizing only cache misses."""
        if len(self.remembered) >= REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            self.remembered = self.remembered[: REMEMBERED_WORDS * 3 // 4]
        hits = self.remembered.filter(pc.is_in(self.remembered["word"], words))
        misses = as_bytes(words.filter(pc.invert(pc.is_in(words, hits["word"]))))
        ids = []
        for start in range(0, len(misses), WORDS_PER_CALL):
            ids += self._tokenise(misses[start : start + WORDS_PER_CALL])
        new_entries = pa.table([misses, ids], schema=WORD_IDS)
        is_cacheable = pc.less_equal(
            pc.binary_length(new_entries["word"]), LONGEST_REMEMBERED_WORD
        )
        self.remembered = pa.concat_tables(
            [self.remembered, new_entries.filter(is_cacheable)]
        )
        entries = pa.concat_tables([hits, new_entries])
        return entries["ids"].take(pc.index_in(words, entries["word"])).combine_chunks()

    def _tokenise(self, words: list[bytes]) -> list[bytes]:
        """Return each word's ids from one call, or one call per word if boundaries are ambiguous."""
        ids = self._ids(WORD_END.join([*words, b""]))
        ends = np.flatnonzero(np.isin(ids, self._word_end, kind="sort"))
        id_size = ID_TYPE.itemsize
        if len(ends) != len(words):
            return [self._ids(word).tobytes() for word in words]
        packed_ids = ids.tobytes()
        boundaries = [-id_size, *(ends * id_size).tolist()]
        return [
            packed_ids[prev_end + id_size : end]
            for prev_end, end in pairwise(boundaries)
        ]

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = text.decode(errors="replace")
        [encoding] = self._tokenizer.encode_batch_fast(
            [decoded], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """Return the per-process encoder for a tokenizer JSON. Its word cache persists across tasks."""
    # Spark allocates one core per task, so the tokenizer should not spawn its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
