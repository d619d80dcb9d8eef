"""Token counting with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from carrel.llm.arrays import release_memory, slice_by_bytes
from carrel.llm.text import clean_text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that splits the text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITESPACE_RUN_PATTERN = r"[\pZ\pC] [\pZ\pC]|[\pZ\pC] $"
_SLICE_BYTES = 8 * 2**20


def _count_tokens(texts: pa.Array, encoding: tiktoken.Encoding) -> np.ndarray:
    """Count the tokens in each text, encoding each distinct word once.

    A space always starts a new pre-token, except inside a whitespace run. Texts with such runs are encoded in full.
    """
    words = pc.split_pattern(texts, " ")
    dict_encoded = words.flatten().dictionary_encode()
    text_offsets = words.offsets.to_numpy()[:-1]
    space_prefixed_counts = np.array(
        [
            len(encoding.encode_ordinary(f" {word}"))
            for word in dict_encoded.dictionary.to_numpy(False)
        ]
    )
    tokens_per_word = space_prefixed_counts[dict_encoded.indices.to_numpy()]
    tokens_per_word[text_offsets] = [
        len(encoding.encode_ordinary(word))
        for word in pc.list_element(words, 0).to_pylist()
    ]
    counts = np.add.reduceat(tokens_per_word, text_offsets)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _WHITESPACE_RUN_PATTERN)
    ).to_pylist():
        counts[row] = len(encoding.encode_ordinary(texts[row].as_py()))
    return counts


def token_count(text: Column | str, vocabulary_file: str | None = None) -> Column:
    """Return the exact token count of the full text, or 0 for null. Special tokens are encoded as ordinary text.

    ``vocabulary_file`` contains tiktoken ranks and defaults to ``DEFAULT_VOCABULARY`` under ``$TOKENIZER_DIR``.
    It is read on the driver and shipped in the UDF closure, so executors do not need access to the file.
    """
    vocabulary = Path(
        vocabulary_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for texts in batches:
            for chunk in slice_by_bytes(texts, _SLICE_BYTES):
                yield pa.array(_count_tokens(texts[chunk], encoding))
        del ranks, encoding
        release_memory()

    return count_tokens(clean_text_or_empty(text))
