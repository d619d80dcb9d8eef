"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from carrel.llm.frames import with_text_annotations
from carrel.llm.sampling import sample_by_label

UNDETERMINED = "und"

# Compress in short windows; otherwise a long text would mostly match its own earlier content, not the dictionary.
WINDOW_BYTES = 4096
EXCERPT_BYTES = 256
COMPRESSION_LEVEL = 5
# Without compressible padding, a short text is stored uncompressed and all dictionaries tie.
_PADDING = bytes(64)
_BYTES_PER_LOG_ODDS = 2.0


@dataclass(frozen=True)
class LanguageDictionaries:
    """Raw zstandard dictionaries keyed by language, most frequent language first."""

    contents: Mapping[str, bytes]

    def encoded_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return compressed sizes in bytes, with one row per text and one column per dictionary."""
        windows_per_text = [
            _split_into_windows(text)
            for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        ]
        sizes = np.zeros((len(texts), len(self.contents)))
        for column, content in enumerate(self.contents.values()):
            compress = _build_compressor(content).compress
            sizes[:, column] = [
                sum(len(compress(window)) for window in windows)
                for windows in windows_per_text
            ]
        return sizes


def _split_into_windows(text: bytes) -> list[bytes]:
    return [
        b" %b %b" % (text[start : start + WINDOW_BYTES], _PADDING)
        for start in range(0, len(text), WINDOW_BYTES)
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, source_size=WINDOW_BYTES, dict_size=len(content), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _build_dictionary(texts: Sequence[str], size: int) -> bytes:
    """Build a dictionary from deduplicated excerpts, taken round-robin and from mid-text outwards to avoid headers."""

    def extract_excerpts(text: bytes) -> list[bytes]:
        starts = sorted(
            range(0, len(text), EXCERPT_BYTES),
            key=lambda offset: abs(2 * offset + EXCERPT_BYTES - len(text)),
        )
        return [text[start : start + EXCERPT_BYTES] for start in starts]

    rounds = zip_longest(*(extract_excerpts(text.lower().encode()) for text in texts))
    unique_excerpts = dict.fromkeys(
        excerpt for excerpts in rounds for excerpt in excerpts if excerpt
    )
    # The encoder does not index the last eight bytes of a dictionary.
    return (b"  " + b" ".join(unique_excerpts))[: size - 8] + b" " * 8


def train_dictionaries(
    labelled_docs: DataFrame,
    *,
    dictionary_bytes: int = 128 * 2**10,
    sample_rows_per_language: int = 600,
    sample_bytes: int = 32 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageDictionaries:
    """Build one dictionary per language from a sample bounded by ``sample_rows_per_language`` and ``sample_bytes``.

    Rows with a missing id, text or language are ignored, and texts are deduplicated.
    """
    texts = labelled_docs.select(id_column, text_column)
    labels = labelled_docs.select(id_column, language_column)
    sample = sample_by_label(texts, labels, sample_rows_per_language, sample_bytes)
    return LanguageDictionaries(
        {
            language: _build_dictionary(examples, dictionary_bytes)
            for language, examples in sample.items()
        }
    )


def identify_language(
    docs: DataFrame,
    dictionaries: LanguageDictionaries,
    *,
    min_margin: float = 0.01,
    min_margin_bytes: int = 2,
    text_column: str = "text",
) -> DataFrame:
    """Compress each full text with every dictionary and add these columns, replacing any of the same name:

    - ``best_language``: the language with the smallest compressed size; ties go to the more frequent in training.
    - ``margin``: the size reduction relative to the runner-up; 1 if there is only one language.
    - ``language``: ``best_language``, or ``und`` if the reduction is below ``min_margin`` or ``min_margin_bytes``.
    - ``score``: confidence in ``best_language``, from 0 to 1.

    Null texts and texts without letters get ``und`` in both language columns, with margin and score 0, as do all texts
    if there are no dictionaries. Returns one row per input row, including duplicates, without a shuffle.
    """
    languages = np.array(list(dictionaries.contents), dtype=object)
    undetermined = (UNDETERMINED, 0.0, UNDETERMINED, 0.0)

    def classify(texts: pa.Array) -> list[tuple]:
        if len(languages) == 0:
            return [undetermined] * len(texts)
        sizes = dictionaries.encoded_sizes(texts)
        best_language = languages[sizes.argmin(axis=1)]
        sorted_sizes = np.sort(sizes, axis=1)
        score = 1 / np.exp(
            (sorted_sizes[:, :1] - sorted_sizes) / _BYTES_PER_LOG_ODDS
        ).sum(axis=1)
        if len(languages) == 1:
            margin = np.ones(len(texts))
            accepted_language = best_language
        else:
            margin_bytes = sorted_sizes[:, 1] - sorted_sizes[:, 0]
            margin = margin_bytes / np.maximum(sorted_sizes[:, 1], 1)
            accepted_language = np.where(
                (margin >= min_margin) & (margin_bytes >= min_margin_bytes),
                best_language,
                UNDETERMINED,
            )
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        predictions = zip(
            best_language, margin.tolist(), accepted_language, score.tolist()
        )
        return [
            prediction if has_letter else undetermined
            for prediction, has_letter in zip(predictions, letter_mask)
        ]

    return with_text_annotations(
        docs,
        text_column,
        classify,
        "best_language string, margin double, language string, score double",
    )
