"""Tokenize documents and split them into chunks that fit the maximum sequence length."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from adtally.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    release_unused_memory,
    spans,
    iter_text_slices,
    to_binary,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Per-worker memory budget for caching the token ids of previously seen words.
MEMO_BYTES = 48 << 20

_SLICE_BYTES = 6 << 20
_WORDS_PER_CALL = 512
_ID_LIST_TYPE = pa.list_(pa.uint32())
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": _ID_LIST_TYPE})

# ASCII punctuation, other than the apostrophe, that follows a letter at the end of a word.
_TRAILING_PUNCTUATION = r"([A-Za-z])([!-&(-/:-@]+)$"

# Synthetic text to detect if a tokenizer is sensitive to whitespace, case or trailing punctuation.
_PROBE_TEXT = (
    " It's  a\tProbe,\n\nOF 12 words: naïve \u0301marks ( . ) the end... a b?!\r\n"
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class BatchEncoder:
    """Batch encoder whose output exactly matches `Tokenizer.encode` without special tokens.

    If the tokenizer drops whitespace, ignores case and splits before punctuation, a text's token
    ids are the concatenated ids of its normalized words and punctuation. Each distinct one is then
    encoded once and cached in `memo`, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, memo: list[pa.RecordBatch]) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo, probe = [], pa.array([_PROBE_TEXT])
        self.wordwise = self._encode_wordwise(probe) == self._encode_texts(probe)
        self.memo = memo

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and row offsets for non-null texts."""
        ids = (
            self._encode_wordwise(texts) if self.wordwise else self._encode_texts(texts)
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _encode_wordwise(self, texts: pa.Array) -> pa.ListArray:
        def encode_words(words: pa.Array) -> pa.ListArray:
            separated = pc.replace_substring_regex(
                words, _TRAILING_PUNCTUATION, r"\1 \2"
            )
            parts = pc.ascii_split_whitespace(separated)
            lowercased = pc.ascii_lower(parts.values)
            normalized = pc.if_else(
                pc.ascii_is_alpha(parts.values), lowercased, parts.values
            )
            return _encode_parts(
                pa.ListArray.from_arrays(parts.offsets, normalized), self._recall
            )

        return _encode_parts(
            pc.ascii_split_whitespace(texts.cast(pa.string())), encode_words
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encode = self.tokenizer.encode
        ids = (encode(text, add_special_tokens=False).ids for text in texts.to_pylist())
        return pa.array(
            [np.array(text_ids, np.uint32) for text_ids in ids], _ID_LIST_TYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        offsets = counts_to_offsets(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        cache = pa.Table.from_batches(self.memo, _CACHE_SCHEMA)
        matches = pc.index_in(cache["word"], words)
        hits = matches.drop_null().to_numpy()
        indices = np.full(len(words), -1)
        indices[hits] = np.arange(len(hits))
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = np.arange(len(hits), len(words))
        encoded = self._encode_words(uncached_words)
        if len(uncached_words) and cache.nbytes < MEMO_BYTES:
            self.memo.append(pa.record_batch([uncached_words, encoded], _CACHE_SCHEMA))
        cached_ids = cache["ids"].filter(matches.is_valid()).chunks
        return pa.concat_arrays([*cached_ids, encoded]).take(indices)


def _encode_parts(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Concatenate the token ids of each row's parts. `encode` receives each distinct part once."""
    dict_array = pc.dictionary_encode(parts.values)
    ids = encode(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_length: int,
    eos_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split it only if it exceeds `max_length`.

    Returns the id, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length`, and `ids` as little-endian uint32 values. A null or empty text yields only `eos_id`.
    Every row is treated as a document, even if its id is null or duplicated. Other columns are
    ignored.
    """
    if max_length < 1:
        raise ValueError("a sequence must hold at least one token")
    # Workers reuse their copy of a broadcast across tasks, so the word cache persists with it.
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer_json, []))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(*encoder_broadcast.value)
            row_offset = 0
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                doc_ids = batch["id"].slice(row_offset, len(texts))
                yield _build_chunk_batch(
                    doc_ids, *encoder.encode(texts), max_length, eos_id
                )
                row_offset += len(texts)
        release_unused_memory()

    texts_df = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    schema = f"id {texts_df.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    return texts_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_col
    )


def _build_chunk_batch(
    names: pa.Array, ids: np.ndarray, offsets: np.ndarray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = offsets_to_row_indices(counts_to_offsets(chunk_counts))
    chunk_indices = spans(0, chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "id": names.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": chunk_lengths,
            "ids": to_binary(ids_with_eos, counts_to_offsets(chunk_lengths)),
        }
    )
