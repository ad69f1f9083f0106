"""Document tokenization and chunking into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from footfall.llm.batches import limit_arrow_batches
from footfall.llm.words import IS_SPACE, concat_ranges, iter_text_slices, text_bytes

SEQUENCE_TOKENS = 2_048
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 24 << 20
_FRAGMENTS_PER_BATCH = 1_000
_IS_ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / filename


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: Path,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents into rows of id, ``piece``, ``start``, ``length`` and ``token_ids``.

    Each document is encoded with the given ``tokenizers`` file, without adding special tokens, and
    ``eos_token_id`` is appended. Only documents longer than ``capacity`` are split. The first piece
    takes the remainder, so a document's end always has a full context window. ``token_ids`` are
    little-endian 32-bit integers.

    Null text is treated as empty and yields one piece containing only ``eos_token_id``. Rows are
    processed independently, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    limit_arrow_batches(documents.sparkSession)
    # Only the driver needs the file. Workers keep their broadcast copy, which caches the encoder.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_path.read_text("utf-8"), {})
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer_json, worker_cache = tokenizer_broadcast.value
        if not worker_cache:
            # Spark already runs a task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_cache["encoder"] = CachingEncoder(tokenizer_json)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], _SLICE_BYTES):
                token_ids, token_counts = worker_cache["encoder"].encode(
                    batch["text"][chunk]
                )
                ids_with_eos = np.insert(
                    token_ids, np.cumsum(token_counts), eos_token_id
                )
                yield _build_piece_batch(
                    batch["id"][chunk], ids_with_eos, token_counts + 1, capacity
                )

    texts_df = documents.select(
        F.col(id_column).alias("id"),
        F.make_valid_utf8(F.coalesce(text_column, F.lit(""))),
    ).toDF("id", "text")
    id_type = texts_df.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, token_ids binary"
    return texts_df.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "id", id_column
    )


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    A byte-level tokenizer never merges across word boundaries, so texts are split there into
    *fragments* whose ids are cached in size-bounded Arrow arrays. For any other tokenizer, or for
    text containing a special token, the whole text is one fragment.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._keeps_words_apart = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._special = list(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        max_token_id = max(self._tokenizer.get_vocab().values())
        self._id_lists = pa.list_(pa.uint16() if max_token_id < 2**16 else pa.uint32())
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], self._id_lists
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        data, text_offsets = text_bytes(texts, ending="")
        is_boundary = np.append(self._word_ends(texts, data, text_offsets), True)
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(fragment_offsets), pa.py_buffer(data)
        fragments = pa.StringArray.from_buffers(
            len(fragment_offsets) - 1, *buffers
        ).dictionary_encode()
        token_lists = self._ids(fragments.dictionary).take(fragments.indices)
        pa.default_memory_pool().release_unused()
        token_offsets = token_lists.offsets.to_numpy()[
            np.searchsorted(fragment_offsets, text_offsets)
        ]
        return token_lists.flatten().to_numpy().astype("<u4"), np.diff(
            token_offsets
        ).astype(np.int64)

    def _word_ends(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of byte offsets where text can be split without changing its token ids."""
        is_boundary = np.zeros(len(data), bool)
        if not self._keeps_words_apart:
            return is_boundary
        # In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to E3.
        may_end_space = data <= ord(" ")
        may_end_space[1:] |= data[:-1] == 0xC2
        may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
        is_letter = _IS_ASCII_LETTER.take(data)
        is_boundary[1:] = IS_SPACE.take(data[1:]) & ~may_end_space[:-1]
        is_boundary[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        for token in self._special:
            for text_index in np.flatnonzero(pc.match_substring(texts, token)):
                is_boundary[text_offsets[text_index] : text_offsets[text_index + 1]] = (
                    False
                )
        return is_boundary

    def _ids(self, fragments: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half: the fragments seen first are the most common.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        # The cache is the larger side, so build the lookup on the fragments and probe with the cache.
        fragment_indices = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices.drop_null().to_numpy()] = np.flatnonzero(
            fragment_indices.is_valid()
        )
        cache_misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        id_arrays = [self._known_ids]
        for offset in range(0, len(cache_misses), _FRAGMENTS_PER_BATCH):
            batch = cache_misses.slice(offset, _FRAGMENTS_PER_BATCH).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self._id_lists)
            )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays(id_arrays)
        return self._known_ids.take(cache_indices)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    offsets = (4 * np.cumsum(np.append(0, lengths))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
