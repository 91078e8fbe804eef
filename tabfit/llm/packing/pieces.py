"""Tokenize documents and split those that exceed the sequence length."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabfit.llm.texts import chunk_batch, offsets

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_BYTES = 2**21
# Each distinct word is tokenized once per block of this many bytes of text.
_SHARED_BYTES = 2**25
_WORDS_PER_CALL = 256
# A final letter outside Latin-1 may normalize to a combining mark and merge with the punctuation.
_STEM_PATTERN = r"^\pL*[A-Za-zÀ-ÖØ-öø-ÿ]$"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Only documents over ``capacity`` tokens are
    split, into full pieces and a remainder. ``piece`` is a zero-based index, ``start`` is its token
    offset in the document, and ``ids`` holds little-endian uint32 values. Null or empty text yields
    only ``eos_id``. Duplicate rows each produce their own pieces.

    ``tokenizer_file`` is a ``tokenizers`` JSON file readable from the driver. ``by_word`` produces
    the same IDs much faster, provided the tokenizer drops whitespace, splits letters from
    punctuation and uses an end-of-word suffix.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    eos_bytes = np.array(eos_id, _TOKEN_ID_DTYPE).tobytes()

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder_cls = _WordEncoder if by_word else _Encoder
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_cls(
                Tokenizer.from_buffer(tokenizer_broadcast.value)
            )
            for block in chunk_batch(batch, "text", _SHARED_BYTES):
                chunks = list(chunk_batch(block, "text", _CHUNK_BYTES))
                for chunk, encoded in zip(
                    chunks, encoder.encode([chunk["text"] for chunk in chunks])
                ):
                    yield _split_into_pieces(
                        chunk["doc_id"], [ids + eos_bytes for ids in encoded], capacity
                    )

    texts = docs.select(
        "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    )
    doc_id_ddl = texts.select("doc_id").schema.toDDL()
    return texts.mapInArrow(
        tokenize_partition,
        f"{doc_id_ddl}, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Encodes chunks of texts into one byte string of token IDs per text."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, chunks: list[pa.Array]) -> Iterator[list[bytes]]:
        for texts in chunks:
            yield [self._ids(text).tobytes() for text in texts.to_pylist()]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


class _WordEncoder(_Encoder):
    """Tokenizes each distinct word once, handling trailing punctuation separately."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        suffix = tokenizer.model.end_of_word_suffix
        vocab = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [idx for token, idx in vocab.items() if token.endswith(suffix)]
        ] = True

    def encode(self, chunks: list[pa.Array]) -> Iterator[list[bytes]]:
        word_lists = map(pc.ascii_split_whitespace, chunks)
        encoded = [
            (words.offsets, words.flatten().dictionary_encode()) for words in word_lists
        ]
        dictionaries = [words.dictionary for _, words in encoded]
        ids = self._ids_of_words(pa.concat_arrays(dictionaries))
        for (starts, words), dict_offset in zip(
            encoded, offsets(list(map(len, dictionaries)))
        ):
            ids_by_text = pa.ListArray.from_arrays(
                starts, ids[dict_offset:].take(words.indices)
            )
            yield pc.binary_join(ids_by_text, b"").to_pylist()

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        words = words.dictionary_encode()
        stems = pc.ascii_rtrim(words.dictionary, punctuation)
        stems = pc.if_else(pc.match_substring_regex(stems, _STEM_PATTERN), stems, "")
        suffixes = _strip_prefixes(words.dictionary, stems).dictionary_encode()
        stems = stems.dictionary_encode()
        stem_ids = pa.array(self._ids_of_stems(stems.dictionary), pa.binary()).take(
            stems.indices
        )
        suffix_ids = [
            self._ids(suffix).tobytes() for suffix in suffixes.dictionary.to_pylist()
        ]
        suffix_ids = pa.array(suffix_ids, pa.binary()).take(suffixes.indices)
        return pc.binary_join_element_wise(stem_ids, suffix_ids, b"").take(
            words.indices
        )

    def _ids_of_stems(self, stems: pa.Array) -> Iterator[bytes]:
        """Tokenize stems in batches, or individually if any in a batch is not exactly one word."""
        for offset in range(0, len(stems), _WORDS_PER_CALL):
            batch = stems.slice(offset, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            ids = self._ids(" ".join(batch))
            ends = (
                (np.flatnonzero(self._ends_word[ids]) + 1) * _TOKEN_ID_DTYPE.itemsize
            ).tolist()
            if len(ends) == len(batch) and all(batch):
                id_bytes = ids.tobytes()
                yield from (id_bytes[start:end] for start, end in zip([0, *ends], ends))
            else:
                yield from (self._ids(stem).tobytes() for stem in batch)


def _strip_prefixes(words: pa.Array, prefixes: pa.Array) -> pa.Array:
    pairs = zip(
        words.to_numpy(zero_copy_only=False),
        pc.utf8_length(prefixes).to_numpy().tolist(),
    )
    return pa.array([word[length:] for word, length in pairs], pa.string())


def _split_into_pieces(
    doc_ids: pa.Array, documents: list[bytes], capacity: int
) -> pa.RecordBatch:
    max_bytes = capacity * _TOKEN_ID_DTYPE.itemsize
    positions = [
        (row, start)
        for row, ids in enumerate(documents)
        for start in range(0, len(ids), max_bytes)
    ]
    pieces = [documents[row][start : start + max_bytes] for row, start in positions]
    row_indices, starts = np.array(positions).T
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": (starts // max_bytes).astype(np.int32),
            "start": starts // _TOKEN_ID_DTYPE.itemsize,
            "length": [len(piece) // _TOKEN_ID_DTYPE.itemsize for piece in pieces],
            "ids": pieces,
        }
    )
