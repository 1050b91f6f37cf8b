"""SentencePiece encoding and decoding of full texts, built on the ``tokenizers`` library.

If no piece spans two words, each distinct word in a batch is encoded only once, on multiple threads, and each
text's token ids are assembled from the results. Parity with the ``sentencepiece`` library is verified on edge-case
probes whenever a model is loaded, and optionally on every text.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, make_valid_utf8, size, struct
from sentencepiece import SentencePieceProcessor

from quayside.llm.batches import BATCH_BYTES, map_slices, iter_slices
from quayside.llm.columns import null_to_empty
from quayside.llm.piece_model import CONTROL, METASPACE, UNIGRAM, PieceModel
from quayside.llm.ragged import from_byte_buffer, to_byte_buffer, lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

# The model file is shipped to the executors with every stage that uses it.
MAX_MODEL_BYTES = 64 << 20

# Large enough for a full batch, since larger slices have fewer distinct words per byte.
_SLICE_BYTES = BATCH_BYTES + (1 << 20)
_WORDS_PER_LINE = 64
_SPACE = ord(" ")
_TOKEN_IDS_ARROW_TYPE = pa.list_(pa.int32())
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")

# Edge cases where a rebuilt tokenizer is most likely to diverge from SentencePiece.
PARITY_PROBES = (
    "",
    " ",
    "Hello, world! It's 2024-01-31.",
    "  two before,   three within and one after ",
    "tab\tline\n\nbreak" + " " * 45 + "indent",
    "<s> </s> <unk> <0x41>",
    "Größe façade niño 東京 Привет \U0001f9ea",
)


class _ArrowTokenizer:
    """Per-task tokenizer that operates on Arrow arrays."""

    def __init__(self, serialized: bytes) -> None:
        self._model = model = PieceModel.parse(serialized)
        self._normalizer = model.normalizer()
        self._segmenter = model.segmenter()
        self._splits_words = model.keeps_words_apart
        self._unknown_id = model.unknown_id
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._opens_with_space = np.array(
            [piece.text.startswith(METASPACE) for piece in model.pieces]
        )
        self._is_blank = np.array(
            [not piece.text.strip(METASPACE) for piece in model.pieces]
        )
        # Decoding table: the surface form of every id, followed by the forms used at the start of a text.
        surfaces = [model.surface(piece) for piece in model.pieces]
        drops_prefix = model.adds_dummy_prefix or model.trims_spaces
        initial_surfaces = [
            model.surface(piece)[drops_prefix and piece.text.startswith(METASPACE) :]
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def _normalized(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        if self._normalizer is not None:
            strings = map(self._normalizer.normalize_str, strings)
        prefix = " " * self._model.adds_dummy_prefix
        return pa.array(
            [text and prefix + text.replace(METASPACE, " ") for text in strings],
            pa.large_string(),
        )

    def _word_bounds(
        self, starts_with_space: np.ndarray, is_blank: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the word offsets in sequences of bytes or token ids. Each word includes its leading spaces."""
        is_word_start = np.zeros(len(is_blank) + 1, dtype=bool)
        if self._splits_words:
            is_word_start[1:-1] = starts_with_space[1:] & ~is_blank[:-1]
        is_word_start[offsets] = True
        return np.flatnonzero(is_word_start)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are batched into lines because the library's cost is mostly per input."""
        data, offsets = to_byte_buffer(words)
        is_line_start = np.arange(len(offsets)) % _WORDS_PER_LINE == 0
        is_line_start[1:-1] |= (data[offsets[1:-1]] != _SPACE) | (
            data[offsets[1:-1] - 1] == _SPACE
        )
        is_line_start[-1] = True
        lines = from_byte_buffer(
            data, offsets[is_line_start] if self._splits_words else offsets
        ).cast(pa.large_string())
        encoded = [pa.array([], _TOKEN_IDS_ARROW_TYPE)]
        for rows in iter_slices(lines):
            encodings = self._segmenter.encode_batch_fast(
                lines[rows].to_pylist(), add_special_tokens=False
            )
            encoded.append(
                pa.array(
                    [encoding.ids for encoding in encodings], _TOKEN_IDS_ARROW_TYPE
                )
            )
        ids_by_line = pa.concat_arrays(encoded)
        ids = ids_by_line.values.to_numpy()
        word_offsets = self._word_bounds(
            self._opens_with_space[ids],
            self._is_blank[ids],
            ids_by_line.offsets.to_numpy(),
        )
        return pa.ListArray.from_arrays(word_offsets, ids_by_line.values)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning the words and each text's offset into them."""
        data, offsets = to_byte_buffer(self._normalized(texts))
        is_space = data == _SPACE
        word_offsets = self._word_bounds(is_space, is_space, offsets)
        return from_byte_buffer(data, word_offsets).cast(pa.binary()), np.searchsorted(
            word_offsets, offsets
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids. Only the word dictionary spans all texts; the other steps run per slice."""
        words, text_offsets = zip(
            *(self._words(texts[rows]) for rows in iter_slices(texts)), strict=True
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids_by_word = self._encode_words(dict_encoded.dictionary)
        encoded = []
        for start, offsets in zip(
            lengths_to_offsets([len(chunk) for chunk in words])[:-1],
            text_offsets,
            strict=True,
        ):
            ids = ids_by_word.take(dict_encoded.indices[start : start + offsets[-1]])
            encoded.append(
                pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
            )
        return pa.concat_arrays(encoded)

    def _spelled(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to raw bytes."""
        vocab_size = len(self._is_control)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        control_indices = np.flatnonzero(self._is_control.take(ids))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = np.delete(ids, control_indices)
        offsets = offsets - np.searchsorted(control_indices, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, piece_offsets = to_byte_buffer(self._surfaces.take(ids))
        return from_byte_buffer(data, piece_offsets[offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = (
            text.decode(errors="surrogateescape")
            for text in self._spelled(id_lists).to_pylist()
        )
        return pa.array(
            [_UNDECODED_BYTE.sub("\N{REPLACEMENT CHARACTER}", text) for text in texts],
            pa.string(),
        )

    def encode_verified(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, with flags for SentencePiece parity and a lossless round trip."""
        id_lists = self.encode(texts)
        parity = []
        round_trip = []
        for rows in iter_slices(texts):
            expected = self._original.encode_as_numpy(
                texts[rows].to_pylist(), num_threads=1
            )
            parity += map(
                np.array_equal, id_lists[rows].to_numpy(zero_copy_only=False), expected
            )
            round_trip += pc.equal(
                self._spelled(id_lists[rows]), texts[rows].cast(pa.large_binary())
            ).to_pylist()
        return pa.StructArray.from_arrays(
            [id_lists, parity, round_trip], ["token_ids", "parity", "round_trip"]
        )

    def check_probes(self) -> None:
        """Raise ``ValueError`` unless both libraries agree on all ``PARITY_PROBES``."""
        # Ignore order for unigram models: permutations of the same pieces tie, and rounding may favour either.
        canonicalize = sorted if self._model.algorithm == UNIGRAM else list
        for probe, ids in zip(
            PARITY_PROBES, self.encode(pa.array(PARITY_PROBES)).to_pylist(), strict=True
        ):
            if canonicalize(ids) != canonicalize(self._original.encode(probe)):
                raise ValueError(
                    f"the rebuilt model has no parity with SentencePiece on {probe!r}"
                )


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece tokenizer for Spark columns.

    Each Python worker encodes on ``threads`` threads, fixed on first use. Set ``spark.task.cpus`` to match.
    """

    serialized: bytes
    threads: int = 2

    def __post_init__(self) -> None:
        if len(self.serialized) > MAX_MODEL_BYTES:
            raise ValueError(f"a model may have at most {MAX_MODEL_BYTES} bytes")
        _ArrowTokenizer(self.serialized).check_probes()

    @classmethod
    def load(cls, path: str | None = None, threads: int = 2) -> "PieceTokenizer":
        """Load a model file on the driver. Defaults to the 32k model in the ``TOKENIZER_DIR`` directory."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes(),
            threads,
        )

    def _in_task(
        self, method: Callable[[_ArrowTokenizer, pa.Array], pa.Array]
    ) -> Callable[[pa.Array], pa.Array]:
        os.environ["RAYON_NUM_THREADS"] = str(self.threads)
        return partial(method, _ArrowTokenizer(self.serialized))

    def _over_text(
        self,
        method: Callable[[_ArrowTokenizer, pa.Array], pa.Array],
        text: Column | str,
        return_type: str,
    ) -> Column:
        return map_slices(
            make_valid_utf8(null_to_empty(text)),
            partial(self._in_task, method),
            return_type,
            _SLICE_BYTES,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, without BOS or EOS tokens. Null or empty text returns an empty array.

        Special tokens such as ``<s>`` are treated as plain text. Invalid UTF-8 is replaced with U+FFFD.
        """
        return self._over_text(_ArrowTokenizer.encode, text, "array<int>")

    def encode_verified(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids``, their ``parity`` with the ``sentencepiece`` library and ``round_trip``.

        The round trip fails if the model's normaliser changes the text or the text contains the metaspace marker.
        """
        return_type = "struct<token_ids:array<int>,parity:boolean,round_trip:boolean>"
        return self._over_text(_ArrowTokenizer.encode_verified, text, return_type)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text. A null array is treated as empty, and control tokens are skipped.

        Null and out-of-vocabulary ids decode as the unknown token, and each invalid UTF-8 byte as U+FFFD.
        """
        ids = coalesce(token_ids, array()).cast("array<long>")
        return map_slices(ids, partial(self._in_task, _ArrowTokenizer.decode), "string")


def encode_documents(
    docs: DataFrame, tokenizer: PieceTokenizer, verify: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per row, plus ``parity`` and ``round_trip`` if ``verify``.

    Rows are encoded independently without truncation, including duplicates and null ids. Null text is treated as
    empty, and empty input returns no rows. No shuffle is needed. Verification takes longer than the encoding itself.
    """
    encoded = (
        tokenizer.encode_verified("text")
        if verify
        else struct(tokenizer.encode("text").alias("token_ids"))
    )
    encoded_docs = docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )
    return encoded_docs.withColumn("n_tokens", size("token_ids").cast("long"))


def decode_documents(encoded_docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` with ``tokenizer.decode``, returning ``doc_id`` and ``text``."""
    return encoded_docs.select("doc_id", tokenizer.decode("token_ids").alias("text"))
