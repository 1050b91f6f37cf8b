"""Parse a SentencePiece model protobuf and rebuild the model with the ``tokenizers`` library."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

METASPACE = "▁"

# Enum values from the public SentencePiece model format: piece types and the two subword algorithms.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary entry. Its token ID is its index in the vocabulary."""

    text: str
    score: float
    kind: int


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value |= (data[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | data[pos] << shift, pos + 1


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, bytes otherwise."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            (value,), pos = struct.unpack_from(f"{length}s", message, pos), pos + length
        fields[tag >> 3].append(value)
    return fields


def _get_last_value(
    fields: dict[int, list], field_number: int, default: int | bytes
) -> int | bytes:
    return fields[field_number][-1] if fields[field_number] else default


def _parse_piece(message: bytes) -> Piece:
    fields = _parse_fields(message)
    (score,) = struct.unpack("<f", _get_last_value(fields, 2, bytes(4)))
    return Piece(fields[1][-1].decode(), score, _get_last_value(fields, 3, NORMAL))


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the normalization, segmentation and decoding settings of a SentencePiece model."""

    serialized: bytes
    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_dummy_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a ``ModelProto``. Raises ``ValueError`` unless it is a unigram or BPE model that marks word starts."""
        try:
            model = _parse_fields(serialized)
            pieces = tuple(map(_parse_piece, model[1]))
            trainer_spec, normalizer_spec = (
                _parse_fields(b"".join(model[field_number])) for field_number in (2, 3)
            )
        except (IndexError, KeyError, TypeError, struct.error) as error:
            raise ValueError("not a SentencePiece model") from error
        algorithm = _get_last_value(trainer_spec, 3, UNIGRAM)
        marks_word_ends = _get_last_value(trainer_spec, 24, 0)
        escapes_spaces = _get_last_value(normalizer_spec, 5, 1)
        if (
            not pieces
            or algorithm not in (UNIGRAM, BPE)
            or marks_word_ends
            or not escapes_spaces
        ):
            raise ValueError(
                "only unigram and BPE models that mark the start of words are supported"
            )
        return cls(
            serialized=serialized,
            pieces=pieces,
            algorithm=algorithm,
            byte_fallback=bool(_get_last_value(trainer_spec, 35, 0)),
            unknown_surface=_get_last_value(trainer_spec, 44, " ⁇ ".encode()).decode(),
            character_map=_get_last_value(normalizer_spec, 2, b""),
            adds_dummy_prefix=bool(_get_last_value(normalizer_spec, 3, 1)),
            trims_spaces=bool(_get_last_value(normalizer_spec, 4, 1)),
        )

    @property
    def unknown_id(self) -> int:
        """The token ID used for out-of-vocabulary input."""
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    @property
    def keeps_words_apart(self) -> bool:
        """Whether words can be encoded independently because no piece extends into the spaces after a word."""
        texts = [piece.text for piece in self.pieces]
        return METASPACE in texts and not any(
            METASPACE in text.lstrip(METASPACE) for text in texts
        )

    def surface(self, piece: Piece) -> bytes:
        """Return the decoded bytes of a piece."""
        if piece.kind == BYTE:
            return bytes.fromhex(piece.text[3:-1])
        return (
            {CONTROL: "", UNKNOWN: self.unknown_surface}
            .get(piece.kind, piece.text.replace(METASPACE, " "))
            .encode()
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build a normalizer for character mapping and space trimming, or return ``None`` if neither applies."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.trims_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {METASPACE}]+\z"), "")
            )
        return normalizers.Sequence(steps) if steps else None

    def segmenter(self) -> Tokenizer:
        """Build a tokenizer that replaces spaces with the metaspace marker and then applies the subword model.

        Its input must already be normalized and include any dummy prefix.
        """
        tokenizer = self._unigram() if self.algorithm == UNIGRAM else self._byte_pairs()
        tokenizer.normalizer = normalizers.Replace(" ", METASPACE)
        user_defined_tokens = [
            piece.text for piece in self.pieces if piece.kind == USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=True) for text in user_defined_tokens]
        )
        return tokenizer

    def _unigram(self) -> Tokenizer:
        # Input must never match a special piece literally. Normalized text has no spaces, so a space prefix prevents
        # a match. Byte fallback needs the byte piece names unchanged, so split those in the input instead.
        special_kinds = (UNKNOWN, CONTROL, UNUSED)
        vocab = [
            (" " * (piece.kind in special_kinds) + piece.text, piece.score)
            for piece in self.pieces
        ]
        tokenizer = Tokenizer(
            models.Unigram(vocab, self.unknown_id, self.byte_fallback)
        )
        if self.byte_fallback:
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )
        return tokenizer

    def _byte_pairs(self) -> Tokenizer:
        # The model stores no merge list: any two pieces that concatenate to a third merge, highest score first. Ties
        # go to the leftmost pair, which in a run of one character is the pair with the longest left part.
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = (
            (text[:pos], text[pos:]) for text in scores for pos in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocab = {piece.text: token_id for token_id, piece in enumerate(self.pieces)}
        unk_options = {"unk_token": self.pieces[self.unknown_id].text, "fuse_unk": True}
        return Tokenizer(
            models.BPE(
                vocab,
                merges,
                cache_capacity=0,
                byte_fallback=self.byte_fallback,
                **unk_options,
            )
        )
