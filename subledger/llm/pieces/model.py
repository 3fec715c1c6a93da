"""Reading a SentencePiece model file, and rebuilding it from the parts of the `tokenizers` library."""

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

METASPACE = "▁"

# Model type and piece type enum values from sentencepiece_model.proto.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Penalty that a unigram model subtracts from its minimum score for an unknown character.
_UNKNOWN_PENALTY = 10.0
# Unigram score for user-defined pieces, high enough to beat any other segmentation of the same text.
_SYMBOL_SCORE = -0.1


def default_model_path() -> str:
    """Return the path to the 32k-piece model in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. `pieces` holds (text, score, type) tuples, indexed by token id."""

    pieces: list[tuple[str, float, int]]
    model_type: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse the serialized protobuf. Raise `ValueError` if the model cannot be converted exactly."""
        fields = list(_fields(content))
        pieces = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer, normaliser, denormaliser = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (2, 3, 5)
        )
        model = cls(
            pieces=[
                (
                    p[1].decode(),
                    struct.unpack("<f", p.get(2, bytes(4)))[0],
                    p.get(3, NORMAL),
                )
                for p in pieces
            ],
            model_type=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(2, b""),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_spaces=bool(normaliser.get(4, True)),
        )
        piece_types = {piece_type for _, _, piece_type in model.pieces}
        unsupported = {
            "word and character models": model.model_type not in (UNIGRAM, BPE),
            "models without an unknown piece": UNKNOWN not in piece_types,
            "unused pieces": UNUSED in piece_types,
            "spaces as suffixes or unescaped": trainer.get(24, False)
            or not normaliser.get(5, True),
            "denormalisation rules": denormaliser.get(2),
        }
        if detected := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"not supported: {', '.join(detected)}")
        return model

    @property
    def splits_at_spaces(self) -> bool:
        """Whether encoding word by word produces the same pieces as encoding the full text."""
        return self.add_dummy_prefix and not any(
            METASPACE in text.lstrip(METASPACE) for text, _, _ in self.pieces
        )

    @cached_property
    def symbols(self) -> list[str]:
        """The user-defined pieces, longest first. They are never normalised, split or merged."""
        return sorted(
            (text for text, _, piece_type in self.pieces if piece_type == USER_DEFINED),
            key=len,
            reverse=True,
        )

    def prepared(self, texts: list[str]) -> list[str]:
        """Preprocess texts for `tokenizer`.

        The library's normalisers cannot skip `symbols`, so text is normalised here if the model defines any.
        """
        if not self.symbols:
            return texts
        symbol_re, (char_normaliser, space_normaliser) = (
            re.compile(f"({'|'.join(map(re.escape, self.symbols))})"),
            self._normalisers,
        )

        def normalise(text: str) -> str:
            parts = symbol_re.split(text)
            parts[::2] = map(char_normaliser.normalize_str, parts[::2])
            return space_normaliser.normalize_str("".join(parts))

        return list(map(normalise, texts))

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that matches SentencePiece on `prepared` texts. Remove control pieces before decoding."""
        # Normalisation replaces every space, so a leading space stops input text from matching these pieces.
        tokens = [
            f" {text}" if piece_type in (UNKNOWN, CONTROL) else text
            for text, _, piece_type in self.pieces
        ]
        unk_id = [piece_type for _, _, piece_type in self.pieces].index(UNKNOWN)
        tokenizer = Tokenizer(
            self._bpe(tokens, unk_id)
            if self.model_type == BPE
            else self._unigram(tokens, unk_id)
        )
        if not self.symbols:
            tokenizer.normalizer = normalizers.Sequence(list(self._normalisers))
        elif self.model_type == BPE:
            tokenizer.add_tokens(
                [AddedToken(text, normalized=False) for text in self.symbols]
            )
        steps = [
            decoders.Replace(tokens[unk_id], self.unknown_surface),
            decoders.Replace(METASPACE, " "),
        ]
        steps += [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Strip(" ", left=int(self.add_dummy_prefix)),
        ]
        tokenizer.decoder = decoders.Sequence(steps)
        return tokenizer

    @cached_property
    def _normalisers(self) -> tuple[normalizers.Normalizer, normalizers.Normalizer]:
        """The character normaliser and the space normaliser, in the order they are applied."""
        char_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        space_steps = []
        if self.remove_extra_spaces:
            space_steps.append(
                normalizers.Replace(Regex(rf"\A +| (?= )|[ {METASPACE}]+\z"), "")
            )
        if self.add_dummy_prefix:
            space_steps.append(normalizers.Prepend(METASPACE))
        return normalizers.Sequence(char_steps), normalizers.Sequence(
            [*space_steps, normalizers.Replace(" ", METASPACE)]
        )

    def _bpe(self, tokens: list[str], unk_id: int) -> models.BPE:
        """Build the BPE model. The file stores no merges, so use every pair that forms a piece, highest score first.

        SentencePiece breaks ties by taking the leftmost pair, so merges with a longer left piece rank first.
        """
        scores = {
            text: score
            for text, score, piece_type in self.pieces
            if piece_type == NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        return models.BPE(
            vocabulary,
            merges,
            cache_capacity=0,
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Unigram:
        """Build the unigram model. Byte pieces score low enough that their literal text never encodes to them."""
        unk_score = (
            min(score for _, score, piece_type in self.pieces if piece_type == NORMAL)
            - _UNKNOWN_PENALTY
        )
        scores = [
            {BYTE: len(text) * unk_score, USER_DEFINED: _SYMBOL_SCORE}.get(
                piece_type, score
            )
            for text, score, piece_type in self.pieces
        ]
        return models.Unigram(list(zip(tokens, scores)), unk_id, self.byte_fallback)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("not a SentencePiece model")
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("not a SentencePiece model")
