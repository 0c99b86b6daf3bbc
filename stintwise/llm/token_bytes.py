"""Paired encoding of the same bytes with two tokenizers, including each tokenizer's token-to-bytes mapping."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stintwise.llm.batches import flatten_lists, lengths_to_offsets, utf8_values
from stintwise.llm.piece_cache import PieceCache

# SentencePiece's space marker, and the bytes that byte-level BPE maps to the code point of the same value.
_METASPACE = "▁"
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_MISMATCH_ID = -1
_PIECE_BATCH_SIZE = 2048


class ByteLevelTokenizer:
    """Byte-level BPE tokenizer loaded from `tokenizers` JSON. Special tokens are encoded as plain text."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable_bytes)}
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        self.spellings = pa.array(
            (
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            )
        )

        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        self.parts_at_spaces = uses_regex and config["normalizer"] is None

    def encode(self, pieces: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.int32())
        )


class SentencePieceTokenizer:
    """Wraps a SentencePiece model that prepends a space to each text."""

    def __init__(self, definition: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=definition)
        tokens = self._model.id_to_piece(list(range(len(self._model))))
        self.spellings = pa.array(
            (
                bytes.fromhex(token[3:5])
                if self._model.is_byte(token_id)
                else token.replace(_METASPACE, " ").encode()
            )
            for token_id, token in enumerate(tokens)
        )
        self.parts_at_spaces = not any(
            re.search(f"[^{_METASPACE}]{_METASPACE}", token) for token in tokens
        )

    def encode(self, pieces: list[str]) -> pa.ListArray:
        """Encode space-prefixed pieces. The leading space is stripped because the model adds it back."""
        ids = self._model.encode([piece[1:] for piece in pieces], num_threads=1)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids))), np.fromiter(chain(*ids), np.int32)
        )


class PairedEncoder:
    """Encodes space-prefixed text with a byte-level BPE tokenizer (A) and a SentencePiece tokenizer (B).

    If neither tokenizer merges across the space before a word, each worker encodes each distinct word once. A shared
    cache stores each word's A ids followed by its B ids, which are offset by A's vocabulary size.
    """

    def __init__(self, definitions: tuple[bytes, bytes]) -> None:
        self._a = ByteLevelTokenizer(definitions[0])
        self._b = SentencePieceTokenizer(definitions[1])
        self.a_lengths, self.b_lengths = (
            pc.binary_length(tok.spellings).to_numpy() for tok in (self._a, self._b)
        )
        self._cache = PieceCache(self._encode_new)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's A ids and B ids. Both are empty for null or empty text, or if either round trip fails."""
        encoded = self._cache.encode(
            *_split_with_prefix_space(
                texts, self._a.parts_at_spaces and self._b.parts_at_spaces
            )
        )
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        b_offset = len(self.a_lengths)
        is_lossless = np.repeat(
            np.diff(lengths_to_offsets(ids == _MISMATCH_ID)[offsets]) == 0,
            np.diff(offsets),
        )

        def select_ids(mask: np.ndarray, id_offset: int) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                lengths_to_offsets(mask)[offsets], ids[mask] - id_offset
            )

        return select_ids(is_lossless & (ids < b_offset), 0), select_ids(
            is_lossless & (ids >= b_offset), b_offset
        )

    def _encode_new(self, pieces: list[bytes]) -> pa.ListArray:
        batches = (
            pieces[start : start + _PIECE_BATCH_SIZE]
            for start in range(0, len(pieces), _PIECE_BATCH_SIZE)
        )
        return pa.concat_arrays(list(map(self._encode_lot, batches)))

    def _encode_lot(self, pieces: list[bytes]) -> pa.ListArray:
        expected = pa.array(pieces, pa.binary())
        texts = [piece.decode(errors="replace") for piece in pieces]
        piece_indices, ids = [], []
        for tok, id_offset in ((self._a, 0), (self._b, len(self.a_lengths))):
            encoded = tok.encode(texts)
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(
                    encoded.offsets, tok.spellings.take(encoded.values)
                ),
                b"",
            )
            mismatches = np.flatnonzero(pc.not_equal(decoded, expected))
            piece_indices += [pc.list_parent_indices(encoded).to_numpy(), mismatches]
            ids += [
                flatten_lists(encoded) + id_offset,
                np.full(len(mismatches), _MISMATCH_ID, np.int32),
            ]
        piece_indices = np.concatenate(piece_indices)
        offsets = lengths_to_offsets(np.bincount(piece_indices, minlength=len(pieces)))
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(ids)[np.argsort(piece_indices, kind="stable")]
        )


def _split_with_prefix_space(
    texts: pa.Array, by_word: bool
) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and return its space-prefixed pieces, plus per-text piece offsets."""
    prefixed_texts = [text and b" " + text for text in utf8_values(texts)]
    buffer = b"".join(prefixed_texts)
    text_offsets = lengths_to_offsets(list(map(len, prefixed_texts)))
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[text_offsets] = True
    if by_word:
        data = np.frombuffer(buffer, np.uint8)
        space_offsets = np.flatnonzero(data == 0x20)
        prev1, prev2, prev3 = (
            data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
        )
        # Do not split whitespace runs. Non-ASCII whitespace and the metaspace have UTF-8 lead byte C2, E1, E2 or E3.
        follows_whitespace = (
            (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        is_boundary[
            space_offsets[~follows_whitespace & ~is_boundary[space_offsets + 1]]
        ] = True
    offsets = np.flatnonzero(is_boundary)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(buffer)
    )
    return pieces, np.searchsorted(offsets, text_offsets)
