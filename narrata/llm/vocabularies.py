"""Published tokenizer vocabularies: their encoders and the bytes of their tokens.

Files are read once where the job starts and travel to the tasks as bytes.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

# How byte-level BPE cuts a text before merging: contractions, letters, digits, other signs, white space.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
# Runs of white space that are too long for the pattern's lookahead.
_LONG_SPACE = 100_000
_LONG_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG_SPACE)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The vocabulary file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class TokenBytes:
    """The bytes of every token of a vocabulary, end to end."""

    def __init__(self, spelled: list[bytes]) -> None:
        self.lengths = np.array([len(b) for b in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """What the tokens spell, as one array of bytes."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.letters[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(total)]


class ByteLevel:
    """Byte-level BPE by a rank file; the one special token follows the ranked ones."""

    def __init__(self, ranks: bytes) -> None:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        special = {END_OF_TEXT: len(known)}
        self._words = tiktoken.Encoding("words", pat_str=PRETOKENS, mergeable_ranks=known, special_tokens=special)
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=known, special_tokens={})
        self.tokens = TokenBytes([self._words.decode_single_token_bytes(i) for i in range(len(known) + 1)])

    def encode(self, text: str, special: bool) -> list[int]:
        """Token ids of a text; ``special`` turns the special token's string into that token."""
        allowed = {END_OF_TEXT} if special else set()
        words = lambda part: self._words.encode(part, allowed_special=allowed, disallowed_special=())
        if len(text) < _LONG_SPACE:
            return words(text)
        out, start = [], 0
        for run in _LONG_SPACES.finditer(text):
            # The last space before a word belongs to the word.
            last = run.end() == len(text) or special and text.startswith(END_OF_TEXT, run.end())
            stop = run.end() - (not last)
            out += words(text[start : run.start()]) + self._whole.encode_ordinary(text[run.start() : stop])
            start = stop
        return out + words(text[start:])


@lru_cache(maxsize=2)
def byte_level(ranks: bytes) -> ByteLevel:
    return ByteLevel(ranks)


@lru_cache(maxsize=2)
def word_pieces(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def word_piece_tokens(model: bytes) -> TokenBytes:
    """The bytes of word pieces; U+2581 stands for a space and ``<0xHH>`` for a byte."""
    pieces = word_pieces(model)
    spelled = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        spelled.append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
    return TokenBytes(spelled)
