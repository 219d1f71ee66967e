"""Byte-level BPE encoding of text columns inside Spark tasks.

A byte-level BPE first splits a text by a pattern and never merges across the
splits. One of them always lies before a single space or line break between two
visible characters. Texts are therefore cut there, each distinct piece is encoded
once per worker, and a text's ids are the joined ids of its pieces: the same ids as
encoding the text whole, for a fraction of the time, since most pieces repeat.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

# White space as the vocabulary's split pattern sees it. Python's own \s also has
# the separators U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUN_OF_SPACE = re.compile(f"[{SPACE}]{{2}}")
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

# A worker remembers the ids of its first pieces, which include the frequent ones,
# up to this many and this long, so its memory stays bounded.
MOST_KEPT = 600_000
LONGEST_KEPT = 64


SIMPLE = re.compile(f" ?[^{SPACE}']+")
# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others,
# in order, as the characters from U+0100.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SIGNS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in PRINTED)}


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, adding no special tokens.

    A text that spells one out, such as an end mark, gets its id there.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        self.alone: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text, joined as bytes; none for null."""
        if not text:
            return b""
        if any(mark in text for mark in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if RUN_OF_SPACE.search(text):
            return self._join(PIECE.findall(text), "", self.alone)
        # After a space stands a piece, or a line break with its piece.
        first, *rest = text.replace("\n", " \n").split(" ")
        return self._join([first] if first else [], "", self.alone) + self._join(rest, " ", self.known)

    def _join(self, pieces: list[str], before: str, known: dict[str, bytes]) -> bytes:
        found = list(map(known.get, pieces))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    p = pieces[i]
                    found[i] = ids = self._ids(p if p[:1] == "\n" else before + p)
                    if len(known) < MOST_KEPT and len(p) <= LONGEST_KEPT:
                        known[p] = ids
        return b"".join(found)

    def _ids(self, piece: str) -> bytes:
        # No merge joins letters, digits, signs and white space, but for contractions
        # and a leading space, so a short piece needs no splitting first.
        if SIMPLE.fullmatch(piece):
            ids = [t.id for t in self.merge(piece.encode().decode("latin-1").translate(BYTE_SIGNS))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return array("I", ids).tobytes()


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)
