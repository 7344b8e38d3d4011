"""Exact token ids from a tokenizer file, remembering the pieces seen before.

Encoding a text is far slower than looking up its words.  Both kinds of
vocabulary used here never join characters across the start of white space, so
the ids of a text are those of its pieces, one after the other: only pieces not
met before go through the tokenizer library.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache

#: Unicode's white space, which the tokenizer library's patterns mean by \s.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space stays with the word after it: byte-level vocabularies encode it.
_SPACED = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def _words(text: str) -> list[bytes]:
    # Of bytes, lower() and split() know ASCII letters and white space only.  A vocabulary
    # that drops white space lower-cases as well, but not the names of special tokens.
    content = text.encode()
    return content.split() if b"<|" in content else content.lower().split()


def tokenizer_path(name: str) -> str:
    """A tokenizer file: a path, or a name in the folder that TOKENIZER_DIR names."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_version(name: str) -> str:
    """Digest of a tokenizer file; counts made with another version never mix."""
    with open(tokenizer_path(name), "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()[:16]


class PieceEncoder:
    """Encodes texts piece by piece.

    ``drops_space`` tells that the vocabulary ignores white space.  The memory
    is emptied once the pieces in it exceed ``limit`` characters, which costs
    time but never changes a result.
    """

    def __init__(self, name: str, drops_space: bool, limit: int = 12_000_000):
        from tokenizers import Tokenizer, normalizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        self.tokenizer, self.plain = (Tokenizer.from_file(tokenizer_path(name)) for _ in range(2))
        # Lower-case ASCII needs no normalising, which takes a good part of the time.
        self.plain.normalizer = normalizers.Sequence([])
        self.split, self.decode = (_words, bytes.decode) if drops_space else (_SPACED.findall, str)
        self.limit, self.held = limit, 0
        self.known: dict[str | bytes, bytes] = {}

    def pieces(self, texts: list[str]) -> list[list[str | bytes]]:
        """The pieces of each text, all of them known afterwards."""
        if self.held > self.limit:
            self.known.clear()
            self.held = 0
        split = [self.split(text) for text in texts]
        new = set().union(*split).difference(self.known)
        plain = {p for p in new if p.isascii() and p == p.lower()}
        for tokenizer, part in ((self.plain, list(plain)), (self.tokenizer, list(new - plain))):
            encoded = tokenizer.encode_batch_fast(list(map(self.decode, part)), add_special_tokens=False)
            self.known.update(zip(part, [array("I", e.ids).tobytes() for e in encoded]))
        self.held += sum(map(len, new))
        return split

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit numbers."""
        return [b"".join(map(self.known.__getitem__, split)) for split in self.pieces(texts)]

    def counts(self, texts: list[str]) -> list[int]:
        """The number of ids of each text."""
        return [len(ids) // 4 for ids in self.ids(texts)]


@lru_cache(maxsize=1)
def process_encoder(name: str, drops_space: bool) -> PieceEncoder:
    """The encoder of this worker process: its tasks share the pieces they have met."""
    return PieceEncoder(name, drops_space)
