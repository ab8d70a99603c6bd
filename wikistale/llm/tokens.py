"""Token ids of whole texts; each distinct word is encoded once and then looked up."""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

# Words kept per Python worker, and the longest one kept: about 100 MB at most.
WORDS = 400_000
LONGEST = 64
# Latin letters, then perhaps punctuation other than an apostrophe.
PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\\[-`{-~]*)")


class Encoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers.

    It serves tokenizers that ignore case, drop white space and never merge
    letters with white space or punctuation: a text's ids are those of its
    words, and a word's those of its letters and then of what follows them.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = struct.pack("<I", end_id)
        # How the vocabulary writes each of these letters.
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {ord(c): spelled(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c.isalpha()}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        match = PLAIN.fullmatch(text)
        if not match:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        elif match[2] or match[1] != match[1].lower():
            found = self[match[1].lower().encode()] + (self[match[2].encode()] if match[2] else b"")
        else:
            ids = [token.id for token in self.tokenizer.model.tokenize(text.translate(self.letters))]
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST:
            if len(self) >= WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, then the end id."""
        return b"".join(map(self.__getitem__, text.split())) + self.end


@lru_cache(maxsize=1)
def encoder(definition: str, end_id: int) -> Encoder:
    """The encoder of this Python worker, which later tasks find with the words of earlier ones."""
    return Encoder(definition, end_id)


def shared_definition(spark: SparkSession, path: str):
    """The tokenizer's file (a few megabytes) as a broadcast value; only the driver needs the path."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
