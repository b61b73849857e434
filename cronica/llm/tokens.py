"""Token ids of whole texts through the tokenizers library, with a memory for words seen before."""

from __future__ import annotations

import os
import re
import struct
from itertools import chain

from tokenizers import Tokenizer

# Parts of texts remembered by one task before it starts afresh.
REMEMBERED = 400_000
LETTER = "A-Za-zÀ-ÖØ-öø-įı-ɏ"  # without İ, which becomes a letter and a mark in lower case
PUNCTUATION = r"!-&(-/:-@\[-`{-~"  # without the apostrophe
# Places where a token always ends: before a single blank, before and after a single line break, and before punctuation.
CUT = rf"(?<=\S)(?= \S|\n[{LETTER}])|(?<=\S\n)(?=[{LETTER}])|(?<=[{LETTER}])(?=[{PUNCTUATION}])"
# What stands between two such places: mostly a word, which is tried first as it is found faster.
PART = re.compile(rf" ?[{LETTER}]+(?= \S|\n[{LETTER}]|[{PUNCTUATION}]|\Z)|.+?(?:{CUT}|\Z)", re.DOTALL)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    Byte-level and word-level BPE never join characters across a single blank, so the parts of a text between
    blanks, line breaks and punctuation are encoded once and remembered.  Texts with the string of an
    added token are encoded in one piece.  So the ids are always those of a plain call of the library on the whole text.

    A word of letters only is one piece for the library's BPE model, and its letters change one by one on their
    way there.  Such words go to the model at once, as normalizer and pre-tokenizer take longer than the model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.model = tokenizer, Tokenizer(tokenizer.model)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or r"(?!)")
        self.letters = self._letters()
        self.word = re.compile(f" ?[{''.join(map(chr, self.letters)).strip()}]+" if self.letters else r"(?!)")
        self.parts: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        """What the BPE model gets to see of a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _letters(self) -> dict[int, str]:
        """What the model sees of each letter, and of a blank before a word; empty if words may reach it in several pieces."""
        alone = {c: self._pieces(c) for c in re.findall(f"[{LETTER}]", "".join(map(chr, range(0x250))))}
        seen = {ord(c): pieces[0] for c, pieces in alone.items() if len(pieces) == 1}
        word = "".join(map(chr, seen))
        piece, after = word.translate(seen), self._pieces(" " + word)
        if self._pieces(word) != [piece] or len(after) != 1 or not after[0].endswith(piece):
            return {}
        return seen | {ord(" "): after[0].removesuffix(piece)}

    def _ids(self, tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (x.ids for x in found)]

    def _learn(self, parts: set[str]) -> None:
        words = list(filter(self.word.fullmatch, parts))
        self.parts.update(zip(words, self._ids(self.model, [w.translate(self.letters) for w in words])))
        others = list(parts.difference(words))
        self.parts.update(zip(others, self._ids(self.tokenizer, others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        split = [None if self.added.search(t) else PART.findall(t) for t in texts]
        self._learn(set(chain.from_iterable(filter(None, split))).difference(self.parts))
        return [self._ids(self.tokenizer, [text])[0] if parts is None else b"".join(map(self.parts.__getitem__, parts))
                for text, parts in zip(texts, split)]


_TOKENIZERS: dict[int, Tokenizer] = {}


def encoder(tokenizer: bytes) -> Encoder:
    """An encoder for a tokenizer file's content, which this worker process parses only once.

    The words it remembers go with it, so a worker that turns to other work holds none of them.
    """
    name = hash(tokenizer)
    if name not in _TOKENIZERS:
        _TOKENIZERS[name] = Tokenizer.from_buffer(tokenizer)
    return Encoder(_TOKENIZERS[name])
