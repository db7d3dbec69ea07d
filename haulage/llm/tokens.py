"""Token ids of whole texts by a public vocabulary file, each distinct word encoded once.

The tokenizers library spends most of its time on splitting and merging the same words
again and again. A text is therefore cut before every single space that a visible
character follows, which no vocabulary used here merges across, and the ids of each piece
are kept. What is not certain to encode piece by piece goes through the library whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

#: Pieces whose ids one Python process keeps. Later ones are encoded each time they occur;
#: frequent pieces come early, so few are.
KEPT_PIECES = 1_000_000
#: Pieces longer than this are not kept.
KEPT_CHARS = 64


def default_vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

#: Words of letters, each with at most one mark behind it, on lines of their own.
PLAIN = re.compile(r" ?[^\W\d_]+[.,]?(?:\n[^\W\d_]+[.,]?)*")
PARTS = re.compile(r" ?[^\W\d_]+|[.,\n]")
#: A space that white space or the end follows.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: Byte-level vocabularies name a byte by the character of that number where it is
#: printable; the others get the characters from 256 on, in order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_NAMES = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}
SPACE_NAME = chr(BYTE_NAMES[32])


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``encode`` returns the ids as bytes, little-endian, 16 bits each (no vocabulary here
    has more than 65,536 entries). A null text counts as empty and has no ids.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        if self.library.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path}: more than 65,536 ids")
        added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.word_ends = self.library.normalizer is not None  # white space is dropped
        self.kept: dict[str, bytes] = {}

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint16).tobytes() for e in found]

    def _pieces(self, text: str) -> list[str]:
        if self.word_ends:
            return text.replace("\n", " ").split(" ")
        if LOOSE_SPACE.search(text):  # white space before white space stays together
            return re.split(r"(?= \S)", text)
        first, *rest = text.split(" ")
        pieces = [" " + piece for piece in rest]
        return [first, *pieces] if first else pieces

    def encode(self, texts: list[str | None]) -> list[bytes]:
        kept, cut = self.kept, []
        for text in texts:
            text = text or ""
            cut.append([text] if self.special.search(text) else self._pieces(text))
        out = []
        waiting = dict.fromkeys(set().union(*cut).difference(kept), b"")
        if waiting:
            self._fill(waiting)
        for pieces in cut:
            try:
                out.append(b"".join(map(kept.__getitem__, pieces)))
            except KeyError:
                out.append(b"".join([kept[p] if p in kept else waiting[p] for p in pieces]))
        return out

    def _word(self, word: str) -> bytes | None:
        """Ids of a word of letters, with or without a space before it, straight from the
        merge model; None if the vocabulary's normalizer might change the word."""
        if self.word_ends:
            if word.isascii():
                word = word.lower()
            elif not (word.islower() and is_normalized("NFC", word)):
                return None
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_NAMES)
        elif word[0] == " ":
            word = SPACE_NAME + word[1:]
        return array("H", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _fill(self, waiting: dict[str, bytes]) -> None:
        """Ids of new pieces. Words and the marks behind them are encoded apart, as the
        vocabulary's own splitting does, so that "word," costs little once "word" is known."""
        kept, parts, new, whole = self.kept, {}, {}, {}
        for piece in waiting:
            letters = piece[1:] if piece[:1] == " " else piece
            if letters.isalpha():
                found = (piece,)
            elif letters[:-1].isalpha() and letters[-1] in ".,":
                found = word, mark = piece[:-1], piece[-1]
                if word in kept and mark in kept:
                    new[piece] = kept[word] + kept[mark]
                    continue
                parts[piece] = found
            elif PLAIN.fullmatch(piece):
                parts[piece] = found = PARTS.findall(piece)
            else:
                whole[piece] = b""
                continue
            for part in found:
                if part not in kept and part not in new and part not in whole:
                    ids = self._word(part) if part.lstrip(" ").isalpha() else None
                    if ids is None:
                        whole[part] = b""
                    else:
                        new[part] = ids
        new.update(zip(whole, self._encode_all(list(whole))))
        for piece, found in parts.items():
            new[piece] = b"".join([new[p] if p in new else kept[p] for p in found])
        for piece, ids in new.items():
            if piece in waiting:
                waiting[piece] = ids
            if len(kept) < KEPT_PIECES and len(piece) <= KEPT_CHARS:
                kept[piece] = ids


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
