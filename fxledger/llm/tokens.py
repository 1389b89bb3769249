"""Whole texts to token ids with a public tokenizer file, a word at a time.

Invented and natural prose repeats most of its words, and the ``tokenizers``
library spends most of its time on splitting and on words it has met before.
``TextEncoder`` cuts a text where no token can cross, asks the library for
each piece once, and joins the remembered ids; texts whose white space makes
such cuts unsafe, or that hold the string of an added token, are encoded whole.
The ids equal those of ``encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from functools import lru_cache
from itertools import count
from struct import pack

from tokenizers import Tokenizer

_ONE_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: White space next to a space, or white space beyond ASCII: tokens may cross a cut there.
_RUNS = re.compile(rb" [\t-\r ]|[\t-\r] |\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_COMBINING = re.compile(rb"[\xcc\xcd]")
_MARKS = b".,!|*#$%&?:;"


def _byte_letters() -> str:
    """The letters that byte-level tokenizers write for the bytes 0 to 255:
    printable Latin-1 stands for itself, the others follow from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = count(256)
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


_LETTERS = _byte_letters()


def _adjoining_spaces(raw: bytes) -> bool:
    return b"  " in raw.translate(_ONE_SPACE)  # several times faster than a regex


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; a dict of the words met so far.

    Where white space leads the next word, a key that doesn't begin with a line
    break stands for the word after a space.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        """``path``: a tokenizer file whose pre-tokenizer is byte-level, with
        white space either dropped or leading the next word.
        ``remembered``: words kept at a time, which bounds memory."""
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.normalizer, self.limit = self.tokenizer.normalizer, remembered
        self.drops_space = not self._whole(" ")
        self.tokenize = self.tokenizer.model.tokenize
        self.marks: dict[bytes, bytes] = {}

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: bytes) -> bytes:
        """Ids of a run of letters or of marks, from the model itself."""
        ids = [t.id for t in self.tokenize(charmap_decode(piece, "strict", _LETTERS)[0])]
        return pack(f"<{len(ids)}I", *ids)

    def _run_of_marks(self, marks: bytes) -> bytes:
        if marks not in self.marks:
            self.marks[marks] = self._piece(marks)
        return self.marks[marks]

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(_MARKS)
        if len(core) < len(word) and core[-1:].isalpha():  # most words are also met without their marks
            out = self[core] + self._run_of_marks(word[len(core):])
        elif word.isalpha() and word.islower() if self.normalizer else word.decode().isalpha():
            out = self._piece(word if self.drops_space else b" " + word)
        else:
            out = self._word(word.decode() if self.drops_space or word[:1] == b"\n" else " " + word.decode())
        self[word] = out
        return out

    def _word(self, text: str) -> bytes:
        if self.normalizer and not (text.isascii() and text == text.lower()):
            normal = self.normalizer.normalize_str(text)
            return self._line_part(normal) if normal.rstrip(_MARKS.decode()).isalpha() else self._whole(text)
        if not self.drops_space and "\n" in text[:-1] and not _adjoining_spaces(text.encode()):
            first, *rest = text.split("\n")
            return self._line_part(first) + b"".join(self._run_of_marks(b"\n") + self._line_part(r) for r in rest)
        return self._line_part(text)

    def _line_part(self, text: str) -> bytes:
        core = text.rstrip(_MARKS.decode())
        letters = core if self.drops_space else core.removeprefix(" ")
        if letters.isalpha():
            return self._piece(core.encode()) + (self._run_of_marks(text[len(core):].encode()) if len(core) < len(text) else b"")
        return self._whole(text) if text else b""

    def encode(self, text: str | None) -> bytes:
        raw = (text or "").encode()
        lower = raw.lower()
        if any(t in lower for t in self.added):  # in capitals it is ordinary text, but its lower-cased word isn't
            return self._whole(text)
        start = b""
        if self.drops_space:
            words = (raw if _COMBINING.search(raw) else lower).split()
        else:
            if not _adjoining_spaces(raw) and (raw.isascii() or not _WIDE_SPACE.search(text)):
                raw = raw.replace(b"\n", b" \n")  # a single line break is a piece of its own
            elif _RUNS.search(raw):
                return self._whole(text)
            head, *words = raw.split(b" ")
            start = self._word(head.decode())
        out = start + b"".join(map(self.__getitem__, words))
        if len(self) > self.limit:
            self.clear()
            self.marks.clear()
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
