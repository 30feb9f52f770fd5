"""A tokenizers-library vocabulary on every worker, and word-wise encoding with it."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words that a worker remembers the ids of; about 100 bytes each.
REMEMBERED = 400_000

#: Characters of the longest word that is remembered.
LONGEST = 64

_LOADED: dict[int, Tokenizer] = {}

#: A space inside a run of white space: byte-level splitting depends on what surrounds it.
INNER_SPACE = re.compile(r"\s \s")


def load(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation and padding; one for each worker."""
    key = hash(definition)
    if key not in _LOADED:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _LOADED[key] = tokenizer
    return _LOADED[key]


#: Words that are split here as the library would split them: Latin letters, digits and ASCII punctuation,
#: except the brackets and bars that special tokens are written with.
_LETTERS, _DIGITS = "A-Za-zÀ-ÖØ-öø-ÿ", "0-9"
_PLAIN = re.compile(rf"[ \n.,;:!?'\"()\-#$%&*+/=@\\^_`{{}}~{_LETTERS}{_DIGITS}]*")

#: The split pattern of byte-level vocabularies that name none of their own.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte.

    Printable characters of Latin-1 stand for themselves, those from U+0100 on
    for the other bytes, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def plain_splitter(definition: str) -> tuple[re.Pattern[str], bool] | None:
    """How a vocabulary splits plain words, and whether it reads them in lower case; none if it works otherwise."""
    parts = json.loads(definition)
    rules, steps = parts["normalizer"] or {}, parts["pre_tokenizer"] or {}
    rules = {r["type"] for r in rules.get("normalizers", [rules] if rules else [])}
    steps = steps.get("pretokenizers", [steps])
    if parts["model"]["type"] != "BPE" or rules - {"NFC", "Replace", "Lowercase"} or steps[-1].get("type") != "ByteLevel" or steps[-1]["add_prefix_space"]:
        return None
    if len(steps) == 1 and steps[0]["use_regex"] and not rules:
        pattern = _BYTE_LEVEL
    elif len(steps) == 2 and steps[0]["type"] == "Split" and steps[0]["invert"] and steps[0]["behavior"] == "Removed" and not steps[1]["use_regex"]:
        pattern = steps[0]["pattern"].get("Regex", "")
    else:
        return None
    return re.compile(pattern.replace(r"\p{L}", _LETTERS).replace(r"\p{N}", _DIGITS)), "Lowercase" in rules


class WordIds(dict):
    """Ids of words, beginning with ``known`` ones.  Others are encoded when met, and the first of them remembered.

    Most words are plain; their parts go straight to the vocabulary's merges,
    which is several times faster than the library's way for whole texts.
    """

    def __init__(self, definition: str, known: Iterable[tuple[str, bytes]] = ()):
        super().__init__(known)
        self.tokenizer, self.parts = load(definition), {}
        self.merges, self.splitter = self.tokenizer.model, plain_splitter(definition)
        self.characters = dict(enumerate(byte_characters()))

    def _merge(self, part: str) -> bytes:
        # ASCII letters and digits stand for themselves.
        symbols = part if part.isascii() and part.isalnum() else part.encode().decode("latin-1").translate(self.characters)
        return array("I", [token.id for token in self.merges.tokenize(symbols)]).tobytes()

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = self._merge(part)
            if len(self.parts) < REMEMBERED:
                self.parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        remember = len(self) < REMEMBERED and len(word) <= LONGEST
        if not self.splitter or len(word) > LONGEST or not _PLAIN.fullmatch(word):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            pattern, lower = self.splitter
            parts = pattern.findall(word.lower() if lower else word)
            # A word of one part is remembered once, as a word while there is room.
            ids = self._merge(parts[0]) if remember and len(parts) == 1 else b"".join(map(self._part, parts))
        if remember:
            self[word] = ids
        return ids


def split_plain(words: pa.Array, ids: WordIds) -> pa.ListArray:
    """Parts of words without white space that can be encoded by themselves: those of a plain word, and any other word whole.

    Far fewer parts are distinct than words, as punctuation and capitals make new words of known ones.
    """
    # Arrow's patterns cannot look around.
    if ids.splitter and "(?" not in ids.splitter[0].pattern:
        pattern, lower = ids.splitter
        plain = pc.and_(pc.match_substring_regex(words, f"^{_PLAIN.pattern}$"), pc.less_equal(pc.binary_length(words), LONGEST))
        # What the pattern does not match is dropped.
        cut = pc.replace_substring_regex(pc.utf8_lower(words) if lower else words, f"({pattern.pattern})|.", r"\1 ")
        words = pc.if_else(plain, cut, words)
    return pc.split_pattern(words, " ")


_MET: dict[int, WordIds] = {}


def met_words(definition: str) -> WordIds:
    """The words that this worker has met with a vocabulary; each task goes on with those of earlier ones."""
    key = hash(definition)
    if key not in _MET:
        _MET[key] = WordIds(definition)
    return _MET[key]
