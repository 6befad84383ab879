"""Splitting texts into the pieces that a tokenizer merges separately.

A byte-pair tokenizer first splits a text by a pattern and then merges bytes within each piece, so the
tokens of a text are those of its pieces, one after the other. Pieces repeat, so their tokens are looked
up. The split here covers the characters of ``PLAIN``, where it provably equals the library's; a text with
any other character, or with a special token's string, goes through the library whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# ASCII, Latin letters with their marks and common typographic signs; not the dotted capital I, whose lower case is
# two characters, nor the separators U+001C to U+001F, which only Python takes for white space.
PLAIN = "\\x00-\\x1b\\x20-\\u012f\\u0131-\\u017f\\u2010-\\u2027"
CHARACTERS = [c for c in map(chr, range(0x2028)) if re.match(f"[{PLAIN}]", c)]


def _members(kind: str) -> str:
    return "".join(map(re.escape, (c for c in CHARACTERS if regex.match(kind, c))))


SPACES = [c for c in CHARACTERS if regex.match(r"\p{White_Space}", c)]
LETTER, NUMBER, SPACE = _members(r"\p{L}"), _members(r"\p{N}"), _members(r"\p{White_Space}")
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
WITH_SPACES = re.compile(
    f" ?[{LETTER}]+| ?[{NUMBER}]+|{ENDINGS}| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WITHOUT_SPACES = re.compile(f"[{LETTER}]+|[{NUMBER}]|{ENDINGS}|[^{SPACE}{LETTER}{NUMBER}]+")


def plain_check(tokenizer: Tokenizer) -> Callable[[str], bool]:
    """A test whether a text can be split here instead of by the library."""
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    other = re.compile(f"[^{PLAIN}]")
    return lambda text: other.search(text) is None and not any(s in text for s in special)


def piece_merger(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Token ids of a single piece of a byte-level tokenizer, by its merges alone."""
    to_bytes, model = ByteLevel(add_prefix_space=False, use_regex=False), tokenizer.model
    return lambda piece: [t.id for t in model.tokenize(to_bytes.pre_tokenize_str(piece)[0][0])]


class Memo(dict):
    """What ``compute`` gives for a string, remembered for up to ``limit`` strings besides the given ones."""

    def __init__(self, compute: Callable, given: dict | None = None, limit: int = 600_000):
        super().__init__(given or {})
        self.compute, self.given, self.limit = compute, given or {}, limit + len(given or {})

    def __missing__(self, text: str):
        value = self.compute(text)
        if len(self) >= self.limit:
            self.clear()
            self.update(self.given)
        self[text] = value
        return value
