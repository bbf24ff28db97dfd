"""Reading byte-level BPE tokenizer files and splitting text the way they do."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import regex

# The split pattern of byte-level BPE vocabularies: contractions, then runs of
# letters, digits or other marks with at most one leading space, then white space.
PRETOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The same split for texts without numerals such as ½ or Ⅷ, which the faster module takes
# for letters, without the separators U+001C to U+001F, which it takes for white space, and
# without characters beyond Latin letters, where the two may differ.
_LATIN_PRETOKENS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-\xa9\xab-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]")


def pretokens(text: str) -> list[str]:
    """The pieces of ``text`` that are encoded on their own; joined, they give it back."""
    return (PRETOKENS if _BEYOND_LATIN.search(text) else _LATIN_PRETOKENS).findall(text)


def is_plain_byte_level(config: dict) -> bool:
    """True when every pre-token is encoded on its own, whatever stands around it."""
    split, model = config.get("pre_tokenizer") or {}, config["model"]
    return (config.get("normalizer") is None and model["type"] == "BPE"
            and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
            and split.get("use_regex", True) and not model.get("dropout")
            and not any(t[k] for t in config.get("added_tokens", [])
                        for k in ("single_word", "lstrip", "rstrip", "normalized")))


class SpecialTokens:
    """Cuts a text at the strings of its tokenizer's added tokens."""

    def __init__(self, config: dict):
        self.ids = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        longest_first = sorted(self.ids, key=len, reverse=True)
        self._cut = regex.compile(
            "(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def parts(self, text: str) -> Iterator[str]:
        """Ordinary parts at even places, special strings at odd ones."""
        if self._cut is None or not any(s in text for s in self.ids):
            return iter((text,))
        return iter(self._cut.split(text))


def read_config(raw: bytes) -> dict:
    return json.loads(raw)
