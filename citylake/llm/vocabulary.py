"""Byte-level byte-pair vocabularies: merges, ids, special strings and word splitting."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import regex

# The word pattern of byte-level vocabularies: contractions, then letters,
# digits or signs with one leading space each, then white space.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same for texts of Latin-1 characters only, in a form that is faster to match.
_L, _N, _S = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_WORD_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """``pieces[id]`` are a token's bytes; ``merges`` are (left id, right id, merged id) by rank."""

    pieces: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    byte_ids: list[int]
    special: dict[str, int]

    def split(self, text: str) -> list[str | int]:
        """Words of ``text`` in order, with the id in place of each special string."""
        if not any(s in text for s in self.special):
            return _words(text)
        out: list[str | int] = []
        for k, part in enumerate(regex.split("(" + "|".join(
                regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")", text)):
            if k % 2:
                out.append(self.special[part])
            else:
                out += _words(part)
        return out


_all_words = regex.compile(WORD_PATTERN).findall
_latin_words = re.compile(LATIN_WORD_PATTERN).findall


def _words(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _all_words(text)
    return _latin_words(text)


def read_vocabulary(content: str) -> Vocabulary:
    """Parse the JSON of a byte-level BPE tokenizer file.

    Raises ``ValueError`` for files of another kind, since they would be
    tokenized differently.
    """
    spec = json.loads(content)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if (model["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True) or model.get("ignore_merges")):
        raise ValueError("only byte-level BPE files without normalizer or prefix space are supported")
    byte_of = byte_symbols()
    ids = model["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = {i: bytes(byte_of[c] for c in s) for s, i in ids.items() if s not in special}
    pieces |= {i: s.encode() for s, i in special.items()}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
    return Vocabulary(pieces, merges, [ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])], special)


def vocabulary_text(spark, path: str) -> str:
    """Read a vocabulary file once on the driver (a few MB, fixed by the vocabulary's size).

    A path with a scheme goes through Spark, so shared stores work as well.
    """
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as f:
        return f.read()
