"""How byte-level BPE vocabularies split text into words and write bytes as characters."""

from __future__ import annotations

import re

import regex

# How a byte-level BPE vocabulary splits text before merging; words are encoded one by one.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same for texts below U+0250 with their letters, digits and spaces spelled out, which is faster.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_WORDS = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^{SPACES}{LETTERS}{DIGITS}]+"
    f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
NOT_LATIN = re.compile("[^\x00-ɏ]")
# Byte-level vocabularies write visible Latin-1 characters as themselves and other bytes from U+0100 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in VISIBLE)}


def words_of(text: str) -> list[str]:
    """The words of a text; joined, they give it back."""
    return (WORDS if NOT_LATIN.search(text) else LATIN_WORDS).findall(text)


def as_characters(data: bytes) -> str:
    """One character for each byte, as in a byte-level vocabulary."""
    return data.decode("latin-1").translate(BYTE_CHARACTERS)
