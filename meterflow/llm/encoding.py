"""Token ids of whole texts, exactly as the tokenizer's own library gives them."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level split pattern of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters whose class (letter, digit, space, other) is the same in every regex engine and
# Unicode version: tab, line ends, ASCII, Latin letters, general punctuation, currency signs.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
UNUSUAL = re.compile(f"[^\t\n\r -~{LETTERS}‐-‧‰-⁞€]")

# The same split for texts without unusual characters.
PLAIN_SPLIT = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the rest take the code
    points from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class TextEncoder:
    """Encodes texts with the ids of a ``tokenizers`` JSON file, without added special tokens.

    Texts of usual characters take a faster encoder built from the same
    vocabulary, where the file describes plain byte-level BPE; all others go
    to the file's own library.
    """

    def __init__(self, path: str):
        self.slow = load_tokenizer(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.fast = self._fast(spec)

    @staticmethod
    def _fast(spec: dict) -> tiktoken.Encoding | None:
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and not spec["normalizer"] and split.get("type") == "ByteLevel"
                 and split.get("use_regex", True) and not split.get("add_prefix_space") and not spec["truncation"]
                 and not spec["padding"] and not model.get("dropout") and not model.get("ignore_merges"))
        if not plain:
            return None
        added = {t["content"] for t in spec["added_tokens"]}
        to_byte = byte_alphabet()
        ranks = {bytes(map(to_byte.__getitem__, word)): i for word, i in model["vocab"].items() if word not in added}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = [model["vocab"][a + b] for a, b in pairs]
        if made != sorted(made) or len(ranks) != len(made) + 256:
            return None  # ids don't follow the order of merges
        return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as an array of unsigned 32-bit integers."""
        if self.fast is None or UNUSUAL.search(text) or any(s in text for s in self.special):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)


@functools.lru_cache(maxsize=4)
def load_encoder(path: str) -> TextEncoder:
    """One encoder per file and Python process."""
    return TextEncoder(path)
