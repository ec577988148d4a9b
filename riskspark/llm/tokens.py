"""Byte-level BPE for whole corpora."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: ``tiktoken`` keeps a step on its stack for each character of white space and fails at a million in a row.
LONG_SPACE = 100_000
SPACE_RUN = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


class CorpusTokenizer:
    """The ids that the ``tokenizers`` file at ``path`` gives, as little-endian
    unsigned 32-bit integers.  The file must hold a byte-level BPE without a
    normalizer whose ids follow its merges; these run in the faster ``tiktoken``."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        # printable stand-ins for bytes: the visible Latin-1 characters stand for themselves, the others follow from 256
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in self.added}
        self.merge = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added) or len(text) >= LONG_SPACE and SPACE_RUN.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.merge.encode_ordinary(text), "<u4").tobytes()
