"""Byte-level BPE token ids, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary's strings."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


def encoder(spec: str) -> Callable[[str], list[int]]:
    """A function from text to ids, equal to the file's own tokenizer without special tokens added.

    The merges run in tiktoken, which is several times as fast. Texts that hold one of
    the vocabulary's added tokens go through the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer
    data, of = json.loads(spec), byte_characters()
    added = [t["content"] for t in data["added_tokens"]]
    ranks = {bytes(of[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in added}
    fast = tiktoken.Encoding("bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_str(spec)

    def encode(text: str) -> list[int]:
        if any(t in text for t in added):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode
