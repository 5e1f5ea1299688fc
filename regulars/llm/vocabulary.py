"""Byte-level BPE vocabularies from files of public tokenizers.

The folder comes from the caller and defaults to the environment variable
TOKENIZER_DIR, on the machine that runs the task.
"""

from __future__ import annotations

import base64
import os
import re
from itertools import pairwise

import numpy as np
import tiktoken

#: A regular expression's character class: Unicode's white space.
WHITE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

#: The vocabulary's rank file; byte_bpe_50k.json is the same vocabulary.
RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Recognised in texts, as the vocabulary's own tokenizer does by default.
SPECIAL = {"<|endoftext|>": 50256}


def tokenizer_dir(folder: str | None = None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def load(folder: str) -> tiktoken.Encoding:
    """The vocabulary in ``folder``."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(RANKS, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


#: The last character of a long run of white space, if other text follows.
LONG_RUN = re.compile(f"[{WHITE}](?=[^{WHITE}])(?<=[{WHITE}]{{4097}})")


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text.

    The splitting pattern gives back the last character of a run of white space, for
    which it needs memory in proportion to the run. Cutting long runs there first
    changes no id.
    """
    if len(text) <= 4096:
        return encoding.encode_to_numpy(text, allowed_special="all")
    cuts = [0, *(m.start() for m in LONG_RUN.finditer(text)), len(text)]
    return np.concatenate([encoding.encode_to_numpy(text[a:b], allowed_special="all") for a, b in pairwise(cuts)])


def pieces(encoding: tiktoken.Encoding) -> list[bytes]:
    """The bytes of every id."""
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
