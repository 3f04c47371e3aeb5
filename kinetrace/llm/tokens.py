"""Encode text as token ids using a ``tokenizers`` JSON file."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

# The byte-level BPE pre-tokenization regex, and the bytes that its byte-to-Unicode mapping leaves unchanged.
_BYTE_LEVEL_SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so executors do not need a local copy."""

    definition: str

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read ``path``, defaulting to ``DEFAULT_FILE`` under ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                encoding="utf-8"
            )
        )

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function producing the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

        Plain byte-level BPE uses ``tiktoken``, which produces the same ids about ten times as fast.
        """
        encoding = _to_tiktoken_encoding(json.loads(self.definition))
        tokenizer_cache = []

        def encode_with_tokenizers(text: str) -> np.ndarray:
            if not tokenizer_cache:
                tokenizer_cache.append(Tokenizer.from_str(self.definition))
                tokenizer_cache[0].no_truncation()
                tokenizer_cache[0].no_padding()
            return np.array(
                tokenizer_cache[0].encode(text, add_special_tokens=False).ids, TOKEN_ID
            )

        def encode_with_tiktoken(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's pre-tokenizer fails on a million consecutive whitespace characters.
                return encode_with_tokenizers(text)

        return encode_with_tiktoken if encoding else encode_with_tokenizers


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer config to an equivalent ``tiktoken`` encoding.

    Returns None unless it is a plain byte-level BPE with ids in merge order and no extra non-special tokens.
    """
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_plain_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        and len(added_tokens) <= 1
    )
    if not is_plain_bpe:
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    regular_tokens = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    if merge_ids != sorted(set(merge_ids)) or len(regular_tokens) != 256 + len(
        merge_ids
    ):
        return None
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
    )
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in regular_tokens.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
