"""Encode text with a ``tokenizers`` vocabulary file, using ``tiktoken`` when it is equivalent.

For standard byte-level BPE both produce the same ids, and ``tiktoken`` takes a third of the time.
"""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

# The split pattern used by the byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteBpe:
    """Encoder equivalent to ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``.

    A special token that appears literally in the text is therefore encoded as that token's id.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = (
            _ranks(config, self._special) if _is_standard_bpe(config) else None
        )

    def encode(self, text: str) -> np.ndarray:
        if self._ranks:
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex engine overflows its stack on about a million consecutive spaces.
                pass
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name] for name in ("_definition", "_special", "_ranks")
        }

    @cached_property
    def _fast(self) -> "tiktoken.Encoding":
        return tiktoken.Encoding(
            "byte-bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _general(self) -> "tokenizers.Tokenizer":
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_standard_bpe(config: dict) -> bool:
    """Return whether this is byte-level BPE with no extra options and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            x["lstrip"] or x["rstrip"] or x["single_word"]
            for x in config["added_tokens"]
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return merged_ids == sorted(set(merged_ids)) and len(regular_tokens) == 256 + len(
        merged_ids
    )


def _ranks(config: dict, special_tokens: dict[str, int]) -> dict[bytes, int]:
    """Map token bytes to ids. The vocabulary stores visible bytes as is, others from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in special_tokens
    }
