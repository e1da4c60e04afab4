"""Turning texts into token ids with a vocabulary file of the ``tokenizers`` library."""

import json
import os
from contextlib import suppress
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Ids travel as little-endian unsigned 32-bit numbers.
ID_TYPE = np.dtype("<u4")

# How byte-level BPE vocabularies split a text before merging.
_BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """The path of a vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def build_byte_level_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The byte-level BPE whose tokens have these ids, which are also their order of merging."""
    return tiktoken.Encoding(
        "ranks", pat_str=_BPE_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class Encoder:
    """A tokenizer that tasks can carry. Only the submitting machine needs its file.

    No special token is added, and the spelling of one inside a text is ordinary text. A plain
    byte-level BPE vocabulary is run by ``tiktoken``, which gives the same ids six times as fast.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        ranks = _extract_merge_ranks(json.loads(self._definition))
        self._fast = build_byte_level_encoding(ranks) if ranks else None

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        if self._fast:
            # Its pattern matcher gives up on about a million white space characters in a row.
            with suppress(ValueError):
                return self._fast.encode_to_numpy(text, disallowed_special=()).astype(
                    ID_TYPE
                )
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def __getstate__(self) -> dict:
        """Leave the loaded tokenizer behind; pickling would reset how it treats special tokens."""
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """The id of each token's bytes, if this is a plain byte-level BPE numbered in merge order."""
    model = definition["model"]
    splitter = definition.get("pre_tokenizer") or {}
    departures = (
        model.get("type") != "BPE",
        splitter.get("type") != "ByteLevel",
        splitter.get("add_prefix_space") or not splitter.get("use_regex", True),
        definition.get("normalizer"),
        *map(model.get, ("dropout", "end_of_word_suffix", "continuing_subword_prefix")),
        model.get("ignore_merges"),
        not all(token["special"] for token in definition.get("added_tokens", ())),
    )
    if any(departures):
        return None
    ids = model["vocab"]
    byte_of = _build_char_to_byte_map()
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if byte_of.keys() - ids.keys() or any(
        ids[a] >= ids[b] for a, b in pairwise(merged)
    ):
        return None
    return {bytes(map(byte_of.get, token)): ids[token] for token in [*byte_of, *merged]}


def _build_char_to_byte_map() -> dict[str, int]:
    """Visible Latin-1 characters spell their own byte; the others take the letters from U+0100."""
    visible = [
        byte
        for byte in range(256)
        if chr(byte).isprintable() and not chr(byte).isspace()
    ]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(hidden)
    }
