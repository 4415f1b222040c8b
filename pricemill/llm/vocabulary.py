"""Load byte-level BPE vocabularies from public tokenizer files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

# GPT-2 pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(directory) / filename


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token ID), plus the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> "Vocabulary":
        """Load a Hugging Face `tokenizers` JSON file, excluding special tokens.

        The tokenizer must be plain byte-level BPE with token IDs that increase in merge order.
        Merging by rank then produces the same IDs as applying the merge list.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        special_ids = {token["id"] for token in config["added_tokens"]}
        char_to_byte = _byte_alphabet()
        tokens = (
            (text, id_)
            for text, id_ in model["vocab"].items()
            if id_ not in special_ids
        )
        return cls({bytes(map(char_to_byte.get, text)): id_ for text, id_ in tokens})


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE files.

    Printable bytes other than space represent themselves; the rest use code points from U+0100 up.
    """
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    placeholders = {byte: chr(0x100 + i) for i, byte in enumerate(unprintable)}
    return {placeholders.get(byte, chr(byte)): byte for byte in range(256)}
