"""Tokenize text in batches of a few megabytes, encoding each distinct word only once."""

import numpy as np
import pyarrow as pa

from pricemill.llm.arrays import pack_binary, unpacked
from pricemill.llm.byte_bpe import Encoder
from pricemill.llm.vocabulary import Vocabulary

# Delimits the words in a single tokenizer call. This is safe because no word contains a visible
# ASCII character followed by a space.
_SEPARATOR = "! !"


def encode_in_bulk(
    texts: pa.Array | pa.ChunkedArray, vocabulary: Vocabulary
) -> pa.Array:
    """Return the token ids of each text as little-endian 32-bit integers.

    Texts are split into words between a visible ASCII character and a space. The vocabulary's
    pattern must also end a pre-token there, as the patterns of public byte-level tokenizers do.
    """
    data, offsets = unpacked(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pack_binary(data, boundaries).dictionary_encode()
    distinct_words = words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
    token_ids, word_offsets = unpacked(
        _encode_words(distinct_words, vocabulary).take(words.indices), "<u4"
    )
    return pack_binary(token_ids, word_offsets[np.searchsorted(boundaries, offsets)])


def _encode_words(words: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    # Import lazily: only packing needs tiktoken, so the other operators can load without it.
    import tiktoken

    separator_id = max(vocabulary.ranks.values()) + 1
    encoding = tiktoken.Encoding(
        "words",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={_SEPARATOR: separator_id},
    )
    try:
        token_ids = encoding.encode_to_numpy(
            _SEPARATOR.join([*words, ""]), allowed_special="all"
        )
    except ValueError:
        # tiktoken's regex engine fails on a million consecutive whitespace characters.
        return pa.array(map(Encoder(vocabulary).text_ids, words), pa.binary())
    separator_positions = np.flatnonzero(token_ids == separator_id)
    word_ends = separator_positions - np.arange(len(separator_positions))
    return pack_binary(
        np.delete(token_ids, separator_positions).astype("<u4"), np.append(0, word_ends)
    )
