"""Measure the compressed size of text under a zstandard dictionary."""

import string

import zstandard

_NON_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
# zstandard finds no matches in the first and last few bytes of a dictionary, so pad both ends.
_PADDING = b" " * 16
# zstandard stores very short input uncompressed, so append highly compressible padding.
_TAIL_PADDING = bytes(40)


def split_normalized_words(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 words on ASCII whitespace, digits and punctuation."""
    return text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()


class CompressedSizeCalculator:
    """Computes compressed sizes using a raw-content dictionary and minimal frame headers."""

    def __init__(self, content: bytes):
        parameters = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=max(17, len(content).bit_length() + 1),
            hash_log=16,
            chain_log=16,
            search_log=5,
            min_match=4,
            write_content_size=False,
            write_dict_id=False,
        )
        dictionary = zstandard.ZstdCompressionDict(
            _PADDING + content + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )
        self._compress = compressor.compress

    def length(self, window: bytes) -> int:
        """Return the compressed size of ``window`` in bytes, including a small fixed overhead."""
        return len(self._compress(window + _TAIL_PADDING))
