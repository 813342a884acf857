"""Token counting using the vocabulary files of public tokenizers."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.expressions import word_count
from tillhouse.llm.text_blocks import blocks

# Pre-tokenization pattern for tiktoken rank files, applied before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows on a million consecutive spaces, so long texts are pre-tokenized outside it.
_LONG_TEXT = 500_000


@dataclass(frozen=True)
class Tokenizer:
    """A ``version`` that keys stored counts, and an expression that counts the tokens in a non-null text."""

    version: str
    count: Callable[[Column], Column]

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> Tokenizer:
        """Load a tokenizer from a ``.tiktoken`` rank file, a Hugging Face ``.json`` or a SentencePiece ``.model``.

        ``directory`` defaults to the TOKENIZER_DIR environment variable. The file is read once and shipped with the
        tasks. The version includes its hash, so counts from a changed vocabulary are never added to the old ones.
        Special token strings are encoded as ordinary text, and no special tokens are added.
        """
        path = Path(
            os.environ["TOKENIZER_DIR"] if directory is None else directory, filename
        )
        if path.suffix not in _LOADERS:
            raise ValueError(f"{filename} is none of {', '.join(_LOADERS)}")
        loader = _LOADERS[path.suffix]
        vocabulary = path.read_bytes()

        @F.arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count_fn = loader(vocabulary)
            for texts in batches:
                yield pa.array(
                    [count_fn(text) for _, block in blocks(texts) for text in block],
                    pa.int64(),
                )

        return cls(
            f"{path.name}@{hashlib.sha256(vocabulary).hexdigest()[:12]}", count_tokens
        )


WORDS = Tokenizer("words", word_count)


def _load_tiktoken(vocabulary: bytes) -> Callable[[str], int]:
    import regex
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        if len(text) < _LONG_TEXT:
            return len(encoding.encode_ordinary(text))
        piece_encoding = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        piece_counts = Counter(
            match[0] for match in regex.finditer(SPLIT_PATTERN, text)
        )
        return sum(
            frequency * len(piece_encoding.encode_ordinary(piece))
            for piece, frequency in piece_counts.items()
        )

    return count_tokens


def _load_huggingface(vocabulary: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(vocabulary: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


# Each loader imports its library lazily, so only the one in use has to be installed.
_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
