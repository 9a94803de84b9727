"""Exact token counts for every prefix of a text, for byte-level BPE vocabularies.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that it encodes to the same two tokens on its own (Berglund and van der Merwe, 2023). Each
prefix therefore has exactly one possible last token: the one compatible with the last token of the
prefix preceding it. Dynamic programming finds it for all prefixes in one pass, with
``count[i] = count[i - len(token)] + 1``.

The counts are stored in an array column, so truncation and token budget checks are Spark SQL
expressions on that column and need no re-tokenization.
"""

from __future__ import annotations

import json
import math
import os
import re
import sys
from array import array
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from wardbook.llm.batches import lengths_to_offsets, batched_text_udf
from wardbook.llm.expressions import bind, text_or_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Maximum entries in each of a task's word and token pair caches. A full cache is cleared.
MAX_CACHE_SIZE = 400_000

# Byte-level BPE pre-tokenization rules. Tokens never cross the resulting word boundaries.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN_TEMPLATE = (
    "|".join(_CONTRACTIONS)
    + "| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASS_PATTERNS = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}

_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# Results for this many leading bytes are cached and reused across words.
_HEAD_BYTES = 5


def with_prefix_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``prefix_tokens``, where element i is the token count of the first i characters.

    ``vocabulary`` is the path to a byte-level BPE file in ``tokenizers`` format, by default
    ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``. It is read on the driver. Each count matches
    encoding the prefix on its own with that library: a special token in the text counts as one
    token, and no special tokens are added.

    Null or empty text yields ``[0]``. Rows are counted independently. An existing
    ``prefix_tokens`` column is replaced, and all other columns are preserved.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    counters = _BoundedCache(lambda _: PrefixCounter(**broadcast_vocab.value))

    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        counts = [counters[path].prefix_counts(text) for text in texts.to_pylist()]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, counts))), np.concatenate(counts)
        )

    return docs.withColumn(
        "prefix_tokens",
        batched_text_udf(count_prefix_tokens, "array<int>")(text_or_empty(docs)),
    )


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens.

    Adding a character can reduce the token count, so the result may lie beyond the first prefix
    that exceeds the budget. A negative or null budget yields 0.
    """
    within_budget = F.reverse(F.transform(prefix_tokens, lambda count: count <= budget))
    return bind(
        F.array_position(within_budget, True),
        lambda from_end: F.when(
            from_end > 0, F.size(prefix_tokens) - from_end
        ).otherwise(0),
    )


def truncate_to_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return F.left(text, max_prefix_length(prefix_tokens, budget).cast("int"))


def read_vocabulary(path: str) -> dict:
    """Read a ``tokenizers`` file and return the keyword arguments for ``PrefixCounter``."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

    # The file stores printable bytes as is and maps the rest to code points from U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), start=0x100)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "merges": [
            [part.translate(byte_decoder).encode("latin-1") for part in pair]
            for pair in pairs
        ],
        "specials": [token["content"] for token in added_tokens],
        "classes": _character_classes(),
    }


def _character_classes() -> dict[str, str]:
    """Return the characters in each class of ``_CHAR_CLASS_PATTERNS``.

    Membership follows the Unicode version used by the ``tokenizers`` library.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    classes = {}
    for name, pattern in _CHAR_CLASS_PATTERNS.items():
        chars = "".join(regex.findall(pattern, all_chars))
        unsupported_chars = normalizers.Replace(Regex(pattern), "").normalize_str(chars)
        classes[name] = chars.translate(dict.fromkeys(map(ord, unsupported_chars)))
    return classes


def _word_pattern(classes: dict[str, str], max_code_point: int) -> re.Pattern:
    """Compile ``_WORD_PATTERN_TEMPLATE`` for texts with no code point above ``max_code_point``."""

    def to_char_ranges(chars: str) -> str:
        code_points = np.frombuffer(chars.encode("utf-32-le"), "<u4")
        code_points = code_points[code_points <= max_code_point]
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    return re.compile(
        _WORD_PATTERN_TEMPLATE.format(
            **{name: to_char_ranges(chars) for name, chars in classes.items()}
        )
    )


class _BoundedCache(dict):
    """A cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_SIZE:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class PrefixCounter:
    """Counts the tokens of every prefix. Token IDs 0-255 are bytes; the rest follow merge order."""

    def __init__(
        self, merges: list[list[bytes]], specials: list[str], classes: dict[str, str]
    ):
        self._tokens = {bytes([byte]): byte for byte in range(256)}
        self._halves: list[tuple[int, int] | None] = [None] * 256
        for left, right in merges:
            self._tokens[left + right] = len(self._halves)
            self._halves.append((self._tokens[left], self._tokens[right]))
        self._merged = {pair: token for token, pair in enumerate(self._halves) if pair}

        # BMP-only (16-bit) character classes compile to bitmaps, which match several times faster.
        self._narrow_words = _word_pattern(classes, 0xFFFF)
        self._wide_words = _word_pattern(classes, sys.maxunicode)
        self._space_runs = re.compile("[{S}][{S}]+".format(**classes))
        special_patterns = map(re.escape, sorted(specials, key=len, reverse=True))
        self._specials = re.compile("|".join(special_patterns) or "(?!)")

        self._stay_apart = _BoundedCache(self._would_stay_apart)
        self._heads = _BoundedCache(lambda prefix: self._solve(prefix, [-1], [0]))
        self._increments = _BoundedCache(self._increments_of)

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return the token counts of ``text[:0]`` through ``text[:len(text)]``."""
        counts = np.zeros(len(text) + 1, np.int32)
        offset = 0
        for special in self._specials.finditer(text):
            # An incomplete special token is tokenized as ordinary text.
            start, end = special.span()
            counts[offset + 1 : end + 1] = counts[offset] + self._ordinary_counts(
                text[offset:end]
            )
            counts[end], offset = counts[start] + 1, end
        counts[offset + 1 :] = counts[offset] + self._ordinary_counts(text[offset:])
        return counts

    def _ordinary_counts(self, text: str) -> np.ndarray:
        """Return the token count of each non-empty prefix of a text without special tokens."""
        pattern = (
            self._wide_words if _NON_BMP_PATTERN.search(text) else self._narrow_words
        )
        increments = b"".join(map(self._increments.__getitem__, pattern.findall(text)))
        counts = np.cumsum(np.frombuffer(increments, np.int16), dtype=np.int32)
        # The last character of a whitespace run is only split off when a word follows, so recount
        # the prefix that ends with the run.
        for run in self._space_runs.finditer(text):
            base_count = counts[run.start() - 1] if run.start() else 0
            counts[run.end() - 1] = base_count + sum(
                array("h", self._increments[run[0]])
            )
        return counts

    def _increments_of(self, word: str) -> bytes:
        """Return the token count delta for each character of a word, packed as 16-bit integers."""
        data = word.encode()
        last_tokens, counts = self._heads[data[:_HEAD_BYTES]]
        _, counts = self._solve(data, last_tokens.copy(), counts.copy())
        if len(data) > len(word):
            counts = [
                count for count, byte in zip(counts, data + b" ") if byte & 0xC0 != 0x80
            ]
        elif len(word) == 3 and word in _CONTRACTIONS:
            # The two-character prefix is not a contraction, so it splits into two one-byte words.
            counts[2] = 2
        return array(
            "h", [after - before for before, after in pairwise(counts)]
        ).tobytes()

    def _solve(
        self, data: bytes, last_tokens: list[int], counts: list[int]
    ) -> tuple[list, list]:
        """Extend the per-prefix ``last_tokens`` and ``counts`` in place to cover all of ``data``."""
        get_token_id = self._tokens.get
        is_compatible = self._stay_apart
        for end in range(len(last_tokens), len(data) + 1):
            start = end - 1
            token = data[start]
            while start and (
                token is None or not is_compatible[last_tokens[start] << 32 | token]
            ):
                start -= 1
                token = get_token_id(data[start:end])
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return last_tokens, counts

    def _would_stay_apart(self, packed_pair: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as the same two tokens.

        Their merges are undone in reverse order. At each step, the pair spanning the boundary must
        not have a merge that takes priority over the one that consumed either side. Ties go to the
        leftmost merge.
        """
        (left, right), rank_limit = divmod(packed_pair, 1 << 32), math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                left, rank_limit = self._halves[left][1], left
            else:
                right, rank_limit = self._halves[right][0], right + 1
        return False
