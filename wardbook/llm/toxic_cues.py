"""Toxicity cues (words, stems and regex patterns) used by the voters, and helpers to match them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardbook.llm.batches import concat_bytes, changes, byte_lengths, lengths_to_offsets

# Common abusive terms by category and language. Corpus-specific ones are mined from labelled data.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers fool clown jerk dimwit",
    "contempt": "stupid dumb pathetic worthless useless disgusting brainless ignorant ugly vile",
    "dehumanising": "scum scumbag trash garbage vermin filth parasites subhuman lowlife",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch dickhead wanker",
    "french": "abruti connard connasse crétin débile imbécile merde ordure putain salaud",
    "german": "abschaum arschloch depp dummkopf mistkerl scheiße trottel versager vollidiot",
    "spanish": "basura cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
}

# Abusive phrase patterns in RE2 syntax, matched against lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|dumb)",
    "threat": r"\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you|i hate you)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1]ot|id[i1]0t)",
}

# A stem is a prefix of a longer word, marked with a trailing hyphen.
STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "-"

_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], "u1"
)


class CueCounts(NamedTuple):
    """Sparse counts sorted by text: cue ``cues[i]`` occurs ``counts[i]`` times in ``texts[i]``."""

    texts: np.ndarray
    cues: np.ndarray
    counts: np.ndarray


class TokenizedTexts:
    """A batch of texts tokenized into lowercase alphanumeric words."""

    def __init__(self, texts: pa.Array):
        self.lowered = pc.utf8_lower(texts)
        # A lookup table replaces ASCII punctuation with spaces much faster than the regex would.
        cleaned = pc.replace_substring_regex(
            self.lowered, r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        buffers = (
            lengths_to_offsets(byte_lengths(cleaned)),
            _SEPARATOR_TO_SPACE[concat_bytes(cleaned)],
        )
        tokens = pc.ascii_split_whitespace(
            pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(text_indices, minlength=len(texts))
        self._vocabulary = encoded.dictionary.cast(pa.string())
        self._seen = _count_cues(text_indices, encoded.indices.to_numpy())

    def _forms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems of each length (null where a word is too short)."""
        yield self._vocabulary
        lengths = pc.utf8_length(self._vocabulary)
        for length in STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self._vocabulary, length, 1 << 30, STEM_MARK)
            yield pc.if_else(pc.greater(lengths, length), stems, None)

    def all_cues(self) -> pa.Array:
        """Return the distinct words and stems in the batch."""
        return pc.unique(pa.concat_arrays(list(self._forms()))).drop_null()

    def find(self, cues: pa.Array) -> CueCounts:
        """Count the occurrences of the given words and stems in each text."""
        forms = pa.concat_arrays(list(self._forms()))
        cue_indices = pc.index_in(forms, cues).fill_null(-1).to_numpy()
        matches = cue_indices.reshape(len(STEM_LENGTHS) + 1, -1)[:, self._seen.cues]
        _, entries = np.nonzero(matches >= 0)
        counts = self._seen.counts[entries]
        return _count_cues(
            self._seen.texts[entries].repeat(counts),
            matches[matches >= 0].repeat(counts),
        )


def _count_cues(text_indices: np.ndarray, cue_indices: np.ndarray) -> CueCounts:
    pairs = np.sort(text_indices.astype(np.int64) << 32 | cue_indices)
    first_indices = np.flatnonzero(changes(pairs))
    counts = np.diff(first_indices, append=len(pairs))
    return CueCounts(
        pairs[first_indices] >> 32, pairs[first_indices].astype(np.int32), counts
    )
