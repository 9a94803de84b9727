"""Licence detection using conditional compression.

The text around legal terms forms candidate spans. Each span is compressed once on its own and once
with each template as a raw zstandard dictionary; more bytes saved means more overlap with that
template. The top candidates are then aligned with the span word by word, because a single word,
such as a version or a "not", can turn nearly identical text into a different licence.

Each document is scanned within its partition, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardbook.llm.batches import batched_text_udf
from wardbook.llm.expressions import text_or_empty
from wardbook.llm.license_texts import FAMILIES, TEMPLATES, Template

# Terms that are frequent in licences but rare in other text.
CUE_PATTERN = (
    r"licen[sc]|copyright|rights\s+reserved|permission|redistribut|warrant|liab(?:le|ility)"
    r"|public\s+domain|creative\s+commons|\bcc[ -]by\b|\bcc0\b"
)

# Words whose presence or absence changes the licence terms. Version numbers do too.
DECISIVE_WORDS = frozenset(
    "not no never non without except only commercial noncommercial sharealike noderivatives "
    "nc nd sa lesser affero".split()
)

# A candidate span extends this many characters on each side of a cue.
_CUE_RADIUS = 400

# Number of top-ranked templates to align word by word in each batch.
_MAX_CANDIDATES = 6

# Matching blocks more than this many words apart don't belong to the same notice.
_MAX_GAP = 30

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "v": "version",
}

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "family": pa.string(),
            "verdict": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "saved_bytes": pa.int32(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
        }
    )
)


class Finding(NamedTuple):
    """A template match, with its character offsets and any missing or added phrases."""

    license: str
    family: str
    verdict: str
    start: int
    end: int
    saved_bytes: int
    missing: list[str]
    added: list[str]


def scan(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_overlap: float = 0.9
) -> DataFrame:
    """Return each document's ``findings``, confirmed ``licenses`` and most restrictive ``family``.

    A finding matches at least ``min_overlap`` of a template's words, in order, ignoring case,
    punctuation and layout. Its ``verdict`` is ``exact``, ``reworded``, or ``altered`` if a decisive
    word or a version differs. Altered findings are listed for review but don't confirm a licence.

    A text without findings has no licences and a null family. Ties between templates are broken by
    compression savings, then by template order. Every template must contain a match for
    ``CUE_PATTERN``.
    """
    for template in templates:
        if template.family not in FAMILIES or not re.search(
            CUE_PATTERN, template.text, re.IGNORECASE
        ):
            raise ValueError(
                f"a template of {template.license} lacks a cue or a known family"
            )
    scanner = Scanner(templates, min_overlap)
    scan_udf = batched_text_udf(
        scanner.scan_all, from_arrow_type(_FINDINGS_TYPE).simpleString()
    )
    confirmed = F.filter("findings", lambda finding: finding.verdict != "altered")
    families = F.array_intersect(F.lit(list(FAMILIES)), confirmed["family"])
    return docs.select(
        "doc_id", scan_udf(text_or_empty(docs)).alias("findings")
    ).select(
        "doc_id",
        F.sort_array(F.array_distinct(confirmed["license"])).alias("licenses"),
        F.try_element_at(families, F.lit(-1)).alias("family"),
        "findings",
    )


class _Comparison(NamedTuple):
    """The diff between a template and the words from index ``first`` to ``last``, inclusive."""

    matched: int
    first: int
    last: int
    missing: list[list[str]]
    added: list[list[str]]

    @property
    def score(self) -> int:
        return self.matched - sum(map(len, self.missing + self.added))

    @property
    def verdict(self) -> str:
        missing = sum(self.missing, [])
        added = sum(self.added, [])
        if DECISIVE_WORDS.intersection(missing + added) or any(
            w[0].isdigit() for w in missing
        ):
            return "altered"
        return "reworded" if missing or added else "exact"


class Scanner:
    """Matches licence templates against text."""

    def __init__(
        self, templates: Sequence[Template] = TEMPLATES, min_overlap: float = 0.9
    ):
        self._templates = templates
        self._min_overlap = min_overlap
        self._wordings = [
            list(map(_normalise_word, _WORD.findall(t.text))) for t in templates
        ]
        self._longest = max(map(len, self._wordings), default=0) + _MAX_GAP
        # Compressors can't be pickled and sent to executors, so each task builds its own lazily.
        self._compressors: list[zstandard.ZstdCompressor] = []

    def scan_all(self, texts: pa.Array) -> pa.Array:
        """Return the findings for each text in a batch."""
        cue_mask = pc.match_substring_regex(
            texts, CUE_PATTERN, ignore_case=True
        ).to_pylist()
        findings = [
            self.scan(text.as_py()) if has_cue else []
            for text, has_cue in zip(texts, cue_mask)
        ]
        return pa.array(findings, _FINDINGS_TYPE)

    def scan(self, text: str) -> list[Finding]:
        """Return the findings for one text, sorted by start offset."""
        findings = []
        for start, end in _find_candidate_spans(text):
            word_matches = list(_WORD.finditer(text, start, end))
            words = [_normalise_word(match[0]) for match in word_matches]
            # Scan long spans in overlapping windows so each notice fits entirely in at least one.
            for offset in range(0, len(words), self._longest):
                findings += self._claim(words, word_matches, offset)
        return sorted(findings, key=lambda finding: finding.start)

    def savings(self, words: Sequence[str]) -> list[int]:
        """Return the bytes saved by compressing ``words`` with each template as the dictionary."""
        if not self._compressors:
            self._compressors = [
                _build_compressor(tokens) for tokens in ([], *self._wordings)
            ]
        data = _encode_words(words)
        baseline_size, *sizes = (
            len(compressor.compress(data)) for compressor in self._compressors
        )
        return [baseline_size - size for size in sizes]

    def _claim(
        self, words: list[str], word_matches: list[re.Match], offset: int
    ) -> Iterator[Finding]:
        """Yield findings starting in the window's first half and mask them in ``words`` in place."""
        window = words[offset : offset + 2 * self._longest]
        while best_match := self._best(window):
            template, saved_bytes, alignment = best_match
            blanks = [""] * (alignment.last - alignment.first + 1)
            window[alignment.first : alignment.last + 1] = blanks
            if alignment.first < self._longest:
                words[offset + alignment.first : offset + alignment.last + 1] = blanks
                yield Finding(
                    template.license,
                    template.family,
                    alignment.verdict,
                    word_matches[offset + alignment.first].start(),
                    word_matches[offset + alignment.last].end(),
                    saved_bytes,
                    list(map(" ".join, alignment.missing)),
                    list(map(" ".join, alignment.added)),
                )

    def _best(self, words: list[str]) -> tuple[Template, int, _Comparison] | None:
        """Rank templates by bytes saved and return the best match in the first batch with one."""
        if not re.search(CUE_PATTERN, " ".join(words).replace("cc 0", "cc0")):
            return None
        savings = self.savings(words)
        ranking = sorted(
            (i for i in range(len(savings)) if savings[i] > 0),
            key=lambda i: -savings[i],
        )
        for start in range(0, len(ranking), _MAX_CANDIDATES):
            matches = [
                (self._templates[index], savings[index], alignment)
                for index in ranking[start : start + _MAX_CANDIDATES]
                if (
                    alignment := _align_template(
                        self._wordings[index], words, self._min_overlap
                    )
                )
            ]
            if matches:
                return max(matches, key=lambda match: match[2].score)
        return None


def _normalise_word(word: str) -> str:
    return _CANONICAL_SPELLINGS.get(word.lower(), word.lower()).removesuffix(".0")


def _encode_words(words: Sequence[str]) -> bytes:
    # Pad because zstandard doesn't look for matches in the last few bytes of an input or dictionary.
    return f" {' '.join(words)} ".encode() + bytes(range(16))


def _build_compressor(template_words: Sequence[str]) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        _encode_words(template_words), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(level=5, dict_data=raw_dict)


def _find_candidate_spans(text: str) -> list[list[int]]:
    """Return the character spans around the cues in ``text``, merging any that overlap."""
    spans: list[list[int]] = []
    for cue in re.finditer(CUE_PATTERN, text, re.IGNORECASE):
        if spans and cue.start() - _CUE_RADIUS <= spans[-1][1]:
            spans[-1][1] = cue.end() + _CUE_RADIUS
        else:
            spans.append([max(0, cue.start() - _CUE_RADIUS), cue.end() + _CUE_RADIUS])
    return spans


def _align_template(
    template_words: list[str], words: list[str], min_overlap: float
) -> _Comparison | None:
    """Align a template with the part of ``words`` around their longest common phrase."""
    vocabulary = set(words)
    min_matches = min_overlap * len(template_words)
    if sum(word in vocabulary for word in template_words) < min_matches:
        return None
    anchor = SequenceMatcher(
        None, template_words, words, autojunk=False
    ).find_longest_match()
    margin = min(_MAX_GAP, len(template_words) // 4)
    window_start = max(0, anchor.b - anchor.a - margin)
    window = words[window_start : anchor.b - anchor.a + len(template_words) + margin]
    *blocks, _ = SequenceMatcher(
        None, template_words, window, autojunk=False
    ).get_matching_blocks()
    n_matched = sum(block.size for block in blocks)
    if n_matched < min_matches:
        return None
    missing, added, template_pos, window_pos = [], [], 0, blocks[0].b
    for block in blocks:
        missing.append(template_words[template_pos : block.a])
        added.append([word for word in window[window_pos : block.b] if word])
        template_pos, window_pos = block.a + block.size, block.b + block.size
    missing.append(template_words[template_pos:])
    first = window_start + blocks[0].b
    last = window_start + window_pos - 1
    return _Comparison(
        n_matched, first, last, list(filter(None, missing)), list(filter(None, added))
    )
