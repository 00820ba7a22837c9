"""Detect each file's license from its own notice, falling back to the nearest ancestor directory's license file.

Text passages and license templates are encoded as sparse TF-IDF vectors of unigrams and bigrams and compared by
cosine similarity. IDF is computed per license, so shared boilerplate gets a low weight and distinctive terms a high
one. Out-of-vocabulary terms get the highest weight, which keeps prose that merely mentions a license from matching.

Notices for two versions of a license may differ by one digit, which barely affects cosine similarity. A passage
whose version conflicts with its closest template is therefore reported as unrecognised, not as the wrong version.

A few extra words sharply reduce the similarity of a short notice, so if no passage matches, windows the length of
the short templates are scored around anchor words. SPDX tags are parsed separately, as license expressions.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, groupby, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    sha2,
    size,
    split,
    struct,
    to_json,
    try_element_at,
    unhex,
    when,
)

from saleroom.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from saleroom.llm.workers import chunk_text, cache_per_worker, iter_utf8_bytes
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch

UNRECOGNISED = "NOASSERTION"
MIN_SIMILARITY = 0.75
LICENSE_FILE = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][\w-]+)?(\.(txt|md|rst|html|lesser|lib|\d+))*$"
)
# Matches a single-digit major and optional minor version in tokenized text: `2 1`, `v3`, `gplv3`. Drops a minor 0.
VERSION = re.compile(rb"(?:\b|v)(\d)\b(?: 0\b| ([1-9])\b)?")
SENTENCE_END = re.compile(rb"\n|[.!?] +(?=\S)")
WRAPPED_SENTENCE_END = re.compile(rb"\n[^\w\n]*\n|[.!?]\s+(?=[^\s\d])")
# Maximum word count of a one-line notice. Longer templates tolerate extra words without window matching.
NOTICE_WORDS = 24
# Number of words checked before a window for a negation, and after it for a version.
CONTEXT_WORDS = 3
NEGATIONS = {b"not", b"never", b"longer", b"formerly", b"previously", b"isn", b"aren"}
SPDX_OPERAND = rb"[( \t]*\w[\w+]*(?:[.:/-][\w+]+)*(?:[ \t]*\))*"
SPDX_TAG = re.compile(
    rb"(?i)SPDX-Licen[sc]e-Identifier:(%b(?:[ \t]+(?:AND|OR|WITH)\b%b)*)"
    % ((SPDX_OPERAND,) * 2)
)
SPDX_VERSION_SUFFIX = re.compile(r"(\+|-ONLY|-OR-LATER)$")
SPDX_SYNTAX = ("AND", "OR", "WITH", "(", ")")
# Translation table that lowercases letters and maps non-alphanumeric ASCII, including comment markers, to spaces.
WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(0x100)
).lower()

Templates = Mapping[str, Sequence[str]]
Term = tuple[bytes, ...]


def scan_licenses(
    files: DataFrame,
    scratch: Scratch,
    templates: Templates = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, `repo`, `path` and the effective license for each (`doc_id`, `repo`, `path`, `text`) row.

    Adds `own_license` (declared in the text itself, if any), the effective `license`, its `similarity`, the
    `license_path` of the declaring file, and its `origin`: `own`, `inherited` from the nearest directory in the
    same repo with a LICENSE or COPYING file, or `none`.

    The full text is scanned. A license file that matches no template, or a notice for a version with no template,
    yields NOASSERTION instead of inheriting from an ancestor. If a directory has several license files, the best
    match is used, with ties broken by path. An SPDX tag may yield an expression, such as `MIT OR Apache-2.0`. As
    with headers, identifiers include the version but omit `-only` and `-or-later`.
    Null and empty texts declare no license, a null repo is treated as "", and a null path inherits no license.
    Duplicate rows and null ids are preserved, and texts are never shuffled.
    Extra columns are ignored regardless of name. Empty input returns no rows.
    """
    segments = array_remove(split("path", "/"), "")
    is_license_file = coalesce(
        try_element_at(segments, lit(-1)).rlike(LICENSE_FILE), lit(False)
    )
    match = match_license(
        files.sparkSession, col("text"), is_license_file, templates, min_similarity
    )
    # Represent a directory as an array of the repo name followed by its path segments.
    directory = F.slice(
        array_prepend(segments, coalesce("repo", lit(""))),
        1,
        greatest(size(segments), lit(1)),
    )
    columns = (
        directory.alias("directory"),
        is_license_file.alias("is_license_file"),
        match.alias("match"),
    )
    scanned = scratch.keep(files.select("doc_id", "repo", "path", *columns))

    similarity = col("match.similarity")
    declaration = struct(
        (-similarity).alias("rank"), "path", "match.license", similarity
    )
    own_license = when(col("match.license").isNotNull(), declaration)
    keyed_files = scanned.withColumn("place", _hash_directory(col("directory")))
    declarations = (
        keyed_files.filter("is_license_file")
        .groupBy("place")
        .agg(F.min(own_license).alias("inherited"))
    )
    inherited_licenses = _find_nearest_declarations(
        scanned.select("directory"), scratch.keep(declarations), scratch
    )

    origin = (
        when(own_license.isNotNull(), "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    effective_license = coalesce(own_license, "inherited")
    return join_dimensions(
        keyed_files, {"place": inherited_licenses}, spread_by=["doc_id", "path"]
    ).select(
        "doc_id",
        "repo",
        "path",
        col("match.license").alias("own_license"),
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        effective_license["path"].alias("license_path"),
        origin.alias("origin"),
    )


def match_license(
    spark: SparkSession,
    text: Column,
    is_license_file: Column,
    templates: Templates,
    min_similarity: float,
) -> Column:
    """Return a struct of the `license` declared in the text and its `similarity`; both are null if there is none."""
    get_matcher = cache_per_worker(
        spark, TemplateMatcher, dict(templates), min_similarity
    )

    @arrow_udf("license string, similarity double")
    def detect_license(texts: pa.Array, license_file_flags: pa.Array) -> pa.Array:
        matches = map(
            get_matcher().match, iter_utf8_bytes(texts), license_file_flags.to_pylist()
        )
        return pa.array(
            matches, pa.struct({"license": pa.string(), "similarity": pa.float64()})
        )

    return detect_license(text, is_license_file)


def _find_nearest_declarations(
    directories: DataFrame, declarations: DataFrame, scratch: Scratch
) -> DataFrame:
    """Join each distinct directory and its ancestors to the license declarations, keeping the deepest match."""
    depth = explode(sequence(lit(1), size("directory"))).alias("depth")
    unique_dirs = scratch.keep(
        directories.dropna()
        .distinct()
        .withColumn("place", _hash_directory(col("directory")))
    )
    ancestor = _hash_directory(F.slice("directory", 1, col("depth"))).alias("ancestor")
    ancestors = unique_dirs.select("*", depth).select("place", "depth", ancestor)
    joined = join_dimensions(
        ancestors,
        {"ancestor": declarations.toDF("ancestor", "inherited")},
        spread_by=["place"],
    )
    deepest = max_by(
        "inherited", when(col("inherited").isNotNull(), col("depth"))
    ).alias("inherited")
    return joined.groupBy("place").agg(deepest)


def _hash_directory(directory: Column) -> Column:
    """Hash a directory to a short join key. Raw paths compress so well that Spark would underestimate table size."""
    return unhex(sha2(to_json(directory), 256))


class TemplateMatcher:
    """An inverted index of the templates' L2-normalized TF-IDF vectors."""

    def __init__(self, templates: Templates, min_similarity: float):
        self._min_similarity = min_similarity
        self._licenses = [name for name, texts in templates.items() for _ in texts]
        tokenized_templates = [
            _words(text.encode()) for text in chain(*templates.values())
        ]
        self._versions = [_versions(words) for words in tokenized_templates]
        licenses_by_term = defaultdict(set)
        for name, words in zip(self._licenses, tokenized_templates):
            for term in _extract_terms(words):
                licenses_by_term[term].add(name)
        self._unseen_idf = 0.5 + math.log(len(templates) + 1)
        self._idf = {
            term: self._unseen_idf - math.log(len(names))
            for term, names in licenses_by_term.items()
        }
        self._vocabulary = set(chain(*tokenized_templates))
        postings = defaultdict(list)
        for template_id, words in enumerate(tokenized_templates):
            for term, weight in self._unit_vector(words).items():
                postings[term].append((template_id, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }
        self._anchors = self._find_anchors()
        self._identifiers = {name.upper(): name for name in templates}
        self._notice_places = defaultdict(set)
        for words in tokenized_templates:
            for offset, bigram in enumerate(pairwise(words)):
                if len(words) <= NOTICE_WORDS and not self._anchors.isdisjoint(bigram):
                    self._notice_places[bigram].add((offset, len(words)))
        self._anchors.add(b"spdx")

    def match(
        self, text: bytes, is_license_file: bool
    ) -> tuple[str | None, float | None]:
        """Return the license and similarity of the best passage, preferring a full header to a closer line in it.

        SPDX tags take precedence over template matches, and "All rights reserved" is only a fallback.
        An ambiguous notice inside a sentence matches no template, so its similarity is None, or 0 in a license file.
        """
        candidates = []
        if any(
            not self._anchors.isdisjoint(_words(chunk)) for chunk in chunk_text(text)
        ):
            if spdx_expression := self._tagged(text):
                return spdx_expression, 0.0 if spdx_expression == UNRECOGNISED else 1.0
            for passage in chain(
                self._passages(text), [_words(text)] if is_license_file else []
            ):
                if not self._anchors.isdisjoint(passage):
                    name, similarity = self._closest(passage)
                    if similarity >= self._min_similarity:
                        candidates.append(
                            (
                                name != RIGHTS_RESERVED,
                                len(passage) * similarity**4,
                                similarity,
                                name,
                            )
                        )
            if all(name == RIGHTS_RESERVED for *_, name in candidates):
                name, similarity = self._embedded_notice(text)
                if name:
                    return name, (
                        0.0 if is_license_file and similarity is None else similarity
                    )
        if not candidates:
            return (UNRECOGNISED, 0.0) if is_license_file else (None, None)
        *_, similarity, name = max(candidates)
        return name, similarity

    def _tagged(self, text: bytes) -> str | None:
        """Combine the text's SPDX tags with AND. The result is unrecognised if any license has no template."""
        exprs = list(
            dict.fromkeys(
                self._expression(tag.decode()) for tag in SPDX_TAG.findall(text)
            )
        )
        if UNRECOGNISED in exprs:
            return UNRECOGNISED
        return (
            " AND ".join(
                f"({expr})" if len(exprs) > 1 and " OR " in expr else expr
                for expr in exprs
            )
            or None
        )

    def _expression(self, tag: str) -> str:
        """Normalize the identifiers in an SPDX tag to template names, leaving WITH exceptions unchanged."""
        parts, depth = [], 0
        for prev_token, token in pairwise(["", *re.findall(r"[()]|[^\s()]+", tag)]):
            if (depth := depth + (token == "(") - (token == ")")) < 0:
                break
            if (upper := token.upper()) in SPDX_SYNTAX:
                parts.append(upper)
            elif prev_token.upper() == "WITH":
                parts.append(token)
            else:
                parts.append(
                    self._identifiers.get(upper)
                    or self._identifiers.get(SPDX_VERSION_SUFFIX.sub("", upper))
                )
        if None in parts or depth > 0:
            return UNRECOGNISED
        if len(names := [part for part in parts if part not in SPDX_SYNTAX]) < 2:
            return names[0] if names else UNRECOGNISED
        return " ".join(parts).replace("( ", "(").replace(" )", ")")

    def _embedded_notice(self, text: bytes) -> tuple[str | None, float | None]:
        """Match notices embedded in longer sentences. Any ambiguity or conflict makes the result unrecognised."""
        sentences = map(_words, _split_sentences(text, WRAPPED_SENTENCE_END))
        notices = set(chain.from_iterable(map(self._notices_in, sentences)))
        notices = {
            notice for notice in notices if notice[0] != RIGHTS_RESERVED
        } or notices
        names = {name for name, _ in notices}
        return (
            (UNRECOGNISED, None)
            if len(names) > 1 or UNRECOGNISED in names
            else max(notices, default=(None, None))
        )

    def _notices_in(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        """Align short templates on shared anchor bigrams and yield the best non-overlapping matches.

        A window omits context that could contradict it, so it counts as a notice only if it matches a template
        exactly or "under" occurs in or before it. A notice is unrecognised if it is negated or its similarity is
        closer to the threshold than to 1.
        """
        spans = {
            (index - offset, index - offset + length)
            for index, bigram in enumerate(pairwise(words))
            for offset, length in self._notice_places.get(bigram, ())
            if 0 <= index - offset <= len(words) - length
        }
        scored = [
            (
                *self._closest(words[start:end], words[end : end + CONTEXT_WORDS]),
                start,
                end,
            )
            for start, end in spans
        ]
        matched_indices = set()
        under_index = words.index(b"under") if b"under" in words else len(words)
        for name, similarity, start, end in sorted(
            scored, key=lambda window: window[1:], reverse=True
        ):
            is_notice = similarity >= self._min_similarity and (
                under_index < end or math.isclose(similarity, 1)
            )
            if is_notice and matched_indices.isdisjoint(range(start, end)):
                matched_indices.update(range(start, end))
                is_negated = not NEGATIONS.isdisjoint(
                    words[max(start - CONTEXT_WORDS, 0) : end]
                )
                yield (
                    UNRECOGNISED
                    if is_negated or 2 * similarity < 1 + self._min_similarity
                    else name
                ), similarity

    def _passages(self, text: bytes) -> Iterator[list[bytes]]:
        """Yield each sentence or line, each header (a run of them with mostly template words) and its paragraphs."""
        for is_header, sentences in groupby(
            map(_words, _split_sentences(text)), self._is_familiar
        ):
            if is_header and len(sentences := list(sentences)) > 1:
                yield list(chain(*sentences))
                yield from (
                    list(chain(*paragraph)) for _, paragraph in groupby(sentences, bool)
                )
            yield from sentences

    def _is_familiar(self, words: list[bytes]) -> bool:
        return 2 * sum(map(self._vocabulary.__contains__, words)) >= len(words)

    def _unit_vector(self, words: list[bytes]) -> dict[Term, float]:
        counts = Counter(_extract_terms(words)).items()
        weights = {
            term: (1 + math.log(count)) * self._idf.get(term, self._unseen_idf)
            for term, count in counts
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def _closest(
        self, passage: list[bytes], trailing_words: Sequence[bytes] = ()
    ) -> tuple[str, float]:
        similarities = np.zeros(len(self._licenses))
        for term, weight in self._unit_vector(passage).items():
            if term in self._postings:
                template_ids, weights = self._postings[term]
                similarities[template_ids] += weight * weights
        best_id = similarities.argmax()
        found_versions = _versions([*passage, *trailing_words])
        expected_versions = self._versions[best_id]
        is_version_mismatch = (
            found_versions
            and expected_versions
            and found_versions.isdisjoint(expected_versions)
        )
        return UNRECOGNISED if is_version_mismatch else self._licenses[best_id], min(
            float(similarities[best_id]), 1.0
        )

    def _find_anchors(self) -> set[bytes]:
        """Return anchor words for a cheap prefilter: every matching passage must contain at least one.

        Words are excluded greedily, shortest first, as long as their combined terms carry too little weight in
        any template to reach the similarity threshold.
        """
        excluded = set()
        squared_norms = np.zeros(len(self._licenses))
        for word in sorted(
            self._vocabulary, key=lambda word: (len(word), self._idf[word,], word)
        ):
            new_squared_norms = squared_norms.copy()
            for term in {
                (word,),
                (word, word),
                *product([word], excluded),
                *product(excluded, [word]),
            }:
                if term in self._postings:
                    template_ids, weights = self._postings[term]
                    new_squared_norms[template_ids] += weights**2
            if new_squared_norms.max() < self._min_similarity**2:
                excluded.add(word)
                squared_norms = new_squared_norms
        return self._vocabulary - excluded


def _split_sentences(
    text: bytes, delimiter: re.Pattern[bytes] = SENTENCE_END
) -> Iterator[bytes]:
    ends = (match.end() for match in delimiter.finditer(text))
    return (text[start:end] for start, end in pairwise(chain([0], ends, [len(text)])))


def _words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).replace(b"licenc", b"licens").split()


def _versions(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(VERSION.findall(b" ".join(words)))


def _extract_terms(words: list[bytes]) -> Iterator[Term]:
    return chain(zip(words), pairwise(words))
