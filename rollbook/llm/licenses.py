"""Detect license notices with a positional index of rare words, using only DataFrame functions."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_intersect,
    array_join,
    col,
    concat,
    explode,
    flatten,
    forall,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from rollbook.functions.search import array_literal
from rollbook.llm.corpus import ascii_lower, unique_column_name, extract_words
from rollbook.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches runs of a-z, digits and non-ASCII characters. Apply after ASCII lowercasing.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

_ENTRY_SCHEMA = (
    "label string, anchors int, length int, vocabulary array<string>,"
    " phrases array<struct<at int, words array<string>>>"
)
_POSTING_SCHEMA = "word string, template int, at int"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    anchors: int = 2,
    slack: int = 4,
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Find all license notices in each document's full text, without shuffling the text.

    A first pass weights the license words by inverse document frequency in ``docs``. For each
    template, the index stores the ``anchors`` highest-weighted words of its first key phrase and
    their positions. Each anchor found in a document votes for the template's start position, and a
    position that gets votes from all anchors is a candidate. A candidate matches if the first key
    phrase is at exactly its expected position and every other one is within ``slack`` words of its
    own. Anchors are required words, so the weights affect performance but not results. Pass the
    ``compute_license_weights`` result from an earlier batch as ``weights`` to skip the first pass.

    Preserves all rows and columns, including duplicate rows and null ids, and adds or replaces
    ``n_words`` and the sorted ``notices``. Each notice has ``word`` (the 0-based position of its
    first key phrase), ``label`` and ``score`` (the fraction of the template's distinct words found
    nearby). Notices may overlap. Null and empty texts have no words, and empty input produces
    empty output.
    """
    if not templates or anchors < 1:
        raise ValueError("At least one template and one anchor are needed.")
    entries = [_build_template_entry(template, anchors) for template in templates]
    words = extract_words(ascii_lower("text"), WORD_PATTERN)
    postings = _build_postings(
        entries,
        compute_license_weights(docs, templates) if weights is None else weights,
    )

    words_col = unique_column_name(docs, "words")
    votes_col = unique_column_name(docs, "votes")
    template_lookup = array_literal(entries, StructType.fromDDL(_ENTRY_SCHEMA))
    votes_df = docs.withColumn(words_col, words).withColumn(
        votes_col, _candidate_matches(col(words_col), postings)
    )

    def all_anchors_match(vote: Column, index: Column) -> Column:
        return vote == get(
            votes_col, index + template_lookup[vote["template"]]["anchors"] - 1
        )

    notices = transform(
        F.filter(votes_col, all_anchors_match),
        lambda vote: _verify_match(
            col(words_col), template_lookup[vote["template"]], vote["start"], slack
        ),
    )
    output_columns = {
        "n_words": size(words_col).cast("long"),
        "notices": sort_array(array_compact(notices)),
    }
    return votes_df.withColumns(output_columns).drop(words_col, votes_col)


def compute_license_weights(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, float]:
    """Compute the inverse document frequency in ``docs`` of each candidate anchor word."""
    phrases = [
        _build_template_entry(template, anchors=1)["phrases"][0]
        for template in templates
    ]
    tokenized_df = docs.select(
        extract_words(ascii_lower("text"), WORD_PATTERN).alias("words")
    )
    return compute_idf(
        tokenized_df, {word for phrase in phrases for word in phrase["words"]}
    )


def compute_idf(tokenized_df: DataFrame, vocabulary: Iterable[str]) -> dict[str, float]:
    """Compute each word's smoothed inverse document frequency over the ``words`` column."""
    terms = sorted(vocabulary)
    # Append an empty-string sentinel to every document, so its count is the document total.
    matched_terms = array_append(array_intersect("words", lit(terms)), "")
    doc_counts = dict(
        tokenized_df.select(explode(matched_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((1 + doc_counts.get("", 0)) / (1 + doc_counts.get(word, 0)))
        for word in terms
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_template_entry(template: LicenseTemplate, anchors: int) -> dict:
    words, phrases = _tokenize(template.text), []
    for phrase in map(_tokenize, template.key_phrases or [template.text]):
        offsets = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        if not phrase or not offsets:
            raise ValueError(
                f"The template {template.label} lacks one of its key phrases."
            )
        phrases.append({"at": offsets[0], "words": phrase})
    return {
        "label": template.label,
        "anchors": min(anchors, len(phrases[0]["words"])),
        "length": len(words),
        "vocabulary": sorted(set(words)),
        "phrases": phrases,
    }


def _build_postings(
    entries: Sequence[dict], weights: Mapping[str, float]
) -> list[dict]:
    postings = []
    for template_id, entry in enumerate(entries):
        phrase = entry["phrases"][0]
        anchor_candidates = list(enumerate(phrase["words"], phrase["at"]))
        anchor_candidates.sort(key=lambda item: -weights.get(item[1], math.inf))
        for offset, word in anchor_candidates[: entry["anchors"]]:
            postings.append({"word": word, "template": template_id, "at": offset})
    return postings


def _candidate_matches(words: Column, postings: Sequence[dict]) -> Column:
    """Return the sorted ``(template, start)`` votes from all anchor words in a document."""
    anchor_words = sorted({posting["word"] for posting in postings})
    postings_array = array_literal(postings, StructType.fromDDL(_POSTING_SCHEMA))

    def get_votes(word: Column, position: Column) -> Column:
        votes = transform(
            F.filter(postings_array, lambda posting: posting["word"] == word),
            lambda p: struct(
                p["template"].alias("template"), (position - p["at"]).alias("start")
            ),
        )
        return when(word.isin(anchor_words), votes)

    return sort_array(flatten(array_compact(transform(words, get_votes))))


def _verify_match(words: Column, entry: Column, start: Column, slack: int) -> Column:
    """Return the notice for template ``entry`` at ``start``, or null if a key phrase is missing."""

    def get_window(offset: Column, length: Column, margin: int) -> Column:
        positions = sequence(offset - margin, offset + length + margin - 1)
        return transform(positions, lambda position: get(words, position))

    def join_and_pad(tokens: Column) -> Column:
        return concat(lit(" "), array_join(tokens, " "), lit(" "))

    def contains_phrase(phrase: Column, margin: int) -> Column:
        window = get_window(start + phrase["at"], size(phrase["words"]), margin)
        return join_and_pad(window).contains(join_and_pad(phrase["words"]))

    first_phrase = entry["phrases"][0]
    matched_words = array_intersect(
        entry["vocabulary"], get_window(start, entry["length"], slack)
    )
    notice = struct(
        (start + first_phrase["at"]).cast("long").alias("word"),
        entry["label"].alias("label"),
        (size(matched_words) / size(entry["vocabulary"])).alias("score"),
    )
    is_match = contains_phrase(first_phrase, 0) & forall(
        entry["phrases"], lambda p: contains_phrase(p, slack)
    )
    return when(is_match, notice)
