"""Licence detection by hashing canonical text, using only built-in Spark functions.

Normalisation removes differences in case, line wrapping, punctuation, comment markers, list
numbers, copyright statements and spelling. The digest of the result is then joined to the digests
of the known texts. Matching is exact: a changed or added word counts as a different licence.

A match can cover a document, a paragraph, a line, or any passage of whole lines, such as a source
file header. Passages are only hashed if their prefix and length match those of a known text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.documents import document_key
from grantscope.llm.known_licences import (
    ALL_RIGHTS_RESERVED,
    OPTIONAL_MARKERS,
    iter_known_texts,
)
from grantscope.operators.skew import broadcast_if_small
from grantscope.workspace import materialize_and_count

# Ordered from least to most restrictive.
KINDS = ("public-domain", "permissive", "copyleft", "restricted")

# Maps variants that are equivalent in licence text to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# A copyright statement is identified by a symbol or a year. At the start of a line, "copyright"
# plus a name also counts, so exclude words that continue a wrapped sentence ("copyright notice").
_SENTENCE_CONTINUATIONS = (
    """and are disclaimer doctrines holders? if interest laws? licen[cs]es? notices?
    on or owners? ownership permission statements? the treaty""".split()
)
_COPYRIGHT_START = (
    r"copyright\h*+(?:\(c\)|[©\d\[<{])|©|\(c\)\h*+\d{4}"
    rf"|^[^\p{{L}}\p{{N}}\v]*+copyright\h++(?!(?:{'|'.join(_SENTENCE_CONTINUATIONS)})\b)(?=\S)"
)
# The statement ends with its line or sentence, or before a word that introduces or negates terms.
_TERMS_START = (
    r"""all\h+rights available distributed everyone licen[cs]ed not permission
    redistribution released spdx this""".split()
)
_COPYRIGHT_END = rf"$|(?=\b(?:{'|'.join(_TERMS_START)})\b)|\.\h(?<!\b(?:\p{{L}}|al|co|corp|inc|jr|llc|ltd)\.\h)"
_COPYRIGHT_STATEMENT = (
    rf"(?m)(?:{_COPYRIGHT_START}).*?(?:{_COPYRIGHT_END})(all\h+rights\h+reserved)?"
)
_LIST_NUMBER = (
    r"([\s#*/])\(?(?:\d\d?[.)](?<!version\W{1,12}\d\d?.)|(?:[a-z]|[ivx]{2,4})\))(?=\s)"
)
# Phrases before and after the licensor's name, which varies between copies of a licence.
_LICENSOR_NAME_CONTEXTS = [
    ("neither the name", "may be used"),
    ("software is provided by", "as is"),
    ("no event shall", "be liable"),
]
_LICENSOR_NAME = "(?s)" + "|".join(
    f"({before}).{{1,200}}?(?={after})".replace(" ", r"\W+")
    for before, after in _LICENSOR_NAME_CONTEXTS
)
_CANONICAL_RIGHTS_RESERVED = "allrightsreserved"
_MAX_OPENING_LENGTH = 16


def canonical_lines(text: Column) -> Column:
    """Split text into lowercase lines with normalised spelling and no separators between words.

    Removes list numbers, the licensor's name and copyright statements. A removed copyright
    statement acts as both a line break and a paragraph break.
    """
    spellings = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair)
    )

    def normalise_word(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_WORDS), spellings[word]).otherwise(word)

    def normalise_line(line: Column) -> Column:
        return F.array_join(
            F.transform(F.split(line, r"[^\p{L}\p{N}]+"), normalise_word), ""
        )

    lowercased = F.replace(
        F.lower(F.concat_ws("", F.lit(" "), text)), F.lit("&"), F.lit(" and ")
    )
    without_licensor = F.regexp_replace(lowercased, _LICENSOR_NAME, "$1$2$3 ")
    without_copyright = F.regexp_replace(
        without_licensor, _COPYRIGHT_STATEMENT, "\n$1\n"
    )
    without_numbering = F.regexp_replace(without_copyright, _LIST_NUMBER, "$1")
    return F.transform(F.split(without_numbering, r"\R"), normalise_line)


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def _strip_rights_reserved(canonical: Column) -> Column:
    """Remove "All rights reserved" as copyright boilerplate, unless it is the entire text."""
    stripped = F.replace(canonical, F.lit(_CANONICAL_RIGHTS_RESERVED))
    return F.when(canonical == _CANONICAL_RIGHTS_RESERVED, canonical).otherwise(
        stripped
    )


def load_standard_licences(spark: SparkSession) -> DataFrame:
    """Load the built-in licence texts as rows of ``licence``, ``kind`` and ``text``."""
    # Build the table in the JVM from one JSON literal; a list of rows would need Python workers.
    records = [
        dict(zip(("licence", "kind", "text"), entry)) for entry in iter_known_texts()
    ]
    schema = "array<struct<licence: string, kind: string, text: string>>"
    parsed_records = F.from_json(F.lit(json.dumps(records)), schema)
    return spark.range(1, numPartitions=1).select(F.inline(parsed_records))


def _expand_variants(known_texts: DataFrame) -> DataFrame:
    """Expand each known ``text`` into one row per combination of its optional sections.

    Splitting on the markers leaves the optional sections at odd indices.
    """

    def is_included(_: Column, index: Column) -> Column:
        return (index % 2 == 0) | (F.getbit("choice", F.shiftright(index, 1)) == 1)

    num_variants = F.pow(2, F.shiftright(F.size("parts"), 1)).cast("long")
    return (
        known_texts.select(
            "licence",
            "kind",
            F.split("text", "|".join(OPTIONAL_MARKERS)).alias("parts"),
        )
        .withColumn("choice", F.explode(F.sequence(F.lit(0), num_variants - 1)))
        .withColumn("text", F.array_join(F.filter("parts", is_included), ""))
    )


def _compute_known_digests(known_texts: DataFrame) -> DataFrame:
    """Return ``licence``, ``kind``, ``digest``, ``opening`` and ``length`` per text variant."""
    body = F.nullif(_strip_rights_reserved(F.col("canonical")), F.lit(""))
    prefix = F.substring(body, 1, _MAX_OPENING_LENGTH)
    lookup_columns = {
        "digest": _digest(body),
        "opening": prefix,
        "length": F.octet_length(body),
    }
    return (
        _expand_variants(known_texts)
        .withColumn("canonical", F.array_join(canonical_lines(F.col("text")), ""))
        .withColumns(lookup_columns)
        .select("licence", "kind", *lookup_columns)
        .distinct()
    )


def _scoped_text(scope: str, canonical: Column) -> Column:
    return F.struct(F.lit(scope).alias("scope"), canonical.alias("canonical"))


def _scoped_text_units(lines: Column) -> Column:
    """Return ``(scope, canonical)`` structs for each line, each paragraph and the whole document.

    Non-empty lines come first, so their indices match those in the array of non-empty lines.
    """
    delimited = F.transform(
        lines, lambda line: F.when(line == "", "\n").otherwise(line)
    )
    paragraphs = F.split(F.array_join(delimited, ""), "\n")
    return F.concat(
        F.transform(F.array_remove(lines, ""), lambda line: _scoped_text("line", line)),
        F.transform(
            paragraphs,
            lambda paragraph: _scoped_text(
                "paragraph", _strip_rights_reserved(paragraph)
            ),
        ),
        F.array(
            _scoped_text("document", _strip_rights_reserved(F.array_join(lines, "")))
        ),
    )


def _multiline_passages(lines: Column, lengths: Column) -> Column:
    """Return passages of the first two or more ``lines`` whose byte length is in ``lengths``."""

    def make_state(count: Column, length: Column, match_ends: Column) -> Column:
        return F.struct(
            count.alias("lines"), length.alias("length"), match_ends.alias("fitting")
        )

    def add_line(acc: Column, line: Column) -> Column:
        count = acc.lines + 1
        length = acc.length + F.octet_length(line)
        is_match = (count > 1) & F.array_contains(lengths, length)
        match_ends = F.when(is_match, F.array_append(acc.fitting, count)).otherwise(
            acc.fitting
        )
        return make_state(count, length, match_ends)

    initial_state = make_state(F.lit(0), F.lit(0), F.array().cast("array<int>"))
    return F.transform(
        F.aggregate(lines, initial_state, add_line).fitting,
        lambda count: _scoped_text(
            "passage", F.array_join(F.slice(lines, 1, count), "")
        ),
    )


def _generate_candidates(
    docs: DataFrame, prefixes: DataFrame, prefix_len: int
) -> DataFrame:
    """Return the ``scope`` and ``canonical`` text of every match candidate per ``document``."""
    lines, lengths = F.col("lines"), F.col("lengths")

    def take_lines(count: Column | int) -> Column:
        return F.array_remove(
            F.slice(lines, F.col("place") + 1, count), _CANONICAL_RIGHTS_RESERVED
        )

    passages = F.coalesce(_multiline_passages(lines, lengths), F.array())
    return (
        docs.select(document_key(docs), canonical_lines(docs["text"]).alias("lines"))
        .withColumns(
            {"texts": _scoped_text_units(lines), "lines": F.array_remove(lines, "")}
        )
        .select("document", lines, F.posexplode_outer("texts").alias("place", "text"))
        .withColumn(
            "opening",
            F.substring(F.array_join(take_lines(prefix_len), ""), 1, prefix_len),
        )
        .join(prefixes, "opening", "left")
        .select(
            "document", "text", lengths, take_lines(F.array_max(lengths)).alias("lines")
        )
        .select("document", F.inline(F.concat(F.array("text"), passages)))
    )


def _drop_redundant_matches(matches: Column) -> Column:
    """Drop passage matches for licences already matched at another scope.

    If the whole document matches, keep only document-level matches, since the sample notice in a
    licence's appendix is not a licence grant.
    """

    def should_keep(match: Column) -> Column:
        non_passages = F.filter(matches, lambda other: other.scope != "passage")
        is_new = (match.scope != "passage") | ~F.array_contains(
            non_passages.licence, match.licence
        )
        has_document_match = F.array_contains(matches.scope, "document")
        return F.when(has_document_match, match.scope == "document").otherwise(is_new)

    return F.filter(matches, should_keep)


def scan_licences(docs: DataFrame, known_texts: DataFrame | None = None) -> DataFrame:
    """Find the ``known_texts`` that match a whole document or consecutive whole lines within it.

    Returns one row per document with its ``doc_id``, the sorted ``licences`` found, their most
    restrictive ``kind``, and the ``matches`` with their digest and scope (``document``,
    ``paragraph``, ``line``, or otherwise ``passage``). "All rights reserved" appears in
    ``licences`` only if no other licence matches.

    Unmatched documents, including null and empty ones, have no licences and a null kind. Texts are
    never truncated. Rows are deduplicated by id and text, and null ids are kept. A text registered
    under two licences matches both, and a known text without words matches nothing. Empty input
    gives empty output.

    Args:
        docs: Documents to scan.
        known_texts: Rows of ``licence``, ``kind`` and ``text``. Defaults to the result of
            ``load_standard_licences``. Sections between ``<optional>`` and ``</optional>`` may be
            omitted from a matching text.
    """
    known_texts = (
        load_standard_licences(docs.sparkSession)
        if known_texts is None
        else known_texts
    )
    variants, num_variants = materialize_and_count(_compute_known_digests(known_texts))
    digests = broadcast_if_small(
        variants.select("licence", "kind", "digest"), num_variants
    )
    prefix_len = variants.agg(F.min(F.length("opening"))).first()[0] or 1
    prefix = F.substring("opening", 1, prefix_len).alias("opening")
    prefixes = variants.groupBy(prefix).agg(F.collect_set("length").alias("lengths"))
    match = F.when(
        F.col("licence").isNotNull(), F.struct("licence", "kind", "scope", "digest")
    )
    grants = F.filter("matches", lambda m: m.licence != ALL_RIGHTS_RESERVED)
    ranked_kinds = (
        F.when(F.array_contains("deciding.kind", kind), kind)
        for kind in reversed(KINDS)
    )
    return (
        _generate_candidates(
            docs, broadcast_if_small(prefixes, num_variants), prefix_len
        )
        .withColumn("digest", _digest(F.col("canonical")))
        .join(digests, "digest", "left")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
        .withColumn("matches", _drop_redundant_matches(F.col("matches")))
        .withColumn(
            "deciding", F.when(F.size(grants) > 0, grants).otherwise(F.col("matches"))
        )
        .select(
            "document.doc_id",
            F.array_distinct("deciding.licence").alias("licences"),
            F.coalesce(*ranked_kinds).alias("kind"),
            "matches",
        )
    )
