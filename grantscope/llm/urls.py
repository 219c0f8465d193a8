"""URL allow and block rules, matched simultaneously by a bit-parallel automaton.

Each glob symbol maps to one bit of a Shift-And state (Baeza-Yates and Gonnet, 1992), which spans as
many 64-bit words as the rules need. One shift and two masks per character advance all rules at
once, vectorized with NumPy over thousands of URLs.

Large rule sets are sharded by domain, with one automaton per shard. A URL is matched only against
the shards for its host's domain suffixes and for rules without a domain. The highest-priority match
across those shards is the same as that of a single automaton over all rules.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.documents import sanitize_text
from grantscope.operators.skew import (
    group_for_cogroup,
    select_distinct_keys,
    enable_skew_join,
    with_running_total,
)
from grantscope.workspace import materialize

VERDICTS = ("allow", "block")

_SHARD_BITS, _SHARDS_KEPT = 1 << 12, 1024
_STATE_WORDS_PER_BATCH = 1 << 16
_GLOB_TOKEN_PATTERN = re.compile(r"\*\*|\\.|.", re.DOTALL)
# The literal suffix of a glob's host, starting at a dot. Every matching host ends with it.
_GLOB_DOMAIN_PATTERN = r"^(?![^/]*\*\*)[^/\\]*?(\.[^*?/\\]*)/"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# A percent sign that does not start a valid escape, or that encodes a structural URL character.
_PRESERVED_PERCENT_PATTERN = "(?i)%(?=2[35f]|3f|(?![0-9a-f]{2}))"
_USERINFO_AND_PORT_PATTERN = r"(?s)^.*@|\.?(?::\d*)?$"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose canonical form (a dot, the host and the path) matches a glob.

    In the glob, ``**`` matches any text, ``*`` any text without a slash, and ``?`` one character
    other than a slash. A backslash escapes the next character.
    """

    name: str
    glob: str
    verdict: str

    @classmethod
    def for_site(cls, verdict: str, host: str, path: str = "/") -> UrlRule:
        """Create a rule for a host and its subdomains, matching paths that start with ``path``."""
        if not path.startswith("/"):
            raise ValueError(f"A path starts with a slash, unlike {path!r}")
        name = host.lower() + path
        return cls(name, "*." + re.sub(r"[*?\\]", r"\\\g<0>", name) + "**", verdict)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class GlobAutomaton:
    """Finds the first glob in a list that fully matches a text.

    Each glob has a start bit and one bit per character it consumes. A star has no bit of its own;
    it adds a self-loop to the previous bit. Mask row 0 is for characters outside the alphabet.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        tokenized_globs = [_GLOB_TOKEN_PATTERN.findall(glob) for glob in globs]
        self.alphabet = np.unique(_to_code_points("/" + "".join(globs)))
        self.words = sum(len(glob) + 1 for glob in tokenized_globs) // 64 + 1
        self.advance, self.stay = np.zeros(
            (2, len(self.alphabet) + 1, self.words), np.uint64
        )
        self.start = np.zeros(self.words, np.uint64)
        row_by_char = {chr(code): row for row, code in enumerate(self.alphabet, 1)}
        non_slash_rows = np.arange(len(self.advance)) != row_by_char["/"]

        def set_bit(
            masks: np.ndarray, rows: int | slice | np.ndarray, bit: int
        ) -> None:
            masks[rows, bit // 64] |= np.uint64(1 << bit % 64)

        bit, last_bits = 0, []
        for glob in tokenized_globs:
            set_bit(self.start[None], 0, bit)
            for symbol in glob:
                if symbol in ("*", "**"):
                    set_bit(
                        self.stay, non_slash_rows if symbol == "*" else slice(None), bit
                    )
                else:
                    bit += 1
                    set_bit(
                        self.advance,
                        non_slash_rows if symbol == "?" else row_by_char[symbol[-1]],
                        bit,
                    )
            last_bits.append(bit)
            bit += 1
        self.last_bits = np.array(last_bits, np.uint64)

    def _final_states(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's final state. Pass the longest first to keep active rows contiguous."""
        code_points = _to_code_points("".join(texts))
        mask_rows = np.searchsorted(self.alphabet, code_points, side="right")
        mask_rows[self.alphabet[mask_rows - 1] != code_points] = 0
        lengths = np.array([len(text) for text in texts])
        starts = np.cumsum(lengths) - lengths
        states = np.tile(self.start, (len(texts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            row = mask_rows[starts[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = shifted & self.advance[row] | state & self.stay[row]
        return states

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's first matching glob index, or the number of globs if none matches."""
        match_indices = np.empty(len(texts), np.int64)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(1, _STATE_WORDS_PER_BATCH // self.words)
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            states = self._final_states([texts[text_idx] for text_idx in batch_indices])
            is_match = (
                states[:, self.last_bits // 64] >> self.last_bits % 64 & 1
            ).astype(bool)
            match_indices[batch_indices] = np.column_stack(
                [is_match, np.ones(len(batch_indices), bool)]
            ).argmax(axis=1)
        return match_indices


class ShardedAutomaton:
    """A ``GlobAutomaton`` for any number of globs, split into lazily built shards."""

    def __init__(self, globs: Sequence[str], shard_bits: int = _SHARD_BITS) -> None:
        domains = [
            match[1] if (match := re.match(_GLOB_DOMAIN_PATTERN, glob)) else ""
            for glob in globs
        ]
        self._globs = globs
        self._longest_site = max(map(len, domains), default=0)
        self._members = defaultdict(list)
        self._shards_of = defaultdict(set)
        self._built: dict[int, tuple[GlobAutomaton, np.ndarray]] = {}
        bit_offset = 0
        for glob_idx in sorted(range(len(globs)), key=domains.__getitem__):
            self._members[bit_offset // shard_bits].append(glob_idx)
            self._shards_of[domains[glob_idx]].add(bit_offset // shard_bits)
            bit_offset += len(globs[glob_idx]) + 1

    def _shard(self, shard: int) -> tuple[GlobAutomaton, np.ndarray]:
        """Return a shard's cached automaton and its mapping from local to global glob indices."""
        if shard not in self._built:
            if len(self._built) >= _SHARDS_KEPT:
                self._built.popitem()
            glob_indices = sorted(self._members[shard])
            automaton = GlobAutomaton(
                [self._globs[glob_idx] for glob_idx in glob_indices]
            )
            self._built[shard] = automaton, np.array([*glob_indices, len(self._globs)])
        return self._built[shard]

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's first matching glob index, or the number of globs if none matches."""
        match_indices = np.full(len(texts), len(self._globs))
        rows_by_shard = defaultdict(list)
        for row, text in enumerate(texts):
            host_suffix = text.partition("/")[0][-self._longest_site - 1 :]
            domains = [
                "",
                *(
                    host_suffix[position:]
                    for position, char in enumerate(host_suffix)
                    if char == "."
                ),
            ]
            for shard in {
                shard for domain in domains for shard in self._shards_of.get(domain, ())
            }:
                rows_by_shard[shard].append(row)
        for shard, rows in rows_by_shard.items():
            automaton, glob_indices = self._shard(shard)
            shard_matches = glob_indices[
                automaton.first_match([texts[row] for row in rows])
            ]
            match_indices[rows] = np.minimum(match_indices[rows], shard_matches)
        return match_indices


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``, or an empty string if there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _percent_decode(component: Column) -> Column:
    escaped = F.replace(
        F.regexp_replace(component, _PRESERVED_PERCENT_PATTERN, "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    return F.url_decode(escaped)


def _normalise_path(path: Column) -> Column:
    """Resolve empty, ``.`` and ``..`` segments in a path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        appended = F.when(segment.isin("", "."), acc).otherwise(
            F.array_append(acc, segment)
        )
        return F.when(segment == "..", parent).otherwise(appended)

    def join_segments(segments: Column) -> Column:
        is_directory = path.rlike(r"/\.{0,2}$")
        return F.array_join(
            F.when(is_directory, F.array_append(segments, "")).otherwise(segments), "/"
        )

    resolved = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        apply_segment,
        join_segments,
    )
    return F.when(path.rlike("^$|/[/.]"), F.concat(F.lit("/"), resolved)).otherwise(
        path
    )


def normalise_url(url: Column) -> Column:
    """Normalise a URL so that equivalent forms cannot bypass a rule.

    Lowercases the scheme and host, and removes the userinfo, port, trailing host dot, query and
    fragment. Converts backslashes to slashes, decodes percent escapes other than those of ``/?#%``,
    and resolves dot segments and repeated slashes. Returns null if the URL is null or has no ``://``.
    """
    cleaned_url = F.trim(F.translate(sanitize_text(url), "\\\t\r\n", "/"))
    host = _percent_decode(
        F.regexp_replace(url_host(cleaned_url), _USERINFO_AND_PORT_PATTERN, "")
    )
    origin = F.lower(
        F.concat(F.substring_index(cleaned_url, "://", 1), F.lit("://"), host)
    )
    return F.when(
        cleaned_url.contains("://"),
        F.concat(origin, _normalise_path(_percent_decode(url_path(cleaned_url)))),
    )


def _to_canonical_form(url: Column) -> Column:
    return sanitize_text(F.concat(F.lit("."), url_host(url), url_path(url)))


def _check_verdicts(verdicts: Iterable[str]) -> None:
    if unknown := set(verdicts) - set(VERDICTS):
        raise ValueError(
            f"Verdicts are {' and '.join(VERDICTS)}, not {sorted(unknown)}"
        )


def evaluate_url_rules(
    url: Column, rules: Sequence[UrlRule], default: str = "allow"
) -> Column:
    """Return a struct of the highest-priority matching ``rule`` name and its ``verdict``.

    The matching rule with the longest name takes precedence. Ties are broken by block before allow,
    then by input order. If no rule matches, the rule is null and the verdict is ``default``.
    A URL that is null, empty or lacks ``://`` has an empty host and path. URLs are matched
    independently and without truncation, so duplicate rows get the same verdict and empty input
    gives empty output. The rules are serialized to every executor; for rule sets too large for
    that, use ``evaluate_url_rule_table``.
    """
    _check_verdicts([default, *(rule.verdict for rule in rules)])
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    automaton = ShardedAutomaton([rule.glob for rule in ranked_rules])
    outcomes = pa.array(
        [*((rule.name, rule.verdict) for rule in ranked_rules), (None, default)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(canonical_urls.to_pylist()))

    return match_rules(_to_canonical_form(url))


def filter_allowed_pages(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Keep the rows whose normalised URL ``evaluate_url_rules`` allows, preserving all columns."""
    outcome = evaluate_url_rules(normalise_url(pages["url"]), rules, default)
    return pages.filter(outcome["verdict"] == "allow")


def evaluate_url_rule_table(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``rule`` and ``verdict`` per row, as in ``evaluate_url_rules``.

    ``rules`` has ``name``, ``glob`` and ``verdict`` columns and can be any size, since it is never
    collected or broadcast. Each task processes about ``rows_per_task`` rules and as many distinct
    URLs from their domains, so a skewed domain is split across tasks. Rules containing a null are
    ignored. Ties between rules with the same name length and verdict are broken by name.
    """
    rules = rules.select("name", "glob", "verdict").dropna()
    invalid_rules = rules.filter(~F.col("verdict").isin(*VERDICTS)).take(1)
    _check_verdicts([default, *(rule.verdict for rule in invalid_rules)])
    priority_order = [
        F.length("name").desc(),
        F.col("verdict") != "block",
        "name",
        "glob",
    ]
    ranked_rules_df = with_running_total(rules, "rank", F.lit(1), priority_order)
    domain_rules_df = ranked_rules_df.withColumn(
        "site", F.regexp_extract("glob", _GLOB_DOMAIN_PATTERN, 1)
    )
    indexed_rules_df = with_running_total(
        domain_rules_df, "place", F.lit(1), ["site", "rank"]
    )
    batched_rules_df = materialize(
        indexed_rules_df.withColumn("batch", F.floor(F.col("place") / rows_per_task))
    )

    urls_df = pages.select(
        "page_id", "url", _to_canonical_form(pages["url"]).alias("text")
    )
    max_domain_length = batched_rules_df.agg(F.max(F.length("site"))).first()[0] or 0
    host_suffix = F.right(F.substring_index("text", "/", 1), F.lit(max_domain_length))
    domains = F.array_append(
        F.regexp_extract_all(host_suffix, F.lit(r"(?s)(?=(\..*))")), ""
    )
    batched_urls_df = materialize(
        urls_df.select("text", F.explode(domains).alias("site"))
        .join(select_distinct_keys(batched_rules_df, "site", "batch"), "site")
        .select("batch", "text")
        .distinct()
    )
    salt_counts_df = enable_skew_join(
        batched_urls_df.groupBy("batch").agg(
            F.ceil(F.count("*") / rows_per_task).alias("n")
        )
    )
    replicated_rules_df = batched_rules_df.join(salt_counts_df, "batch").withColumn(
        "part", F.explode(F.sequence(F.lit(1), "n"))
    )
    salted_urls_df = batched_urls_df.join(salt_counts_df, "batch").withColumn(
        "part", F.pmod(F.xxhash64("text"), "n") + 1
    )

    def match_batch(rule_batch: pa.Table, urls: pa.Table) -> pa.Table:
        rule_batch = rule_batch.sort_by("rank")
        texts = urls["text"]
        match_indices = ShardedAutomaton(rule_batch["glob"].to_pylist()).first_match(
            texts.to_pylist()
        )
        is_match = match_indices < len(rule_batch)
        matched_rules = rule_batch.select(["rank", "name", "verdict"]).take(
            match_indices[is_match]
        )
        return matched_rules.append_column("text", texts.filter(is_match))

    best_matches_df = (
        group_for_cogroup(replicated_rules_df, "batch", "part")
        .cogroup(group_for_cogroup(salted_urls_df, "batch", "part"))
        .applyInArrow(
            match_batch, "rank long, name string, verdict string, text string"
        )
        .groupBy("text")
        .agg(
            F.min_by("name", "rank").alias("rule"),
            F.min_by("verdict", "rank").alias("verdict"),
        )
    )
    result_df = urls_df.join(enable_skew_join(best_matches_df), "text", "left")
    return result_df.drop("text").fillna({"verdict": default})
