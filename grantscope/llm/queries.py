"""Queries that apply each operator to a full corpus table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.decontamination import build_contamination_report
from grantscope.llm.extraction import extract_main_text
from grantscope.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from grantscope.llm.language import LanguageProfiles, learn_profiles
from grantscope.llm.licences import scan_licences
from grantscope.llm.minhash import find_minhash_groups
from grantscope.llm.mixing import MixPlan, plan_mix, cyclic_weights
from grantscope.llm.neighbour_graph import build_graph
from grantscope.llm.neighbour_search import find_nearest_neighbours
from grantscope.llm.sampling import is_held_out
from grantscope.llm.shingle_sets import SimilarityConfig
from grantscope.llm.simhash import find_near_duplicate_groups
from grantscope.llm.tokens import ByteLevelTokenizer, count_tokens
from grantscope.llm.toxicity import THRESHOLD, ToxicityModel, learn_toxicity
from grantscope.llm.urls import UrlRule, evaluate_url_rules, url_host, url_path
from grantscope.session import ShufflePartitionTuner
from grantscope.sources.estate import table_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
URL_RULES = (
    UrlRule.for_site("block", "net"),
    UrlRule.for_site("allow", "example.net", "/en/"),
    UrlRule.for_site("block", "example.com", "/de/"),
    UrlRule.for_site("allow", "org", "/fr/"),
)
# DuckDB SQL equivalent of ``url_verdicts``, for hosts with no non-ASCII uppercase letters.
URL_VERDICTS_SQL = """
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
LEFT JOIN (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
) rules (verdict, site, prefix) ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2, min_percent=80)
# DuckDB SQL equivalent of ``minhash_duplicates``. Compares all texts that share a shingle.
MINHASH_DUPLICATES_SQL = r"""
WITH RECURSIVE cut AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, if(len(words) < 2, words, list_distinct(
        [concat_ws(' ', pair[1], pair[2]) FOR pair IN list_zip(words, words[2:], true)]
    )) AS shingles
    FROM cut
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    WHERE 100 * least(a.size, b.size) >= 80 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""
LINE_INFILLING = InfillingConfig(unit="line", seed=7)
# DuckDB SQL equivalent of ``infilling_examples``.
INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || substr(sha256('7:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        coalesce(array_to_string(lines[:a], ''), '') AS prefix,
        coalesce(array_to_string(lines[a + 1:b], ''), '') AS middle,
        coalesce(array_to_string(lines[b + 1:], ''), '') AS suffix,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form <> 'plain', length(prefix), NULL) AS prefix_chars,
    if(form <> 'plain', length(middle), NULL) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole
        WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, tuning shuffle partitions for large tables unless already configured."""
    path = table_path(data_dir, table_name)
    if table_name in ("documents", "embeddings"):
        ShufflePartitionTuner(spark).add_input(path)
    return spark.read.parquet(path)


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(~is_held_out(df["doc_id"]))


def learn_corpus_language_profiles(
    spark: SparkSession, data_dir: str
) -> LanguageProfiles:
    """Fit language profiles on the training split of the documents."""
    return learn_profiles(
        _filter_training_rows(read_table(spark, data_dir, "documents"))
    )


def learn_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training split of the labels."""
    labels = _filter_training_rows(read_table(spark, data_dir, "labels"))
    return learn_toxicity(read_table(spark, data_dir, "documents"), labels)


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with source weights 3, 1, 2 and at most two epochs."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return training_mix(read_table(spark, data_dir, "documents")).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, items)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    prediction = learn_corpus_language_profiles(spark, data_dir).identify(docs["text"])
    return docs.select(
        "doc_id",
        is_held_out(docs["doc_id"]).alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", extract_main_text(pages["html"]).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find ``k`` nearest neighbours for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(embeddings["vec_id"] % query_every == 0)
    return find_nearest_neighbours(build_graph(embeddings), queries, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = (
        learn_corpus_toxicity_model(spark, data_dir).score(docs["text"]).alias("score")
    )
    scored = docs.select("doc_id", is_held_out(docs["doc_id"]).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's allow/block verdict and the URL rule that determined it."""
    url = F.col("url")
    return (
        read_table(spark, data_dir, "pages")
        .select("page_id", url, evaluate_url_rules(url, URL_RULES).alias("outcome"))
        .select(
            "page_id",
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            "outcome.*",
        )
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the model's context length.

    ``tokenizer_dir`` contains the tokenizer file and defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, ByteLevelTokenizer.from_file(path))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences declared in each document."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by bigram similarity and flag the document kept from each group."""
    return find_minhash_groups(
        read_table(spark, data_dir, "documents"), BIGRAM_SIMILARITY
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling split, with digests of the output and restored text."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"), LINE_INFILLING)
    restored = restore_text(examples["output"], examples["form"], LINE_INFILLING)
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
