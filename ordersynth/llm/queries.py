"""Predefined corpus jobs that run on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from ordersynth.functions.constants import constant_array
from ordersynth.functions.values import holds
from ordersynth.llm.decontamination import LeakDetector
from ordersynth.llm.fingerprints import as_hex
from ordersynth.llm.language import LanguageIdentifier
from ordersynth.llm.main_text import extract_main_text
from ordersynth.llm.mixing import Mixture, mix_sources
from ordersynth.llm.near_duplicates import find_near_duplicate_groups
from ordersynth.llm.perplexity import LanguageModel, flag_by_perplexity
from ordersynth.llm.surrogates import pseudonymise_and_count
from ordersynth.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from ordersynth.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from ordersynth.operators.ids import with_ordered_id
from ordersynth.operators.joins import lookup
from ordersynth.sources.scratch import materialize
from ordersynth.sources.tables import table_path

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)

# Spark config that holds the secret key for surrogate values. The default is public: set your own.
SURROGATE_KEY_CONF = "spark.ordersynth.surrogates.secret"
_INSECURE_DEFAULT_KEY = "not a secret"


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every text with surrogate values."""
    docs = read(spark, data_dir).select("doc_id", "text")
    return pseudonymise_and_count(docs, get_surrogate_key(spark))


def mixture_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mixture."""
    usage = plan_mixture(read(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that contains a benchmark item."""
    docs = read(spark, data_dir).select("doc_id", "text")
    return LeakDetector(read(spark, data_dir, "benchmark")).flag(docs).drop("text")


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, min(item_id), text FROM benchmark GROUP BY text)),
lengths AS (SELECT DISTINCT least(len(words), 5) AS n FROM texts WHERE is_item AND len(words) > 0),
shingles AS (
    SELECT DISTINCT is_item, id, array_to_string(words[i + 1:i + n], ' ') AS shingle
    FROM (SELECT *, unnest(range(len(words) - n + 1)) AS i
          FROM texts, lengths WHERE NOT is_item OR n = least(len(words), 5))),
items AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
leaks AS (
    SELECT shingles.id AS doc_id, items.id AS item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT shingles.is_item
    GROUP BY shingles.id, items.id, size HAVING 5 * count(*) >= 4 * size)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS leaked_items,
       first(item_id ORDER BY containment DESC, item_id) AS item_id,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a third of the labels out of training."""
    docs = read(spark, data_dir).select("doc_id", "lang", "text")
    scored_docs = fit_toxicity(spark, docs, data_dir).judge(docs)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    held_out = _in_toxicity_holdout().alias("held_out")
    return scored_docs.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document, holding a quarter out of training."""
    docs = read(spark, data_dir)
    held_out = _in_fold(2, of=4).alias("held_out")
    identifier = LanguageIdentifier.fit(docs.filter(~held_out))
    predictions = identifier.identify(docs.select("doc_id", "text"))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents by perplexity under a model trained on all those labelled as good quality."""
    docs = read(spark, data_dir).select("doc_id", "lang", "text")
    labels = (
        read(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"))
    )
    trusted_ids = labels.filter(col("worst") == 1).select("doc_id")
    scored_docs = LanguageModel.fit(
        lookup(docs, trusted_ids, ["doc_id"], "semi")
    ).score(docs)
    return flag_by_perplexity(materialize(scored_docs.drop("text"), "scored"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    return classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityFilter:
    """Fit a toxicity filter on the documents and the ``labels`` table, excluding the holdout set."""
    return ToxicityFilter.fit(
        docs, read(spark, data_dir, "labels").filter(~_in_toxicity_holdout())
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating surrogate values."""
    return spark.conf.get(SURROGATE_KEY_CONF, _INSECURE_DEFAULT_KEY)


def plan_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture, assigning weights round-robin to sources in code point order, nulls last."""
    sort_order = [col("source").asc_nulls_last()]
    sources = with_ordered_id(docs.select("source").distinct(), "turn", sort_order)
    weight = constant_array(SOURCE_WEIGHTS, "int")[col("turn") % len(SOURCE_WEIGHTS)]
    return mix_sources(docs, sources.withColumn("weight", weight))


def _in_toxicity_holdout() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``of`` is ``fold``; false for a null id."""
    return holds(crc32(col("doc_id").cast("string")) % of == fold)
