"""Jobs over stored tables: each takes ``(spark, folder)`` and returns one row per document,
page or piece, with digests of the texts instead of the texts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import fold, materialise, short_batches, table
from storelens.llm.decontamination import find_contamination
from storelens.llm.fingerprints import fingerprint, lexicon, likeness
from storelens.llm.language_id import identify
from storelens.llm.language_id import train as train_languages
from storelens.llm.line_dedup import drop_shared_lines
from storelens.llm.lm_score import score as score_language
from storelens.llm.ngram_join import group_near_duplicates
from storelens.llm.ordering import with_next
from storelens.llm.packing import pack
from storelens.llm.quality_rules import learn, reason, statistics
from storelens.llm.resampling import resample
from storelens.llm.toxicity import score as score_toxicity
from storelens.llm.toxicity import train as train_toxicity
from storelens.llm.url_rules import judge


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, how many of them were dropped as shared, and the kept text's digest."""
    kept = drop_shared_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the predicted language and its cosine; three of four folds are learned from."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train_languages(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely it is toxic; four of five folds of the labels are learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.withColumn("held_out", held_out), model).drop("text")


#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its host and path, the rule that decides and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint, that of an edited copy, and how alike they and the next
    document's are. The edited copy ends in the beginning of the next document instead of its
    own last quarter."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = lexicon(docs)
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next(fingerprint(docs, words), ["text", "fingerprint"], slots)
    rows = rows.withColumn("n_chars", F.length("text").cast("bigint"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    rows = rows.withColumn("edited", F.concat(F.left("text", F.length("text") - cut), F.left("next_text", cut)))
    rows = rows.drop("text", "next_text")
    rows = fingerprint(rows, words, "edited", "edited_fingerprint")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and a digest of the items."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document, its place in a training sequence of 2048 tokens."""
    return pack(table(spark, folder, "documents"), keep_ids=False)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of distinct word 5-grams and its group of near duplicates."""
    return group_near_duplicates(table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log10 probability by word frequencies and by the mixing model; nine of
    ten folds are learned from."""
    held_out = fold(F.col("doc_id"), 10) == 0
    found = score_language(table(spark, folder, "documents"), ~held_out)
    return found.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much it resembles the benchmark's texts and its place in a draw of a
    quarter of the documents that favours such ones."""
    short_batches(spark)
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of its words and repetitions, whether it is too short or repeats itself
    too much, and whether it also passes the rules learned from the labelled documents."""
    counted = materialise(statistics(table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "statistics")
    labels = table(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    found = counted.withColumn("reason", reason(learn(counted.join(labels, "doc_id"))))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("reason").isNull()).alias("kept"), "reason",
    )
