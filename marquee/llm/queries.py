"""Reports that run the corpus operators over a folder's tables.

Each function takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (clustering, embeddings, language_model, licences, neighbours, packing,
                         secrets, sharding, simhash, templates, toxicity, urls)
from marquee.sources.tables import read_table

SITE_RULES = (urls.site_rule("com", "/", "allow"),
              urls.site_rule("example.com", "/en/", "block"),
              urls.site_rule("www.example.com", "/en/", "allow"),
              urls.site_rule("net", "/es/", "block"),
              urls.site_rule("net", "/fr/", "block"))
TOXIC_FROM = 0.7


def id_remainder(divisor: int) -> Column:
    """The CRC-32 of the document id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 4096."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    labels = read_table(spark, tables_dir, "labels").where(id_remainder(3) != 1)
    scores = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def benchmark_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, word for word or with other values."""
    found = templates.find_benchmark_items(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("item", "item_id").drop("text_hash")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by site rules and then by junk patterns."""
    judged = urls.judge_urls(read_table(spark, tables_dir, "pages"),
                             [*SITE_RULES, *urls.JUNK_RULES])
    by_site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"),
                         "verdict", F.when(~by_site, F.col("rule")).alias("pattern_rule"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints lie within 4 bits."""
    groups = simhash.group_near_copies(read_table(spark, tables_dir, "documents"),
                                       shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of those of known form."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(_joined(known), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or states in a notice."""
    docs = read_table(spark, tables_dir, "documents")
    named = licences.phrase_places(docs)
    stated = (licences.matching_blocks(docs).groupBy("doc_id")
              .agg(F.collect_set("label").alias("stated"), F.max("score").alias("score")))
    by_name, none = F.col("places.label"), F.array().cast("array<string>")
    return (named.join(stated, named.id == stated.doc_id, "left").select(
        F.col("id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(by_name)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(by_name, F.coalesce("stated", none))), ",")
        .alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score")))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a byte model; a tenth of the ids is held out."""
    docs = read_table(spark, tables_dir, "documents")
    scores = language_model.score_texts(docs, id_remainder(10) != 0)
    return scores.select("doc_id", (id_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of equal label within a cosine of 0.93, and the groups they form."""
    links = embeddings.link_embeddings(read_table(spark, tables_dir, "embeddings"))
    return links.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings in 40 clusters, the same on every run and cluster size."""
    found = clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        clustering.digest(F.col("centroid")).alias("centroid_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth id."""
    near = neighbours.nearest_vectors(read_table(spark, tables_dir, "embeddings"),
                                      F.col("vec_id") % 50 == 0)
    return near.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
