"""The corpus operators applied to stored tables: each job takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm import archive, centroids, chat, decontaminate, extract, jaccard, language, neighbors, packing, repair, secrets, sketches, tokencount
from pricecast.session import scratch_path

#: The end-of-text token of the byte-level vocabulary, and the id that ends a packed document.
END_OF_TEXT = {"<|endoftext|>": 50256}
DOCUMENT_END = 1


def vocabulary(name: str) -> str:
    """A public tokenizer file; `TOKENIZER_DIR` names their folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and in whose."""
    found = decontaminate.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to: 4-word shingles, 85% in common."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"), width=4, percent=85)


def sketched_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep: 5-word shingles, 85% in common."""
    found = sketches.near_duplicate_groups(_table(spark, folder, "documents"), width=5, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of 2,048 tokens in which sources keep their shares."""
    packed = packing.pack(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"), END_OF_TEXT, DOCUMENT_END, with_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")


def held_out(doc_id: str) -> Column:
    """A quarter of the documents, kept out of every fit to measure it."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    documents = _table(spark, folder, "documents")
    model = language.fit_languages(documents.where(~held_out("doc_id")), language.read_pieces(vocabulary("piece_bpe_32k.model")))
    return language.identify_language(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens every document has, and whether that exceeds a 4,096-token context."""
    counts = tokencount.count_tokens(_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages in a new archive and list its records as read back."""
    place = scratch_path(spark, "web-archive")
    # The pages carry no capture time, so their records get a fixed one.
    archive.write_archive(_table(spark, folder, "pages"), place, "page_id", "url", "html", date="1970-01-01T00:00:00Z")
    return archive.read_archive(spark, place).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    plain = F.filter("secrets", lambda s: s["kind"].isin(*secrets.PLAIN))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.PLAIN],
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract.extract_main_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbors.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation and of its learned texts, read back from the formatted text."""
    columns = {"n_turns": "bigint", "turns_sha256": "string", "loss_chars": "bigint", "loss_sha256": "string", "formatted_chars": "bigint"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, starts, ends in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                turns, data = chat.read_turns(formatted), formatted.encode()
                learned = "".join(chat.unescape(data[a:b]) for a, b in zip(starts, ends))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(formatted)))
            facts = [pa.array([row[k] for row in rows], pa.string() if kind == "string" else pa.int64())
                     for k, kind in enumerate(columns.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *facts], ["conv_id", *columns])

    formatted = chat.format_conversations(conversations)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, ", ".join([f"conv_id {kind}", *(f"{name} {k}" for name, k in columns.items())]))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, audit and a digest of the repaired turns for every id in ``conversations``, also where no turn is left."""
    reports, repaired = repair.repair_conversations(turns)
    digests = repair.digest_conversations(repaired).withColumnRenamed("conv_id", "repaired_id")
    known = conversations.select(F.col("conv_id").alias("known_id")).distinct()
    found = known.join(reports, F.col("known_id").eqNullSafe(F.col("conv_id")), "left").join(
        digests, F.col("known_id").eqNullSafe(F.col("repaired_id")), "left")
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(F.col("known_id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("digest", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))


def clustered_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings of 64 finite components, in steps of 1/1024."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    kept = _table(spark, folder, "embeddings").where((F.size("embedding") == 64) & F.forall("embedding", finite))
    vectors = kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("bigint")).alias("values"))
    # A hash of the id picks the same first centroids however the rows are stored.
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    starts = [row["values"] for row in vectors.orderBy(order.asc_nulls_last(), "values").limit(8).collect()]
    found, final = centroids.cluster_vectors(vectors, starts)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(final)]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
