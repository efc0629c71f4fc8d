"""Entry points that run each operator with production settings on a folder of standard tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, toxic) and `pages` (page_id,
url, html). Large outputs such as texts and token ids are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from pagemill.llm import (
    exact_dedup,
    mixing,
    packing,
    simhash,
    substring_dedup,
    token_counts,
    token_store,
    toxicity,
    warc,
)
from pagemill.operators.relational import with_column_once
from pagemill.runtime import work_folder

# Cycled over the sources in code point order.
SOURCE_WEIGHTS = (1, 2, 3)

STORED_END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read one of the standard Parquet tables from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept from its exact duplicate group, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_table(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than 512 tokens."""
    return token_counts.count_tokens(read_table(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words removed by substring deduplication, and hash the rest."""
    deduplicated = substring_dedup.remove_repeats(read_table(spark, folder))
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduplicated.withColumn("kept_sha256", sha2(normalized_text, 256)).drop(
        "text"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return sequence_layout(read_table(spark, folder))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of `docs`, with token ids replaced by their CRC32 checksum."""
    pieces = (
        packing.split_into_pieces(docs)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and return metadata for each WARC record."""
    archive_path = work_folder(spark, "web-archive")
    warc.archive_pages(read_table(spark, folder, "pages"), archive_path)
    records = warc.read_archive(spark, archive_path)
    header = col("header")
    return with_column_once(records, "header", warc.warc_header(col("record"))).select(
        warc.extract_page_id(warc.header_field(header, "WARC-Record-ID")).alias(
            "page_id"
        ),
        octet_length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(col("payload")).alias("payload_digest"),
        warc.header_field(header, "WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.header_field(header, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    word_counts = mixing.mix_sources(read_table(spark, folder), SOURCE_WEIGHTS).taken()
    return word_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the test split, which holds a third of the documents."""
    return crc32(doc_id.cast("string")) % 3 == 1


def toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents in `docs` that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(col("doc_id")))
    return toxicity.train_toxicity(docs, labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, folder)
    return toxicity.score_documents(docs, toxicity_model(spark, docs, folder)).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, read them back and checksum their token ids."""
    store_path = work_folder(spark, "token-store")
    token_store.write_token_store(read_table(spark, folder), store_path, STORED_END_ID)
    stored_docs = token_store.read_token_store(spark, store_path)
    return stored_docs.withColumn("ids_crc32", crc32("ids")).drop("ids")
