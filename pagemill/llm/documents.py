"""Shared helpers for preparing, deduplicating and filtering document tables."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from pagemill.operators.relational import JOIN_ROW_BYTES, with_join_hint
from pagemill.runtime import checkpoint, ensure_parallelism

# By default Spark sends Python batches of up to 64 MB, and both processes retain that memory.
ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

# Number of ids sampled per range. At this sample size, range sizes vary by about 20%.
SAMPLES_PER_RANGE = 32


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def prepare_for_arrow_udf(texts: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and ensure `texts` is partitioned across the available cores.

    Sets `ARROW_BATCH_CONF_KEY` for the rest of the session, unless it is already configured.
    """
    conf = texts.sparkSession.conf
    conf.set(ARROW_BATCH_CONF_KEY, conf.get(ARROW_BATCH_CONF_KEY, str(BATCH_BYTES)))
    return ensure_parallelism(texts)


def deduplicate_by_id(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per id, for operators whose results refer to documents by id.

    Rows with a null id are dropped. Among rows that share an id, the one that sorts last when cast
    to a string is kept, so duplicate rows count once. The duplicate check reads only ids, and no
    text is shuffled if they are already unique.
    """
    valid_docs = docs.filter(col(key).isNotNull())
    if (
        valid_docs.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .isEmpty()
    ):
        return valid_docs
    row = struct("*")
    return (
        valid_docs.groupBy(key)
        .agg(max_by(row, row.cast("string")).alias("_row"))
        .select("_row.*")
    )


def select_texts_with_unique_ids(docs: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_id`, then `select_texts`."""
    return select_texts(deduplicate_by_id(docs))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_docs`. No text is shuffled if the ids can be broadcast."""
    ids = checkpoint(excluded_docs.select("doc_id"))
    hinted_ids = with_join_hint(ids.toDF("_dropped"), ids.count() * JOIN_ROW_BYTES)
    return docs.join(hinted_ids, docs["doc_id"] == hinted_ids["_dropped"], "left_anti")


def compute_range_boundaries(docs: DataFrame, n_docs: int, n_ranges: int) -> np.ndarray:
    """Return sorted boundary ids that split `docs` into about `n_ranges` similarly sized ranges.

    Unlike `repartitionByRange`, this reads only ids and avoids computing other columns twice.
    """
    sample_modulus = max(1, n_docs // (n_ranges * SAMPLES_PER_RANGE))
    sample = docs.select("doc_id").filter(
        pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0
    )
    ids = np.sort(sample.toArrow()["doc_id"].to_numpy())
    return (
        np.unique(ids[np.arange(1, n_ranges) * len(ids) // n_ranges])
        if len(ids)
        else ids
    )
