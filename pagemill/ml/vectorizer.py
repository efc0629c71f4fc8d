"""TF-IDF vectorization. Applying a fitted vocabulary needs no shuffle and supports streaming."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    unwrap_udt,
    zeroifnull,
)

from pagemill import java
from pagemill.functions.text import lower_text, remove_stop_words, tokenize
from pagemill.operators.terms import (
    VOCABULARY_SIZE,
    choose_vocabulary,
    fit_vocabulary,
    sum_totals,
)
from pagemill.runtime import checkpoint, create_small_dataframe

TOP_TERMS_PER_PAGE = 5

# MLlib vectors need at least one dimension. No token is a single character, so this never matches.
_PLACEHOLDER_TERM = "?"


@dataclass(frozen=True)
class Vectorizer:
    """A fitted vocabulary in index order, with each term's document frequency and IDF weight."""

    stop_words: list[str]
    terms: list[str]
    df: list[int]
    idf: list[float]

    @classmethod
    def fit(
        cls, pages: DataFrame, stop_words: Collection[str], size: int = VOCABULARY_SIZE
    ) -> "Vectorizer":
        """Fit a vocabulary of at most `size` terms on the `ocr_text` column of `pages`."""
        return cls._of(fit_vocabulary(pages, stop_words, size), stop_words)

    @classmethod
    def fit_totals(
        cls,
        totals: Iterable[DataFrame],
        stop_words: Collection[str],
        size: int = VOCABULARY_SIZE,
    ) -> "Vectorizer":
        """Fit from the `term_totals` of several datasets. Equivalent to `fit` on their union."""
        return cls._of(choose_vocabulary(sum_totals(totals), size), stop_words)

    @classmethod
    def _of(cls, vocabulary: DataFrame, stop_words: Collection[str]) -> "Vectorizer":
        rows = sorted(vocabulary.collect(), key=lambda r: r.term_index)
        return cls(
            stop_words=sorted(stop_words),
            terms=[row.term for row in rows],
            df=[row.df for row in rows],
            idf=[row.idf for row in rows],
        )

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with `term, term_index, df` columns."""
        rows = zip(self.terms, range(len(self.terms)), self.df)
        return create_small_dataframe(
            spark, rows, "term string, term_index int, df bigint"
        )

    def transform(self, pages: DataFrame) -> DataFrame:
        """Add `tokens`, `counts` (term frequency vector) and `features` (L2-normalized TF-IDF)."""
        tokenized = pages.withColumn("tokens", tokenize(col("ocr_text")))
        spark = pages.sparkSession
        packed = self._packed_counts(spark)
        counts = Column(self._counter(spark).vectors(packed._jc))
        return tokenized.withColumns(
            {"counts": counts, "features": self._features(spark, packed)}
        )

    def labelled_vectors(self, pages: DataFrame) -> DataFrame:
        """Return `image_path, label, features`, checkpointing counts to avoid reprocessing text."""
        return self.weigh(self.labelled_counts(pages))

    def labelled_counts(self, pages: DataFrame) -> DataFrame:
        """Checkpoint `image_path, label, packed`. Packed counts are much smaller than vectors."""
        packed = self._packed_counts(pages.sparkSession).alias("packed")
        return checkpoint(pages.select("image_path", "label", packed))

    def weigh(self, counts: DataFrame) -> DataFrame:
        """Replace the `packed` column from `labelled_counts` with TF-IDF `features`."""
        features = self._features(counts.sparkSession, col("packed"))
        return counts.withColumn("features", features).drop("packed")

    def term_weights(self, pages: DataFrame, key: str) -> DataFrame:
        """Return `key, term, tf, weight` in long format, per page and in-vocabulary term in it."""
        entries = self.transform(pages).select(key, inline(_nonzero_entries()))
        return self._named(entries).select(
            key, "term", col("tf").cast("bigint"), "weight"
        )

    def heaviest_terms(
        self, pages: DataFrame, key: str, k: int = TOP_TERMS_PER_PAGE
    ) -> DataFrame:
        """Return `key, position, term, weight` for each page's top `k` terms by TF-IDF weight.

        Ties are broken by term.
        """
        sortable = F.transform(
            _nonzero_entries(), lambda e: struct(-e.weight, e.alias("entry"))
        )
        top_k = posexplode(F.slice(sort_array(sortable), 1, k)).alias("at", "best")
        entries = (
            self.transform(pages).select(key, top_k).select(key, "at", "best.entry.*")
        )
        position = (col("at") + 1).alias("position")
        return self._named(entries).select(key, position, "term", "weight")

    def matrix_shape(self, pages: DataFrame) -> DataFrame:
        """Return one row with the dimensions and sparsity of the feature matrix."""
        n_nonzero = F.size(unwrap_udt(col("counts"))["indices"]).alias("n_present")
        return (
            self.transform(pages)
            .select(n_nonzero)
            .agg(
                count("*").alias("n_docs"),
                lit(len(self.terms)).cast("bigint").alias("n_terms"),
                zeroifnull(F.sum("n_present")).alias("n_nonzero"),
                count_if(col("n_present") == 0).alias("n_empty_docs"),
            )
        )

    def coverage(self, pages: DataFrame, *group_cols: str) -> DataFrame:
        """Compute the in-vocabulary token rate and count pages with no such tokens, per group."""
        n_known = aggregate(
            unwrap_udt(col("counts"))["values"], lit(0.0), lambda acc, x: acc + x
        )
        per_page = self.transform(pages).select(
            *group_cols,
            F.size(remove_stop_words(col("tokens"), self.stop_words)).alias("terms"),
            n_known.cast("bigint").alias("known"),
        )
        return per_page.groupBy(*group_cols).agg(
            count("*").alias("n_pages"),
            F.sum("terms").alias("n_terms"),
            F.sum("known").alias("n_known"),
            try_divide(F.sum("known"), F.sum("terms")).alias("coverage"),
            count_if(col("known") == 0).alias("n_zero_pages"),
        )

    def _packed_counts(self, spark: SparkSession) -> Column:
        return Column(
            self._counter(spark).packedCounts(lower_text(col("ocr_text"))._jc)
        )

    def _features(self, spark: SparkSession, packed: Column) -> Column:
        idf_bytes = np.array(self.idf or [1.0], ">f8").tobytes()
        return Column(self._counter(spark).weighted(packed._jc, idf_bytes))

    def _counter(self, spark: SparkSession) -> JavaObject:
        serialized_terms = " ".join(self.terms) or _PLACEHOLDER_TERM
        return java.new_instance(spark, "TermCounter").configure(serialized_terms)

    def _named(self, entries: DataFrame) -> DataFrame:
        return entries.join(
            broadcast(self.vocabulary(entries.sparkSession)), "term_index"
        )


def _nonzero_entries() -> Column:
    """Zip the non-zero entries of `counts` and `features`, which share the same sparse indices."""
    counts = unwrap_udt(col("counts"))
    features = unwrap_udt(col("features"))
    entries = arrays_zip(counts["indices"], counts["values"], features["values"])
    return entries.cast("array<struct<term_index: int, tf: double, weight: double>>")
