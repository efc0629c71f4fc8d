"""Plans for tokenization, vocabulary fitting and TF-IDF vectorization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from pagemill.functions.text import remove_stop_words, tokenize
from pagemill.ml.vectorizer import Vectorizer
from pagemill.operators import terms
from pagemill.operators.pages import readable_pages
from pagemill.plans.warehouse import Warehouse
from pagemill.runtime import ensure_parallelism
from pagemill.taxonomy import SPLITS


def tokenize_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each readable page into a sequence of lowercase terms, removing stop words."""
    warehouse = Warehouse(spark, data_dir)
    return (
        ensure_parallelism(readable_pages(warehouse.gold()))
        .withColumn("tokens", tokenize(col("ocr_text")))
        .withColumn("terms", remove_stop_words(col("tokens"), warehouse.stop_words()))
        .select(
            "image_path",
            size("tokens").cast("bigint").alias("n_tokens"),
            size("terms").cast("bigint").alias("n_terms"),
            "terms",
        )
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent training terms with their inverse document frequencies."""
    warehouse = Warehouse(spark, data_dir)
    return terms.fit_vocabulary(warehouse.pages("train"), warehouse.stop_words())


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights per usable page and term, using training-set IDF."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse.fit_vectorizer().term_weights(warehouse.pages(), "image_path")


def feature_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature matrix shape and sparsity, with a vocabulary fitted on all readable pages."""
    warehouse = Warehouse(spark, data_dir)
    pages = ensure_parallelism(readable_pages(warehouse.gold()))
    return Vectorizer.fit(pages, warehouse.stop_words()).matrix_shape(pages)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training vocabulary's coverage of the text in each split and class."""
    warehouse = Warehouse(spark, data_dir)
    pages = warehouse.pages().filter(col("split").isin(*SPLITS))
    return warehouse.fit_vectorizer().coverage(pages, "split", "label")


def class_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most discriminative vocabulary terms for each class."""
    warehouse = Warehouse(spark, data_dir)
    return terms.class_keywords(warehouse.pages("train"), warehouse.stop_words())


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per class and across the corpus."""
    warehouse = Warehouse(spark, data_dir)
    return terms.approx_distinct_terms(
        warehouse.pages(), warehouse.stop_words(), warehouse.categories()
    )


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent training terms with a sketch, for corpora with heavy OCR noise."""
    warehouse = Warehouse(spark, data_dir)
    return terms.approx_vocabulary(warehouse.pages("train"), warehouse.stop_words())
