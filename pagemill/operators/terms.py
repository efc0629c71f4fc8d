"""Term statistics over page text: vocabulary, class keywords, drift and sketches.

Functions take pages with an `ocr_text` column. Term counts are pre-aggregated within each task,
so even a frequent term shuffles only one row per task.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from pagemill import java
from pagemill.functions.common import product_difference
from pagemill.functions.scores import lookup_by_label
from pagemill.functions.text import is_stop_word, normalize_for_tokenization, tokenize
from pagemill.operators.relational import top_per_group, with_column_once
from pagemill.runtime import checkpoint
from pagemill.taxonomy import Categories

VOCABULARY_SIZE = 5000
KEYWORDS_PER_CLASS = 10
DRIFTING_TERMS = 100

# Sentinel term emitted once per page, so the term aggregation also yields the page count.
PAGE_SENTINEL = ""

# At this many distinct terms, a task flushes its counts to Spark, which can spill to disk.
TERMS_HELD_BY_TASK = 500_000

# 2^14 HyperLogLog registers give a relative error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch with m slots has an error of at most 3.5 / m of total occurrences.
FREQUENT_SKETCH_FACTOR = 3.5
FREQUENT_SKETCH_ERROR = 1e-5

# Fallback candidates each task emits per vocabulary entry when the sketch returns too few terms.
FILLERS_PER_PLACE = 2


def term_counts(
    pages: DataFrame, stop_words: Collection[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `occurrences` and document frequency (`df`), grouped by term and the `by` columns.

    Each page emits its tokens followed by its distinct tokens. This yields both counts in one
    aggregation, without shuffling a row per page and term. The result includes `PAGE_SENTINEL`.
    """
    tokens = col("tokens")
    emitted_terms = concat(tokens, array_distinct(tokens), array(lit(PAGE_SENTINEL)))
    tokenized = with_column_once(pages, "tokens", tokenize(col("ocr_text"))).select(
        *by, F.size(tokens).alias("n_tokens"), tokens
    )
    tokenized = tokenized.select(
        *by, "n_tokens", posexplode(emitted_terms).alias("at", "term")
    )
    is_occurrence = col("at") < col("n_tokens")
    return (
        tokenized.filter(~is_stop_word(col("term"), stop_words))
        .groupBy("term", *by)
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("df"),
        )
    )


def term_totals(pages: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compute corpus-wide `term_counts`, aggregating within tasks instead of exploding tokens."""
    spark = pages.sparkSession
    words = pages.select(
        normalize_for_tokenization(col("ocr_text")).cast("binary").alias("words")
    )
    partial_counts = java.new_instance(spark, "TermTotals").partial(
        words._jdf, PAGE_SENTINEL, TERMS_HELD_BY_TASK
    )
    return (
        DataFrame(partial_counts, spark)
        .filter(~is_stop_word(col("term"), stop_words))
        .repartition("term")
        .groupBy("term")
        .agg(
            F.sum("count.occurrences").alias("occurrences"),
            F.sum("count.df").alias("df"),
        )
    )


def sum_totals(partial_totals: Iterable[DataFrame]) -> DataFrame:
    """Merge multiple `term_totals` results by summing the counts for each term."""
    by_term = reduce(DataFrame.union, partial_totals).groupBy("term")
    return by_term.agg(
        F.sum("occurrences").alias("occurrences"), F.sum("df").alias("df")
    )


def fit_vocabulary(
    pages: DataFrame, stop_words: Collection[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """The `size` most frequent terms: `term, term_index, occurrences, df, idf`.

    Ties go to the term that sorts first, and indexes follow term order. The smoothed inverse
    document frequency is `ln((1 + pages) / (1 + df)) + 1`.
    """
    return choose_vocabulary(term_totals(pages, stop_words), size)


def choose_vocabulary(totals: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Build the same vocabulary as `fit_vocabulary` from precomputed `term_totals`."""
    top_terms = _most_frequent(totals, size)
    entry = when(~_is_page_sentinel(), struct("term", "occurrences", "df"))
    summary = top_terms.agg(
        F.max(when(_is_page_sentinel(), col("df"))).alias("n_pages"),
        sort_array(collect_list(entry)).alias("entries"),
    )
    idf = log((1 + col("n_pages")) / (1 + col("entry.df"))) + 1
    return summary.select(
        "n_pages", posexplode("entries").alias("term_index", "entry")
    ).select(
        "entry.term", "term_index", "entry.occurrences", "entry.df", idf.alias("idf")
    )


def vocabulary_by_label(
    pages: DataFrame, stop_words: Collection[str], size: int = VOCABULARY_SIZE
) -> tuple[DataFrame, dict[int, int]]:
    """Return the vocabulary with per-class term counts, and the page count for each class.

    Rows have `term, occurrences, df` and `classes`, a map from label to the same two counts.
    """
    sum_exprs = (F.sum("occurrences").alias("occurrences"), F.sum("df").alias("df"))
    counts_by_label = map_from_entries(
        collect_list(struct("label", struct("occurrences", "df")))
    )
    counts = checkpoint(term_counts(pages, stop_words, by=["label"]))
    top_terms = _most_frequent(counts.groupBy("term").agg(*sum_exprs), size).select(
        "term"
    )
    by_term = counts.join(broadcast(top_terms), "term").groupBy("term")
    vocabulary = checkpoint(by_term.agg(*sum_exprs, counts_by_label.alias("classes")))
    page_counts = (
        vocabulary.filter(_is_page_sentinel())
        .select(explode("classes"))
        .select("key", "value.df")
    )
    return vocabulary.filter(~_is_page_sentinel()), dict(sorted(page_counts.collect()))


def class_keywords(
    pages: DataFrame,
    stop_words: Collection[str],
    k: int = KEYWORDS_PER_CLASS,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return each class's top `k` positively associated vocabulary terms, ranked by chi-square."""
    vocabulary, page_counts = vocabulary_by_label(pages, stop_words, size)
    class_counts = vocabulary.select(
        "term", "df", explode("classes").alias("label", "own")
    )
    class_doc_freq = col("own.df")
    doc_freq = col("df")
    class_size = lookup_by_label(col("label"), page_counts).cast("bigint")
    n_pages = lit(sum(page_counts.values()))
    deviation = product_difference(class_doc_freq, n_pages, doc_freq, class_size).cast(
        "double"
    )
    # Apply the per-class constant last so that floating-point rounding preserves exact ties.
    term_factor = (
        deviation * deviation / (doc_freq.cast("double") * (n_pages - doc_freq))
    )
    class_factor = n_pages / (class_size.cast("double") * (n_pages - class_size))
    scored = class_counts.filter(deviation > 0).select(
        "label",
        "term",
        class_doc_freq.alias("n_in_class"),
        (doc_freq - class_doc_freq).alias("n_elsewhere"),
        (term_factor * class_factor).alias("chi_square"),
    )
    top_terms = top_per_group(scored, ["label"], [desc("chi_square"), "term"], k)
    return top_terms.select(
        "label", "position", "term", "n_in_class", "n_elsewhere", "chi_square"
    )


def term_drift(
    training: DataFrame,
    live: DataFrame,
    stop_words: Collection[str],
    k: int = DRIFTING_TERMS,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return the `k` terms whose relative document frequency shifts most from training to live."""
    pages = training.select("ocr_text", lit(False).alias("is_live")).union(
        live.select("ocr_text", lit(True))
    )

    def sum_counts(count_col: str, is_live: bool) -> Column:
        return F.sum(when(col("is_live") == is_live, col(count_col)).otherwise(0))

    terms = checkpoint(
        term_counts(pages, stop_words, by=["is_live"])
        .groupBy("term")
        .agg(
            sum_counts("occurrences", is_live=False).alias("occurrences"),
            sum_counts("df", is_live=False).alias("train_pages"),
            sum_counts("df", is_live=True).alias("live_pages"),
        )
    )
    n_train, n_live = terms.filter(_is_page_sentinel()).select(
        "train_pages", "live_pages"
    ).first() or (0, 0)
    scaled_shift = product_difference(
        col("live_pages"), lit(n_train), col("train_pages"), lit(n_live)
    )
    is_comparable = ~_is_page_sentinel() & lit(n_train > 0 and n_live > 0)
    drifted_terms = (
        terms.filter(is_comparable).orderBy(F.abs(scaled_shift).desc(), "term").limit(k)
    )
    vocabulary = _most_frequent(terms.filter(col("train_pages") > 0), size)
    return drifted_terms.join(
        broadcast(vocabulary.select("term", lit(True).alias("known"))), "term", "left"
    ).select(
        "term",
        "train_pages",
        "live_pages",
        try_divide(scaled_shift.cast("double"), lit(float(n_train * n_live))).alias(
            "shift"
        ),
        col("known").isNotNull().alias("in_vocabulary"),
    )


def approx_distinct_terms(
    pages: DataFrame, stop_words: Collection[str], categories: Categories
) -> DataFrame:
    """Estimated distinct terms per class and for 'all', by merging the classes' sketches."""
    emitted_terms = array_append(tokenize(col("ocr_text")), PAGE_SENTINEL)
    term = when(~_is_page_sentinel(), col("term"))
    class_sketches = (
        pages.select("label", explode(emitted_terms).alias("term"))
        .filter(~is_stop_word(col("term"), stop_words))
        .groupBy("label")
        .agg(
            count_if(_is_page_sentinel()).alias("n_pages"),
            count(term).alias("n_occurrences"),
            hll_sketch_agg(term, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    scopes = array(lookup_by_label(col("label"), categories), lit("all"))
    return (
        class_sketches.withColumn("scope", explode(scopes))
        .groupBy("scope")
        .agg(
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_occurrences").alias("n_occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )


def approx_vocabulary(
    pages: DataFrame,
    stop_words: Collection[str],
    size: int = VOCABULARY_SIZE,
    error: float = FREQUENT_SKETCH_ERROR,
) -> DataFrame:
    """The most frequent terms, each count off by at most `error` times all occurrences.

    Tasks shuffle one sketch of bounded size instead of every distinct term they saw, and the
    sketches are merged in two steps. The sketch names every term whose count exceeds the error
    bound. Places that remain go to terms from the start of each task's input, with their count
    there, which is then within the bound as well.
    """
    terms = pages.select(explode(tokenize(col("ocr_text"))).alias("term")).filter(
        ~is_stop_word(col("term"), stop_words)
    )
    # A sketch only reports a term once its count reaches twice the sketch's error.
    sketch_size = max(size, math.ceil(2 * FREQUENT_SKETCH_FACTOR / error))
    n_merge_groups = math.isqrt(pages.sparkSession.sparkContext.defaultParallelism)
    sketches = terms.groupBy(pmod(spark_partition_id(), lit(n_merge_groups))).agg(
        count("*").alias("n"),
        call_function("approx_top_k_accumulate", col("term"), lit(sketch_size)).alias(
            "sketch"
        ),
    )
    merged = call_function("approx_top_k_combine", col("sketch"), lit(sketch_size))
    summary = checkpoint(
        sketches.groupBy(lit("all")).agg(
            F.sum("n").alias("total"),
            call_function("approx_top_k_estimate", merged, lit(sketch_size)).alias(
                "items"
            ),
        )
    )
    total_occurrences, n_items = summary.select("total", F.size("items")).first() or (
        0,
        0,
    )
    estimates = summary.select(inline("items")).toDF("term", "estimate")
    if n_items < size:
        candidates = estimates.union(
            _term_count_lower_bounds(terms, FILLERS_PER_PLACE * size)
        )
        estimates = candidates.groupBy("term").agg(F.max("estimate").alias("estimate"))

    top_terms = estimates.orderBy(desc("estimate"), "term").limit(size)
    entry = struct(-col("estimate"), "term", "estimate")
    ranked = top_terms.agg(sort_array(collect_list(entry)).alias("entries"))
    return ranked.select(posexplode("entries").alias("at", "entry")).select(
        (col("at") + 1).alias("position"),
        "entry.term",
        "entry.estimate",
        lit(total_occurrences).cast("bigint").alias("total_occurrences"),
    )


def _term_count_lower_bounds(terms: DataFrame, max_terms: int) -> DataFrame:
    """Compute lower bounds on term counts, stopping each task at `max_terms` distinct terms."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for term in (term for batch in batches for term in batch["term"].to_pylist()):
            counts[term] += 1
            if len(counts) == max_terms:
                break
        if counts:
            yield pa.record_batch({"term": list(counts), "n": list(counts.values())})

    return (
        terms.mapInArrow(count_partition_terms, "term string, n bigint")
        .groupBy("term")
        .sum("n")
    )


def _is_page_sentinel() -> Column:
    return col("term") == PAGE_SENTINEL


def _most_frequent(terms: DataFrame, size: int) -> DataFrame:
    """Return the page sentinel and the `size` most frequent terms."""
    return terms.orderBy(_is_page_sentinel().desc(), desc("occurrences"), "term").limit(
        size + 1
    )
