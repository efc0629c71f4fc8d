"""The document classifier: a vectorizer, a random forest and the class names."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from pagemill.functions.ocr import ocr_failure_reason
from pagemill.functions.scores import lookup_by_label, confidence
from pagemill.functions.text import has_text
from pagemill.ml.forest import Forest, ForestSettings, fit_forest, predict_labels
from pagemill.ml.vectorizer import Vectorizer
from pagemill.runtime import create_small_dataframe
from pagemill.taxonomy import CATEGORIES, UNREADABLE, Categories


@dataclass(frozen=True)
class DocumentClassifier:
    """Classifies pages using only `ocr_text`, without a shuffle, in batch or streaming queries.

    The class labels are the keys of `categories`. Probabilities are in ascending label order.
    """

    vectorizer: Vectorizer
    forest: Forest
    categories: Categories

    @classmethod
    def train(
        cls,
        pages: DataFrame,
        stop_words: Collection[str],
        settings: ForestSettings = ForestSettings(),
        categories: Categories = CATEGORIES,
    ) -> "DocumentClassifier":
        """Fit the vocabulary, term weights and forest using only `pages`."""
        return cls.train_with(
            Vectorizer.fit(pages, stop_words), pages, settings, categories
        )

    @classmethod
    def train_with(
        cls,
        vectorizer: Vectorizer,
        pages: DataFrame,
        settings: ForestSettings = ForestSettings(),
        categories: Categories = CATEGORIES,
    ) -> "DocumentClassifier":
        """Fit the forest on `pages`, using features from an already fitted `vectorizer`."""
        forest = fit_forest(
            vectorizer.labelled_vectors(pages), settings, sorted(categories)
        )
        return cls(vectorizer, forest, categories)

    def predict(self, pages: DataFrame, condition: Column | None = None) -> DataFrame:
        """Add `probs` and `prediction` columns, even for pages with no in-vocabulary terms.

        Both are null for pages that do not satisfy `condition`.
        """
        vectors = self.vectorizer.transform(pages)
        scored = predict_labels(
            vectors, self.forest, sorted(self.categories), condition
        )
        return scored.select(*pages.columns, "probs", "prediction")

    def classify(self, pages: DataFrame) -> DataFrame:
        """Add `outcome, category, confidence` based on the OCR engine output in `ocr_text`.

        OCR failures have outcome 'broken' or 'timeout' and a null category. Blank text is
        'unreadable', with category 'Unreadable' and confidence 0. All other pages are 'classified',
        with confidence as a percentage.
        """
        text = col("ocr_text")
        ocr_succeeded = ocr_failure_reason(text).isNull()
        readable = has_text(text)
        outcome = coalesce(
            ocr_failure_reason(text),
            when(readable, "classified").otherwise("unreadable"),
        )
        category = when(readable, lookup_by_label(col("prediction"), self.categories))
        return self.predict(pages, readable).select(
            *pages.columns,
            outcome.alias("outcome"),
            when(ocr_succeeded, category.otherwise(UNREADABLE)).alias("category"),
            when(ocr_succeeded, confidence(col("probs"))).alias("confidence"),
        )

    def term_importance(self, spark: SparkSession) -> DataFrame:
        """Return each term's impurity-based feature importance, with its rank as `position`."""
        terms = self.vectorizer.terms
        importances = self.forest.featureImportances.toArray().tolist()
        ranking = sorted(range(len(terms)), key=lambda i: (-importances[i], terms[i]))
        return create_small_dataframe(
            spark,
            [
                (terms[i], i, self.vectorizer.df[i], importances[i], position)
                for position, i in enumerate(ranking, start=1)
            ],
            "term string, term_index int, df bigint, importance double, position int",
        )
