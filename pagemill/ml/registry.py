"""A model registry that stores versioned classifiers and tracks the serving version.

    forests/<id>/          packed trees and their split thresholds
    versions/<n>-model     stop words, vocabulary, weights, class names, scores, forest id
    promotions/<n>-serve   the version to serve; the highest-numbered entry takes precedence

Each file is committed only after everything it references, so readers never see a partially
written model. Earlier versions remain loadable; promote one again to roll back.
"""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from pagemill.errors import MissingInputError
from pagemill.ml.classifier import DocumentClassifier
from pagemill.ml.forest import Forest
from pagemill.ml.vectorizer import Vectorizer
from pagemill.sources import storage

Scores = Mapping[str, float | None]

_FOREST_PARTS = ("metadata", "treesMetadata", "data")


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned classifiers stored under a root location."""

    spark: SparkSession
    location: str

    def add(self, classifier: DocumentClassifier, scores: Scores | None = None) -> int:
        """Register a new version without promoting it, and return the version number."""
        forest_id = uuid.uuid4().hex
        classifier.forest.save(f"{self.location}/forests/{forest_id}")
        versions = storage.numbered_entries(self.spark, f"{self.location}/versions")
        version = storage.next_number(versions)
        manifest = {
            "forest": forest_id,
            "vectorizer": asdict(classifier.vectorizer),
            "categories": list(classifier.categories.items()),
            "scores": dict(scores or {}),
        }
        storage.commit_json(self.spark, self._document_path(version), manifest)
        return version

    def promote(self, version: int) -> None:
        """Make `version` the serving version."""
        self._require(self._document_path(version))
        promotions_dir = f"{self.location}/promotions"
        sequence_number = storage.next_number(
            storage.numbered_entries(self.spark, promotions_dir)
        )
        filename = storage.numbered_name(sequence_number, "serve.json")
        storage.commit_json(
            self.spark, f"{promotions_dir}/{filename}", {"version": version}
        )

    def serving_version(self) -> int:
        """Return the most recently promoted version."""
        promotions_dir = f"{self.location}/promotions"
        promotions = storage.numbered_entries(self.spark, promotions_dir)
        if not promotions:
            raise MissingInputError(f"no model is being served from {self.location}")
        return storage.read_json(self.spark, f"{promotions_dir}/{promotions[-1][1]}")[
            "version"
        ]

    def scores(self, version: int) -> Scores:
        """Return the evaluation metrics saved with `version`."""
        return self._document(version)["scores"]

    def load(self, version: int | None = None) -> DocumentClassifier:
        """Load `version` (default: the serving version). Fails fast if an artifact is missing."""
        manifest = self._document(
            self.serving_version() if version is None else version
        )
        forest_path = f"{self.location}/forests/{manifest['forest']}"
        for part in _FOREST_PARTS:
            self._require(f"{forest_path}/{part}")
        return DocumentClassifier(
            Vectorizer(**manifest["vectorizer"]),
            Forest.load(forest_path, self.spark),
            dict(manifest["categories"]),
        )

    def _document_path(self, version: int) -> str:
        return (
            f"{self.location}/versions/{storage.numbered_name(version, 'model.json')}"
        )

    def _document(self, version: int) -> dict:
        return storage.read_json(
            self.spark, self._require(self._document_path(version))
        )

    def _require(self, path: str) -> str:
        if not storage.exists(self.spark, path):
            raise MissingInputError(f"the saved model lacks {path}")
        return path


def save_model(
    spark: SparkSession,
    classifier: DocumentClassifier,
    location: str,
    scores: Scores | None = None,
) -> int:
    """Register `classifier`, promote it to serving, and return its version number."""
    registry = ModelRegistry(spark, location)
    version = registry.add(classifier, scores)
    registry.promote(version)
    return version


def load_model(spark: SparkSession, location: str) -> DocumentClassifier:
    """Load the serving classifier from the registry at `location`."""
    return ModelRegistry(spark, location).load()
