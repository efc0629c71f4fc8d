"""A trained random forest model, packed into a few bytes per node, with save and load support."""

from dataclasses import dataclass

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession

from pagemill import java
from pagemill.errors import MissingInputError
from pagemill.sources import storage

# A saved forest without this file is in MLlib's format.
_SUMMARY_FILE = "metadata/packed.json"


@dataclass(frozen=True, eq=False)
class Forest:
    """An ensemble of equally weighted trees. Members with an MLlib equivalent use MLlib's names."""

    spark: SparkSession
    packed: JavaObject

    @property
    def getNumTrees(self) -> int:
        return self.packed.treeCount()

    @property
    def totalNumNodes(self) -> int:
        return self.packed.nodeCount()

    @property
    def n_bytes(self) -> int:
        """Memory footprint of the trees on the driver and on each executor that runs inference."""
        return self.packed.byteCount()

    @property
    def featureImportances(self) -> DenseVector:
        """Normalized impurity decrease per term. Tasks unpack one tree at a time."""
        return DenseVector(
            np.frombuffer(self.packed.importances(self.spark._jsparkSession), ">f8")
        )

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        """The individual trees as MLlib models, for inspection."""
        return self.to_mllib().trees

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add MLlib's prediction columns via `to_mllib`. `predict_labels` scales better."""
        return self.to_mllib().transform(vectors)

    def to_mllib(self) -> RandomForestClassificationModel:
        """Convert to an MLlib model, which uses hundreds of bytes of driver memory per node."""
        model = RandomForestClassificationModel(self.packed.toMllib())
        model._transfer_params_from_java()
        return model

    def save(self, location: str) -> None:
        """Write the forest to a new directory."""
        java_session = self.spark._jsparkSession
        self.packed.treeTable(java_session).write().parquet(f"{location}/data")
        self.packed.header(java_session).write().parquet(f"{location}/treesMetadata")
        summary = {"n_trees": self.getNumTrees, "n_bytes": self.n_bytes}
        storage.commit_json(self.spark, f"{location}/{_SUMMARY_FILE}", summary)

    @classmethod
    def load(cls, location: str, spark: SparkSession | None = None) -> "Forest":
        """Load a forest written by `save` or by MLlib. Raises if any tree is missing."""
        spark = spark or SparkSession.active()
        reader = java.new_instance(spark, "PackedForest")
        if not storage.exists(spark, f"{location}/{_SUMMARY_FILE}"):
            model = RandomForestClassificationModel.load(location)
            return cls(spark, reader.fromMllib(model._java_obj))
        tables = (
            spark.read.parquet(f"{location}/{part}")
            for part in ("treesMetadata", "data")
        )
        forest = cls(spark, reader.fromTables(*(table._jdf for table in tables)))
        if (
            forest.getNumTrees
            != storage.read_json(spark, f"{location}/{_SUMMARY_FILE}")["n_trees"]
        ):
            raise MissingInputError(f"the saved model lacks trees in {location}/data")
        return forest
