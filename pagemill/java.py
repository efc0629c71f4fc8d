"""Build and load the Java helpers for image codecs, Hadoop listings, term counts and the forest."""

import shutil
import subprocess
import threading
import zipfile
from importlib import resources
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from pagemill.errors import SetupError

# Path to a JAR prebuilt with `build_jar`, for submitting jobs from machines without a JDK.
JAR_CONF_KEY = "spark.pagemill.imageJar"

_SOURCES = (
    "functions/ImageFunctions.java",
    "functions/TermTable.java",
    "functions/Tokens.java",
    "operators/TermTotals.java",
    "sources/FolderListing.java",
    "ml/ForestGrower.java",
    "ml/ForestScorer.java",
    "ml/FrequentTerm.java",
    "ml/NodeCounts.java",
    "ml/PackedForest.java",
    "ml/PageBlock.java",
    "ml/PageTerms.java",
    "ml/TermCounter.java",
    "ml/Varints.java",
    "ml/WeightLevels.java",
)

# javac shares a host with the driver and would otherwise size its heap from total system memory.
_JAVAC_LOW_MEMORY_FLAGS = (
    "-J-Xms16m",
    "-J-Xmx256m",
    "-J-XX:+UseSerialGC",
    "-J-XX:TieredStopAtLevel=1",
)

_JAR_ADDED_CONF_KEY = "spark.pagemill.jarAdded"
_add_jar_lock = threading.Lock()


def add_jar(spark: SparkSession) -> None:
    """Add the helper JAR to the session's task classpath, building it on first use if needed."""
    with _add_jar_lock:
        if not spark.conf.get(_JAR_ADDED_CONF_KEY, None):
            jar = str(spark.conf.get(JAR_CONF_KEY, None) or build_jar(spark))
            spark.sql(f'ADD JAR "{jar}"')
            # Session JARs are only visible to SQL tasks, but forest training runs as RDD jobs.
            spark.sparkContext._jsc.addJar(jar)
            spark.conf.set(_JAR_ADDED_CONF_KEY, "true")


def new_instance(spark: SparkSession, class_name: str) -> JavaObject:
    """Instantiate the Java class `pagemill.<class_name>`."""
    add_jar(spark)
    loader = spark._jsparkSession.sharedState().jarClassLoader()
    return loader.loadClass(f"pagemill.{class_name}").newInstance()


def build_jar(spark: SparkSession) -> Path:
    """Compile the helper JAR once per application, for Spark to distribute to executors."""
    build_dir = Path(SparkFiles.getRootDirectory(), "pagemill-build")
    jar = build_dir / "pagemill.jar"
    sources = [build_dir / Path(name).name for name in _SOURCES]
    if jar.exists():
        return jar
    java_system = spark._jvm.java.lang.System
    javac = shutil.which("javac", path=f"{java_system.getProperty('java.home')}/bin")
    if javac is None:
        raise SetupError(
            f"Spark's Java has no javac; build the jar elsewhere, set {JAR_CONF_KEY}"
        )
    build_dir.mkdir(exist_ok=True)
    for name, source in zip(_SOURCES, sources):
        source.write_bytes(resources.files(__package__).joinpath(name).read_bytes())
    class_path = java_system.getProperty("java.class.path")
    options = ["--release", "17", "-proc:none", "-cp", class_path, "-d", build_dir]
    command = [javac, *_JAVAC_LOW_MEMORY_FLAGS, *options, *sources]
    result = subprocess.run(command, capture_output=True, text=True, check=False)
    if result.returncode:
        raise SetupError(f"compiling the Java classes failed:\n{result.stderr}")
    with zipfile.ZipFile(jar, "w") as archive:
        for class_file in sorted(build_dir.rglob("*.class")):
            archive.write(class_file, class_file.relative_to(build_dir))
    return jar
