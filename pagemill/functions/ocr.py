"""OCR engines.

An engine maps a column of image bytes to a column of text, returning null for unreadable images
and `TIMEOUT_SENTINEL` when it times out on a valid image. Jobs accept any such function.
An engine that is not installed must raise rather than return null; otherwise every file in a
store would be recorded as unreadable.
"""

import os
import shutil
import subprocess
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, nullif, pandas_udf, when

from pagemill.errors import SetupError
from pagemill.functions import images

OcrEngine = Callable[[Column], Column]

# A Unicode noncharacter, so it cannot collide with real OCR output.
TIMEOUT_SENTINEL = "\uffff"

# Tesseract's fully automatic page segmentation mode.
AUTOMATIC_SEGMENTATION = 3

# Tesseract prints this for setup errors, such as missing language data, rather than bad input.
_INIT_ERROR_MESSAGE = b"Could not initialize tesseract"


def ocr_failure_reason(text: Column) -> Column:
    """Return 'broken' or 'timeout' if OCR failed, or null if it produced text, even blank text."""
    return when(text.isNull(), "broken").when(text == TIMEOUT_SENTINEL, "timeout")


def ocr_text_or_null(text: Column) -> Column:
    """Return the OCR text, or null for any failure reported by `ocr_failure_reason`."""
    return nullif(text, lit(TIMEOUT_SENTINEL))


def text_layer(spark: SparkSession) -> OcrEngine:
    """Create an engine that returns the text a scanner stored in the image comment, '' if none."""
    images.register(spark)
    return lambda image: images.validated_image_header(image)["comment"]


def tesseract_installed(command: str = "tesseract") -> bool:
    """Check whether the Tesseract executable is available on this machine."""
    return shutil.which(command) is not None


def tesseract(
    spark: SparkSession,
    command: str = "tesseract",
    segmentation: int = AUTOMATIC_SEGMENTATION,
    timeout_seconds: float = 300,
) -> OcrEngine:
    """Create a Tesseract OCR engine. `command` must be installed on every node."""
    if not tesseract_installed(command):
        raise SetupError(f"no OCR engine: {command} is not installed")
    images.register(spark)
    args = [command, "stdin", "stdout", "--psm", str(segmentation)]

    def recognize(image: bytes) -> str | None:
        # Limit Tesseract to one thread, since Spark already runs one task per core.
        single_thread_env = {**os.environ, "OMP_THREAD_LIMIT": "1"}
        try:
            result = subprocess.run(
                args,
                input=image,
                capture_output=True,
                env=single_thread_env,
                timeout=timeout_seconds,
                check=False,
            )
        except subprocess.TimeoutExpired:
            return TIMEOUT_SENTINEL
        if _INIT_ERROR_MESSAGE in result.stderr:
            raise RuntimeError(
                f"{command} is not usable: {result.stderr.decode(errors='replace')}"
            )
        return None if result.returncode else result.stdout.decode(errors="replace")

    @pandas_udf("string")
    def recognize_batch(batch: pd.Series) -> pd.Series:
        return batch.map(recognize, na_action="ignore")

    # Pass only valid images: Tesseract treats any other input as a list of files to open.
    return lambda image: recognize_batch(when(images.is_valid_image(image), image))


ENGINES: dict[str, Callable[[SparkSession], OcrEngine]] = {
    "tesseract": tesseract,
    "text-layer": text_layer,
}
