"""Inspect and re-encode JPEG and PNG files stored in a binary column.

The UDFs in `ImageFunctions.java` use the JDK's built-in codecs, so image bytes stay in the
executor JVM and no imaging library is required. Call `register` on a session before using these
functions.
"""

import threading

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_udf, floor, greatest, lit, when

from pagemill import java

# Maximum side length in pixels and JPEG quality for stored scans.
MAX_SIDE = 1000
JPEG_QUALITY = 60

_RETURN_TYPES = {
    "Header": "struct<format: string, mode: string, width: int, height: int, comment: string>",
    "IsSound": "boolean",
    "ToJpeg": "binary",
    "MeanLevel": "double",
}
_REGISTERED_CONF_KEY = "spark.pagemill.imageFunctionsRegistered"
_registration_lock = threading.Lock()


def register(spark: SparkSession) -> None:
    """Register the Java image UDFs with `spark`, compiling them on first use."""
    with _registration_lock:
        if spark.conf.get(_REGISTERED_CONF_KEY, None):
            return
        java.add_jar(spark)
        for name, return_type in _RETURN_TYPES.items():
            spark.udf.registerJavaFunction(
                f"pagemill_{name}", f"pagemill.ImageFunctions${name}", return_type
            )
        spark.conf.set(_REGISTERED_CONF_KEY, "true")


def image_header(image: Column) -> Column:
    """Return a struct of format, mode, width, height and comment, without decoding pixels.

    The result is null unless the file is a JPEG or PNG with a valid signature, an end marker and
    complete segments.
    """
    return call_udf("pagemill_Header", image)


def is_valid_image(image: Column) -> Column:
    """Check whether the file has a valid header and decodes fully. Return false for null."""
    return call_udf("pagemill_IsSound", image)


def validated_image_header(image: Column) -> Column:
    """Return the `image_header` of a valid image, or null if the image is corrupt."""
    return when(is_valid_image(image), image_header(image))


def to_jpeg(
    image: Column, width: Column, height: Column, quality: int = JPEG_QUALITY
) -> Column:
    """Resize the image and re-encode it as an RGB JPEG. Return null if it is corrupt."""
    return call_udf("pagemill_ToJpeg", image, width, height, lit(quality))


def mean_pixel_intensity(image: Column) -> Column:
    """Return the mean of all RGB channel values (0 to 255), or null if the image is corrupt."""
    return call_udf("pagemill_MeanLevel", image)


def fit_dimensions(
    width: Column, height: Column, max_side: int = MAX_SIDE
) -> tuple[Column, Column]:
    """Return the width and height scaled to fit within `max_side`, without upscaling.

    Dimensions are scaled as doubles and truncated, so the long side may be one pixel short and a
    very short side may round down to 0.
    """
    long_side = greatest(width, height)
    scale = when(long_side > max_side, float(max_side) / long_side).otherwise(1.0)
    return floor(width * scale).cast("int"), floor(height * scale).cast("int")
