"""Build and parse paths for the raw zone, the landing directory and the archive.

The raw zone encodes page metadata in the path: `{split}/{category}_class_{label}/img_{id}.jpg`.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    forall,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from pagemill.taxonomy import SPLITS

# File extensions accepted for uploads.
UPLOAD_EXTENSIONS = ("jpg", "jpeg", "png")

# Patterns for the components of a raw zone path.
SPLIT_FOLDER_PATTERN = rf"(?:^|/)({'|'.join(SPLITS)})/"
CLASS_FOLDER_PATTERN = r"(?:^|/)([A-Za-z0-9_ ]+)_class_([0-9]+)/"
IMAGE_NAME_PATTERN = r"(?:^|/)img_([0-9]+)\.jpg\z"

# Maximum length of a file or directory name on common file systems.
MAX_NAME_BYTES = 255


def normalize_category(category: Column) -> Column:
    """Normalise a category for directory names: lowercase, with underscores for spaces."""
    return translate(lower(category), " ", "_")


def extract_split(path: Column) -> Column:
    """Extract the leftmost directory name that matches a split, or '' if there is none."""
    return regexp_extract(path, SPLIT_FOLDER_PATTERN, 1)


def extract_category(path: Column) -> Column:
    """Extract the normalised category from the leftmost class directory, or '' if there is none."""
    return normalize_category(regexp_extract(path, CLASS_FOLDER_PATTERN, 1))


def extract_label(path: Column) -> Column:
    """Extract the label from the leftmost class directory, or null if missing or on overflow."""
    return regexp_extract(path, CLASS_FOLDER_PATTERN, 2).try_cast("int")


def extract_id_digits(path: Column) -> Column:
    """Extract the id digits from a file named `img_{id}.jpg`, or '' for any other name."""
    return regexp_extract(path, IMAGE_NAME_PATTERN, 1)


def class_folder(split: Column, category: Column, label: Column) -> Column:
    """Build the directory path for a split and class, relative to the raw zone root."""
    return concat(
        split,
        lit("/"),
        normalize_category(category),
        lit("_class_"),
        label.cast("string"),
    )


def raw_image_path(
    split: Column, category: Column, label: Column, image_id: Column
) -> Column:
    """Build the path of a page image, relative to the raw zone root."""
    class_dir = class_folder(split, category, label)
    return concat(class_dir, lit("/img_"), image_id.cast("string"), lit(".jpg"))


def archive_path(category: Column, name: Column) -> Column:
    """Build the destination path of a classified file, relative to the archive root."""
    return concat(normalize_category(category), lit("/"), name)


def file_name(path: Column) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the parent directory, or '' if the path has no slash."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def folder_and_ancestors(directory: Column) -> Column:
    """Return a directory and its ancestors, e.g. `/a` and `/a/b` for `/a/b`."""
    parts = F.split(directory, "/")
    prefixes = transform(parts, lambda _, i: array_join(F.slice(parts, 1, i + 1), "/"))
    return array_remove(prefixes, "")


def strip_prefix(path: Column, prefix: str) -> Column:
    """Remove a literal `prefix` from the start of `path`, if present."""
    if not prefix:
        return path
    return when(path.startswith(prefix), substr(path, lit(len(prefix) + 1))).otherwise(
        path
    )


def strip_scheme(path: Column) -> Column:
    """The path part of a URI: `hdfs://host:9000/a` and `file:/a` both give `/a`."""
    return regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "")


def resolve_path(path: Column, base_dir: str) -> Column:
    """Resolve `path` against `base_dir` unless it is absolute, with no further normalisation."""
    joined_path = concat(lit(base_dir.rstrip("/") + "/"), path)
    return when(path.startswith("/"), path).otherwise(joined_path)


def is_hidden(path: Column) -> Column:
    """Check whether any path component starts with an underscore or a dot."""
    return path.rlike(r"(?:^|/)[_.]")


def is_accepted_upload(
    path: Column, extensions: Sequence[str] = UPLOAD_EXTENSIONS
) -> Column:
    """Check whether the file extension is one of `extensions`, ignoring case."""
    return path.rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")


def is_storable(relative_path: Column) -> Column:
    """Check whether a relative path stays under its root and contains only valid file names."""
    return forall(
        F.split(relative_path, "/"),
        lambda name: octet_length(name).between(1, MAX_NAME_BYTES)
        & ~name.isin(".", "..")
        & ~name.contains("\0"),
    )
