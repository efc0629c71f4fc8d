"""Dataset splits, document classes and the random seed shared by all jobs."""

from collections.abc import Mapping

Categories = Mapping[int, str]

SPLITS = ("train", "test", "validation")

# Document class names, indexed by label.
CLASS_NAMES = (
    "letter",
    "form",
    "email",
    "handwritten",
    "advertisement",
    "scientific_report",
    "scientific_publication",
    "specification",
    "file_folder",
    "news_article",
    "budget",
    "invoice",
    "presentation",
    "questionnaire",
    "resume",
    "memo",
)
N_CLASSES = len(CLASS_NAMES)
LABELS = range(N_CLASSES)
CATEGORIES: Categories = dict(enumerate(CLASS_NAMES))

# Class lists longer than this are rejected, whether supplied or inferred from the data.
MAX_CLASSES = 1000

# Category assigned to pages where OCR finds no text.
UNREADABLE = "Unreadable"

# Seed for all random operations: fold assignment, bootstrap sampling and spot checks.
SEED = 42
