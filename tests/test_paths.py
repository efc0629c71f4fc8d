"""Tests for building and parsing paths."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from pagemill.functions import paths
from pagemill.taxonomy import SPLITS

EXPECTED_BY_PATH = {
    "/d/train/news_article_class_9/img_0.jpg": ("train", "news_article", 9),
    "/d/validation/Memo_class_15/img_2.jpg": ("validation", "memo", 15),
    "/d/test/news article_class_9/img_1.jpg": ("test", "news_article", 9),
    "/d/val/memo_class_15/img_3.jpg": ("", "memo", 15),
    "/test/d/train/memo_class_15/img_4.jpg": ("test", "memo", 15),
    "train/memo_class_000000000015/box/x": ("train", "memo", 15),
    "/d/train/notes.txt": ("train", "", None),
    "/d/train/a_class_1_class_2/b_class_3/x.jpg": ("train", "a_class_1", 2),
    "/d/train/memo_class_2147483648/x.jpg": ("train", "memo", None),
    "/d/résumé_class_14/_class_1/memo_class_٤/train": ("", "", None),
    "/d/train/memo_class_15": ("train", "", None),
}


def parse(path):
    extractors = (paths.extract_split, paths.extract_category, paths.extract_label)
    return struct(*(extract(path) for extract in extractors))


def test_extracts_metadata_from_folder_names(apply):
    assert apply(parse, EXPECTED_BY_PATH) == list(EXPECTED_BY_PATH.values())


page_strategy = st.tuples(
    st.sampled_from(SPLITS),
    st.from_regex(r"[A-Za-z0-9_ ]{1,12}", fullmatch=True),
    st.integers(0, 2**31 - 1),
    st.integers(0, 2**63 - 1),
)


@given(pages=st.lists(page_strategy, min_size=30))
def test_raw_image_path_round_trip(frame, pages):
    df = frame("split string, category string, label int, id bigint", pages)
    path = paths.raw_image_path(*map(col, df.columns))
    parsed = df.select(parse(path), paths.extract_id_digits(path)).collect()
    assert parsed == [
        ((split, category.lower().replace(" ", "_"), label), str(image_id))
        for split, category, label, image_id in pages
    ]


@pytest.mark.parametrize(
    ("check", "yes", "no"),
    [
        (paths.is_hidden, ["/a/_b/c", "/a/.c", "_a/b"], ["/a/b_/c.d", "a"]),
        (
            paths.is_accepted_upload,
            ["a.jpg", "a.JPEG", "a.pdf.Png", "/.png"],
            ["jpg", "/a/jpg", "a.jpgx", "a.jpg.txt", "a.jpg\n", "a.jpg/b"],
        ),
        (
            paths.is_storable,
            ["a", "a/.b", "a/b c%20#:[é]", "a/" + "x" * 255],
            ["", "/a", "a/", "a//b", "../a", "a/./b", "a\0", "a/" + "é" * 128],
        ),
    ],
)
def test_path_predicates(apply, check, yes, no):
    assert apply(check, yes + no) == [True] * len(yes) + [False] * len(no)


def test_prefixes_are_literal_and_only_stripped_at_the_start(apply):
    stripped = apply(
        lambda p: paths.strip_prefix(p, "a.b/"), ["a.b/c/a.b/", "axb/c", "/a.b/c"]
    )
    assert stripped == ["c/a.b/", "axb/c", "/a.b/c"]
    uris = ["hdfs://host:9000/a", "file:/a", "file:///a", "/a", "/b:/c"]
    assert apply(paths.strip_scheme, uris) == ["/a", "/a", "/a", "/a", "/b:/c"]


def test_relative_paths_are_resolved_without_normalising(apply):
    resolved = apply(
        lambda p: paths.resolve_path(p, "/in/"), ["/a", "a/../b", "a\\b", None]
    )
    assert resolved == ["/a", "/in/a/../b", "/in/a\\b", None]


def test_archive_path_preserves_file_name(apply):
    def build_archive_path(path):
        return paths.archive_path(lit("News Article"), paths.file_name(path))

    assert apply(build_archive_path, ["/a/My Scan.JPG"]) == ["news_article/My Scan.JPG"]


def test_lists_ancestor_folders(apply):
    def get_ancestors(path):
        return paths.folder_and_ancestors(paths.parent_folder(path))

    actual = apply(get_ancestors, ["/a/b/c", "/c", "c", "a//c", "/a\nb/c"])
    assert actual == [["/a", "/a/b"], [], [], ["a", "a/"], ["/a\nb"]]
