"""Tests for the OCR engines. A fake Tesseract verifies invocation, not OCR accuracy."""

import sys

import pytest
from pyspark.errors import PythonException

from pagemill.errors import SetupError
from pagemill.functions import ocr
from pagemill.jobs.classify import measure_compression_loss
from pagemill.operators.pages import ocr_columns
from pagemill.plans.gold import ocr_from_pixels
from pagemill.plans.serving import ocr_loss_from_compression
from pagemill.sources.file_stores import FolderStore
from tests.builders import jpeg, png, write_files

FAKE_OCR_SCRIPT = f"""#!{sys.executable} -S
import sys, time
image = sys.stdin.buffer.read()
assert sys.argv[1:] == ["stdin", "stdout", "--psm", "3"] and b"crash" not in image
assert b"misconfigured" not in image, "Could not initialize tesseract."
time.sleep(60 if b"hang" in image else 0)
print("invoice total due remit" if image.startswith(b"\\x89PNG") else "dear regards enclosed due")
"""


@pytest.fixture
def command(tmp_path):
    executable = tmp_path / "tesseract"
    executable.write_text(FAKE_OCR_SCRIPT)
    executable.chmod(0o755)
    return str(executable)


def test_extracts_full_text_layer_from_valid_images_only(apply, engine):
    text = " Счёт \U0001d400\r\n" + "long " * 5000 + "\f"
    files = [jpeg(text), png(text=text), jpeg(), png(), jpeg(text)[:-2], None]
    assert apply(engine, files, "binary") == [text, text, "", "", None, None]


def test_ignores_unrelated_png_text_chunks(apply, engine):
    unrelated_chunks = [(b"iTXt", b"Title\0\0\0\0\0x"), (b"tEXt", b"Comment\0x")]
    localised_chunks = [(b"iTXt", b"Comment\0\0\0de\0Kommentar\0Hallo")]
    assert apply(
        engine, [png(extra=unrelated_chunks), png(extra=localised_chunks)], "binary"
    ) == ["", "Hallo"]


def test_missing_or_misconfigured_engine_fails_job(spark, apply, command):
    with pytest.raises(SetupError, match="no OCR engine"):
        ocr.tesseract(spark, "no-such-program")
    with pytest.raises(PythonException, match="is not usable"):
        apply(ocr.tesseract(spark, command), [png(text="misconfigured")], "binary")


def test_page_level_ocr_errors_do_not_fail_job(spark, apply, command):
    files = [png(), png(text="crash"), png(text="hang"), b"/etc/hostname", None]
    texts = apply(ocr.tesseract(spark, command, timeout_seconds=4), files, "binary")
    assert texts == [
        "invoice total due remit\n",
        None,
        ocr.TIMEOUT_SENTINEL,
        None,
        None,
    ]


def test_distinguishes_timeout_from_corrupt_image(frame, classifier):
    pages = frame("ocr_text string", [(ocr.TIMEOUT_SENTINEL,), (None,)])
    ocr_rows = pages.select(*ocr_columns(pages["ocr_text"]).values()).collect()
    assert ocr_rows == [("", True, "timeout"), ("", True, "broken")]
    predictions = classifier.classify(pages).drop("ocr_text").collect()
    assert predictions == [("timeout", None, None), ("broken", None, None)]


def test_ocr_from_pixels_processes_every_listed_image(spark, odd_dir, command):
    page_counts = (
        ocr_from_pixels(spark, odd_dir, command)
        .groupBy("ocr_text", "ocr_failed")
        .count()
    )
    assert sorted(page_counts.collect()) == [
        ("", True, 3),
        ("dear regards enclosed due", False, 9),
        ("invoice total due remit", False, 1),
    ]


def test_compression_loss_compares_original_and_compressed_ocr(
    spark, classifier, command, tmp_path
):
    files = {"a.png": png(), "b.jpg": jpeg(), "c.jpg": b"broken", "d.txt": png()}
    uploads = FolderStore(spark, write_files(tmp_path / "in", files))
    loss = measure_compression_loss(uploads, classifier, ocr.tesseract(spark, command))
    columns = (
        "path",
        "category_before",
        "category_after",
        "terms_kept",
        "category_changed",
    )
    assert sorted(loss.select(*columns).collect()) == [
        (f"{uploads.location}/a.png", "invoice", "letter", 0.25, True),
        (f"{uploads.location}/b.jpg", "letter", "letter", 1.0, False),
    ]


def test_compression_loss_covers_every_valid_image_upload(spark, odd_dir, command):
    assert ocr_loss_from_compression(spark, odd_dir, command).count() == 6
