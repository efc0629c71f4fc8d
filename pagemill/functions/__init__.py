"""Column expressions: paths, text, message formats, probabilities, images and OCR."""
