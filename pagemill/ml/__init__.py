"""Text features, the document classifier, model selection and model storage."""
