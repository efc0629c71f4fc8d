"""Turn a text corpus into training data for language models.

Provides operators for filtering and deduplication (`toxicity`, `exact_dedup`, `simhash`,
`substring_dedup`), profiling (`token_counts`, `fingerprints`), data mixing and sequence packing
(`mixing`, `packing`), and storage (`warc`, `token_store`). They read an integer `doc_id` and a
`text` column. Other columns are ignored regardless of name and pass through filters unchanged.
Null text is always treated as an empty string.

Nothing else in the library depends on this package.
"""
