"""Small test corpora. All texts are synthetic."""

import random
import re

DOCS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "kept",
    "keep_id",
    "digest",
    "size",
    "score",
    "fingerprint",
    "n_tokens",
    "start",
    "offset",
    "toxic",
    "ids",
    "payload",
    "count",
    "_salt",
    "_rows",
    "_row",
    "_dropped",
    "_used",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One two",
    "  padded   twice \n\n",
    "it's we'll THEY'RE 'tis '' 're 'r 'll' ''s '",
    "a<|endoftext|> b  <|endoftext|><|endoftext|>'s <|endof <<|endoftext|>> <|endoftext",
    "İstanbul STRASSE straße e\u0301 日本語のテキスト 😀👍🏽 \U0010ffff",
    "no\u00a0break \u00a0 \u2003wide\u3000 \x1c\x85 and\x00zero",
    "12345678901234567890 3.14 x2 ²½",
    "=" * 700,
    "b" + "a" * 900,
    "trailing  ",
    "leading",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = (
        "the in er an re on at en nd ti es or te of ed is it al ar st é ñ".split()
    )
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_corpus(
    long_text_words: int = 30_000,
) -> list[tuple[int, str | None]]:
    """Build a corpus of edge cases, one very long text and regular texts, with IDs spanning int64."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, long_text_words),
        *(generate_text(rng, 20 * n) for n in range(1, 30)),
    ]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 10**12), len(texts) - 2)]
    return list(zip(doc_ids, texts))


def index_by_doc_id(df) -> dict:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
