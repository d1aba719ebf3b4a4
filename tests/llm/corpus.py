"""Edge-case document tables and brute-force reference code shared across tests."""

import random

from loanlens.sources.workspace import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row",
    "key",
    "node",
    "ids",
    "score",
    "spans",
    "kept",
    "length",
    "count",
    "n_tokens",
    "number",
)

# All of these texts are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "1234 !!! ...",
    "It's we'Re 'r 'l x''s !'s 'll'v İstanbul ΣΑΣ e\u0301 3½ \x00\x1c\x85\xa0 汉字 🦜",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s>",
    "same line\nsame line\n\n\nsame line\r\n   deep    indent",
    "a" * 3001 + "b",
    "x" + "!" * 5000,
    " ".join(f"word{i % 997}" for i in range(30_000)),
]


def generate_text(
    seed, n_words=60, syllables=("ka", "lo", "mi", "ren", "tu", "sha", "po", "vin")
):
    """Generate a string of random synthetic words determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark, texts, ids=None, lang="en", source="site"):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_documents(spark):
    """Build a DataFrame of the edge-case texts, a duplicate row, a null row, and extra columns with clashing names."""
    df = make_documents(spark, EDGE_CASE_TEXTS).union(
        make_documents(spark, [EDGE_CASE_TEXTS[4]], [4])
    )
    df = df.union(make_documents(spark, [None], [None], None, None))
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CLASHING_NAMES]
    ).repartition(2)


def reference_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted([find_root(left), find_root(right)])
        parents[max_root] = min_root
    return {node: find_root(node) for node in ids}
