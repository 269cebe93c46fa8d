"""Small test corpora. All prose, junk text and insults here are synthetic."""

import random

import numpy as np

DOCUMENT_COLUMNS = {"doc_id": "bigint", "text": "string"}
FULL_DOCUMENT_COLUMNS = {
    **DOCUMENT_COLUMNS,
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

SYLLABLES = {
    "aa": [
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "nd",
        "ha",
        "at",
        "en",
        "es",
        "of",
    ],
    "bb": [
        "sch",
        "ung",
        "ei",
        "ch",
        "ge",
        "be",
        "keit",
        "ü",
        "ö",
        "tz",
        "pf",
        "au",
        "en",
        "er",
    ],
    "cc": [
        "ка",
        "ло",
        "ми",
        "ну",
        "ре",
        "ст",
        "во",
        "ды",
        "же",
        "по",
        "за",
        "ть",
        "ая",
        "ов",
    ],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "x",
    "12 34 !?",
    "It's  they'll\n\n we'VE 'd ''   a  b  ",
    "naïve é 日本語のテキスト 🙂🙂 \x00\x1c\x85 ٣ Ⅷ İǅß",
    "before <|endoftext|> after",
    "a" * 30_001,
    "ab " * 9_000,
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{word}{position}"
    return " ".join(words)


def reference_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def normalize_rows(vectors) -> np.ndarray:
    matrix = np.array(vectors, np.float32).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
