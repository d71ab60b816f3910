"""Synthetic documents and text helpers for tests."""

import random
import re
import string

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
WHITE_SPACE = " \t\n\x0b\x0c\r"


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITE_SPACE}]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def prose(
    seed: int, words: int = 120, syllables: str = "ba do ki lu me no pra sti ver an"
) -> str:
    """Generate seeded random text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3], k=words)
    return (
        "".join(
            "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) + sep
            for sep in separators
        ).strip(", .\n")
        + "."
    )


def make_edge_case_rows() -> list[dict]:
    """Build rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "\n\n",
        "one",
        "two words",
        "a a a a",
        "12 345",
        "ÉCOLE École école İ ß",
    ]
    texts += [
        "no break here",
        "nul\x00byte 😀 漢字かな",
        "x" * 3000,
        prose(1, 40_000),
        prose(2),
        prose(2),
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "xx", "source": f"s{n % 2}"}
        for n, text in enumerate(texts)
    ]
    rows += [
        {"doc_id": None, "text": prose(3), "lang": "yy"},
        {"doc_id": None},
        {"doc_id": -5, "text": prose(4)},
    ]
    duplicate_row = {"doc_id": 50, "text": prose(5), "lang": "yy", "source": "s1"}
    rows += [duplicate_row, duplicate_row, duplicate_row | {"text": prose(6)}]
    return [dict.fromkeys(DOCUMENT_SCHEMA.names) | row for row in rows]


def sort_rows_null_safe(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that nulls can be compared."""
    return sorted(map(tuple, rows), key=repr)
