"""Small test corpora. All texts here, including the toxic and low-quality ones, are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from gridlake.storage.literals import create_local_dataframe

_STOP_WORDS = "the of and to a in is that it for".split()
_CONTENT_WORDS = [
    "".join(parts) for parts in product("ba ke lo mi nu ra so ti vé".split(), repeat=3)
]

INSULTS = ("blockhead", "nitwit", "dunce")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n ",
    "one",
    "  Two  words\r\n",
    "naïve é ẞ İ 你好 🙂 x y\x00z \x0b\x0c\x1f\x85",
    "<|endoftext|> ^ a^b <s> </s> <0x41> ▁ ▁▁x it's 3.14",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row digest origin spans is_copy bytes removed kept count order size salt rank".split()


def make_documents(spark, rows):
    """Create a multi-partition (doc_id, text) DataFrame, plus columns to test name collisions."""
    df = create_local_dataframe(
        spark, list(rows), "doc_id bigint, text string"
    ).repartition(3)
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def load_sample_documents(folder: str) -> list[tuple[int, str]]:
    table = pq.read_table(Path(folder) / "documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random sentences with `num_words` words in total."""
    words = [
        rng.choice(_STOP_WORDS if rng.random() < 0.3 else _CONTENT_WORDS)
        for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(rng: Random, num_words: int) -> str:
    """Generate low-quality text: a navigation menu, repeated words, all caps or excess symbols."""
    words = generate_text(rng, num_words).split()
    variants = (
        " | ".join(rng.choices(_CONTENT_WORDS, k=num_words)),
        " ".join(word for word in words[:6] for _ in range(num_words // 6)),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
    )
    return rng.choice(variants)


def apply_random_edits(
    rng: Random, text: str, num_edits: int, replacements=_CONTENT_WORDS
) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(replacements)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open [start, end) spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
