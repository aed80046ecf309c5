"""Small test corpora. All texts, names and credentials in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import SCHEMAS
from reelrank.runtime import create_literal_df

SYLLABLES = {
    "aa": "ka to ri mu ne sa lo pi".split(),
    "bb": "sch ung ber ein lich ge st ä".split(),
    "cc": "eau ment que oi é tion ou re".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row place size words windows votes score ids group position payload digest vector count first kept spans
    label length key end time epoch precedence _salt original number segment groups conversation fingerprint fault audit
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no break　and\x1cother\x85spaces",
    "İstanbul \N{KELVIN SIGN} ſ ÉCOLE école é \U0001f600\U0001f3fd 東京 \0",
    "12345 67.89 %%% ###",
    "line\nline\n\n \nline\r\nline",
]


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate text of synthetic words, split into sentences and lines."""
    rng, parts = random.Random(seed), []
    for i in range(1, n_words + 1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        suffix = (
            "."
            if i == n_words
            else ".\n" if i % 40 == 0 else ". " if i % 10 == 0 else " "
        )
        parts.append((word.capitalize() if i % 10 == 1 else word) + suffix)
    return "".join(parts)


def spoiled(seed: int, n_words: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of four ways."""
    words = prose(seed, n_words).split()
    variants = [
        " | ".join(words),
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * n_words),
    ]
    return variants[seed % len(variants)]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, ...) rows, adding extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_literal_df(
            spark, [(*row, None, None, None)[:5] for row in rows], SCHEMAS["documents"]
        )
    )


def write_table(
    spark: SparkSession, data_dir: Path, name: str, rows: Iterable[Sequence]
) -> str:
    n_columns = SCHEMAS[name].count(",") + 1
    padded_rows = [(*row, *[None] * n_columns)[:n_columns] for row in rows]
    create_literal_df(spark, padded_rows, SCHEMAS[name]).write.parquet(
        str(data_dir / f"{name}.parquet")
    )
    return str(data_dir)
