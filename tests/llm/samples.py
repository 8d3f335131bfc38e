"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "to", "mi", "ren", "sul", "ba", "ve", "lo", "nid", "ar", "é", "u")

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "one",
    "Two WORDS",
    "a\x00b \x1c \x85 \xa0 \u2028 c",
    "ÉCOLE İstanbul ΟΔΟΣ Straße ǅ",
    "日本語のテキスト、句読点。 한국어 😀👩\u200d👩\u200d👧 𝔘",
    "e\u0301 a\u0323\u0307 \u212b ﬁ \ufffd",
    "  lead and   trail  ",
    "it's 12,345.6 -- we'll <s> <unk> <0x41> </s>",
    "a" * 300,
)


def prose(seed: int, words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    sentences = []
    while words > 0:
        length = min(words, rng.randint(4, 14))
        words -= length
        text = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(text.capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, chosen by the seed."""
    text = prose(seed, words)
    return (
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        text.replace(" ", "$$$ "),
        " ".join(text.split()[:2] * words),
    )[seed % 4]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("clutter") for name in column_names.split()})


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
