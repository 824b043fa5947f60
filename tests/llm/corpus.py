"""Test corpus builders and pure-Python reference implementations. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_frame

SYLLABLES = {
    "north": "sk tor vik ul fjø rn dal ek".split(),
    "south": "ma ri lo ña ce vi do za".split(),
    "east": "жа ко ри ны ве ст ло му".split(),
}

# Column names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "row key tie place digest node copies cell family block shard epoch taken position lot weight "
    "start slice size length bucket slot piece id score lang_pred guess passages words host count"
).split()


def words(rng: Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int, language: str = "north") -> str:
    return " ".join(words(rng, num_words, language))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def split(text: str | None, token_pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize the text, lowercasing ASCII letters only."""
    return re.findall(token_pattern, (text or "").encode().lower().decode())


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, very long and duplicate texts with null, negative and duplicate IDs."""
    long_text = random_text(Random(99), 60_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "12 345 !!"),
        (9005, "É é É \U0001f600 a\x00b"),
        (9006, "z" * 300_000),
        (9007, long_text),
        (9008, long_text),
        (9009, "said twice over"),
        (9009, "said twice over"),
        (9009, "another text under that id"),
        (None, "said twice over"),
        (None, "nobody wrote this"),
        (None, None),
        (-(2**63), "One"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    schema = "doc_id long, text string, lang string, source string"
    return make_frame(spark, schema, padded_rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    edge_case_columns = {"a.b": lit(1), "tags": create_map(lit("k"), lit(1))}
    return df.withColumns(
        {name: lit("theirs") for name in CLASHING_COLUMNS} | edge_case_columns
    )


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all pairs to get each row's degree and the minimum ID in its connected component."""
    nodes = range(len(ids))
    neighbours = [
        {other for other in nodes if other != node and has_edge(node, other)}
        for node in nodes
    ]
    result = []
    for node in nodes:
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[other] for other in frontier)) - visited
        non_null_ids = [ids[other] for other in visited if ids[other] is not None]
        result.append((len(neighbours[node]), min(non_null_ids, default=None)))
    return result
