"""Synthetic text and small DataFrames for testing the corpus operators."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mo na shi ku ra se yo".split(),
    "bb": "ung ein sch ber lich ver ach keit ge zu".split(),
    "cc": "да не по ли ро ва ски ов ка ми".split(),
}
# Column names that the operators use internally, and names that need quoting.
CLASHING_COLUMNS = (
    "key node digest doc spans repeats bytes score rank vector copies n_links kept row piece label"
    " id statistics pair side part is_query sequence_id a.b"
).split()


def generate_text(n_words: int, seed: int, language: str = "aa") -> str:
    """Generate synthetic text with punctuation and line breaks."""
    rng, words = Random(f"{language}{seed}"), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(words).rstrip(",. \n") + "."


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in `text`."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns to test for name collisions with an operator's internal columns."""
    return df.withColumns({name: lit("own") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and optional language."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from tuples of ID and vector."""
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )


def brute_force_components(
    adjacency_matrix: list[list[bool]],
) -> list[tuple[int, int, int]]:
    """Return each node's index, its degree, and the smallest index in its connected component."""
    neighbours = [
        [j for j, has_edge in enumerate(row) if has_edge and i != j]
        for i, row in enumerate(adjacency_matrix)
    ]
    component_ids = {}
    for root in range(len(neighbours)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return [
        (node, len(adjacent), component_ids[node])
        for node, adjacent in enumerate(neighbours)
    ]
