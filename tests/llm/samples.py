"""Small document DataFrames for tests. All texts, including the spam, are synthetic."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_df

_SYLLABLES = "ba re mi to lan ver sho ku del ing pra os ten wi ga fu".split()
_FUNCTION_WORDS = "the of and to a in is that".split()


def make_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of nonsense words. Different seeds give unrelated texts."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.title() if starts_sentence else word) + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def junk(seed: int, n_words: int = 120) -> str:
    """Generate one of four kinds of spam text, selected by `seed`."""
    words = make_prose(seed, n_words).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:4] for _ in range(n_words // 4)),
    ][seed % 4]


# Null, empty, blank, very short, non-ASCII and very long texts, plus duplicate rows and duplicate
# or null ids.
EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n"),
    (-4, "One"),
    (-5, "ÉCOLE İ 云杉\x1c\U0001f642 e\u0301\x00 <|endoftext|> it's  \n\n done "),
    (-6, make_prose(6, 40_000)),
    (-7, "z" * 30_000),
    (-8, make_prose(8)),
    (-8, make_prose(8)),
    (-8, make_prose(9)),
    (None, make_prose(10)),
    (None, None),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition documents DataFrame, with `extra_columns` to test name collisions."""
    df = make_df(spark, "doc_id long, text string", *rows).repartition(3)
    return df.withColumns(dict.fromkeys(extra_columns, lit("theirs")))


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def component_min_ids(ids: list[int | None], adjacency) -> list[int | None]:
    """Return the minimum id in each row's connected component, given a boolean adjacency matrix."""
    min_id_by_row = {}
    for start in range(len(ids)):
        if start not in min_id_by_row:
            component, frontier = {start}, [start]
            while frontier:
                unvisited = (
                    set(adjacency[frontier.pop()].nonzero()[0].tolist()) - component
                )
                component |= unvisited
                frontier += unvisited
            non_null_ids = [ids[row] for row in component if ids[row] is not None]
            min_id_by_row |= dict.fromkeys(component, min(non_null_ids, default=None))
    return [min_id_by_row[row] for row in range(len(ids))]
