"""Synthetic test documents and plain Python helpers for computing expected results."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key sender row rank ids kept keep_id component leader digest score features block lot size "
    "number shard slot epoch position tier line token_ids spans node vector name a.b"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(synthetic_word(rng.randrange(vocabulary)) for _ in range(num_words))


def synthetic_word(word_id: int) -> str:
    syllables = "ka lo mi nu re sa ti vo wen dar".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


LONG_TEXT = generate_text(99, 300_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "ONE"),
    (6, "Ünï 𠀀 code points\x00 and more"),
    (7, LONG_TEXT),
    (8, LONG_TEXT + " end"),
    (9, "a repeated row"),
    (9, "a repeated row"),
    (None, "a row without an id"),
    (None, "one"),
    (-1, "a negative id"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from ``(doc_id, text[, source])`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=False)) for r in rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def split_words(text: str | None, fold_case: bool = True) -> list[str]:
    case_map = str.maketrans(ascii_uppercase, ascii_lowercase) if fold_case else {}
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
