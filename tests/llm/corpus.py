"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlytics.sources.literals import literal_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "It's  A\ttest,\r\nisn't it?  'Tis 12345.",
    "İstanbul ΣΟΦΟΣ Straße é ﬁn Ａ ǅ ª Привет",
    "no break em\u0085next\x1cfield\x00null ▁mark▁▁",
    "日本語のテキスト、句読点。 😀👩‍👩‍👧 \U0010fffd",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41> word</w>",
    " " * 70 + "indented" + "!" * 41 + "\n" * 5,
    "a" * 5001,
]


def words_of(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return literal_rows(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add string columns whose names collide with the operators' output and temporary columns."""
    names = (
        "row rest spans copy copies count size rank group origin source_size target taken node "
        "block bucket first registers fingerprint component_id kept n_words n_removed N_Tokens "
        "n_links score predicted lang_pred token_ids decoded given chosen with.dot"
    )
    return rows.withColumns(dict.fromkeys(names.split(), lit("clash")))


def collect_in_id_order(df: DataFrame, column: str, id_column: str = "doc_id") -> list:
    """Collect the values of ``column``, sorted by ``id_column``."""
    return df.select(id_column, column).toArrow().sort_by(id_column)[column].to_pylist()


def connected_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
