"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tweetlens.support.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row kept size count hash host pool copies words lines ids score spans label weight leaf a.b".split()

SYLLABLES_BY_LANGUAGE = {
    "aa": "tha ing er on st re",
    "bb": "sch ung ei ä keit ch",
    "cc": "ción os ñ que ado ar",
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words from the syllables of ``lang``."""
    rng = random.Random(seed)
    syllables = SYLLABLES_BY_LANGUAGE[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words in ``text`` with new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), min(num_edits, len(words))):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (901, None, "aa", "odd"),
    (902, "", None, "odd"),
    (903, " \t\r\n\x0b\x0c ", "aa", None),
    (904, generate_text(904, 60_000), "aa", "odd"),
    (905, "z" * 50_000, None, None),
    (906, "  Café  ▁ ▁x\x00 😀 \n\n 中文   é <s> <|endoftext|>  it's\r\n", None, "odd"),
    *[(907, generate_text(907, 40), "aa", "odd")] * 3,
    (908, generate_text(908, 30), "aa", "odd"),
    (908, generate_text(909, 30), "aa", "other"),
    (None, generate_text(910, 30), "aa", "odd"),
    (None, generate_text(911, 30), "aa", None),
    (None, None, None, None),
    (-(2**63), generate_text(912, 20), "aa", ""),
]


def corpus(
    spark: SparkSession, rows: Sequence[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a documents DataFrame with three partitions. Rows may omit the language and source."""
    docs = create_small_df(
        spark, [(*row, *(None, "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    ).repartition(3)
    return docs.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if add_conflicting_columns
        ),
    )


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples, sorted for order-independent comparison."""
    return sorted(
        (
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ),
        key=repr,
    )


def ascii_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
