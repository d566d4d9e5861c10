"""Small test corpora. All texts, labels and chat turns in this module are synthetic."""

import os
import random
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Names that collide with the operators' output or intermediate columns.
COLLIDING_COLUMNS = (
    "id doc key digest node lines words blank high pos length block size shard kept script N_WORDS "
    "n_lines n_tokens findings licenses features fold labels window sample speaker part p_toxic "
    "_result _row _doc _kept _digest _lead _drawn"
).split()

WHITE_SPACE = " \t\n\v\f\r"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wen tor lin mar ster an".split()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else old for i, old in enumerate(text.split(" "))
    )


def make_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words ",
    " two  words",
    "a a a a a a a a a a a a",
    "a a a a a",
    "Ünïcode ß İ ǅ ΟΔΟΣ é J̌ ﬁ 😀 𝔘    x   y　 z \x85 \x1c",
    "marks ▁ and▁ ▁more <s> </s> <|endoftext|> <|ENDOFTEXT|> <|im_end|> \x00 � it's",
    "#*$%&|<> " * 12,
    "今天的天气很好，我们一起去公园散步吧。",
]


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build a corpus with nulls, duplicate rows and ids, very long texts, ties and a hot key."""
    base = generate_prose(1, 120)
    item = generate_prose(2, 30)
    footer = "Visit our shop"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(3, 40_000),
        "x" * 3000 + " " + "x" * 2999 + "y",
        "\n".join(f"line {i % 2500}" for i in range(5000)),
        *(replace_words(base, *range(5, 12 * n_edits, 12)) for n_edits in range(7)),
        base.upper(),
        *(
            f"{generate_prose(seed, 40)}\n\n\t{footer.upper()}\r\n{footer}"
            for seed in range(10, 20)
        ),
        *(
            f"Nine have this\n{generate_prose(seed, 40)}\nNine have this"
            for seed in range(20, 29)
        ),
        f"{generate_prose(30, 20)} {item.upper()} {generate_prose(31, 20)}, {' '.join(item.split()[3:14])}",
        "-".join(item.split()[:10]),
        f"{' '.join(item.split()[:9])} {generate_prose(32, 20)} {' '.join(item.split()[21:])}",
        f"{generate_prose(33, 15)} Short item here! Lone",
        *[generate_prose(34, 25)] * 30,
    ]
    documents = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    documents += [documents[0], documents[18], documents[40], documents[45]]
    documents += [
        (None, None, None, None, None),
        (None, replace_words(base, 100), None, "web", 1),
        (None, generate_prose(35, 30), "xx", None, None),
        (-(2**63), generate_prose(36, 30), None, None, -1),
        (5, generate_prose(37, 30), "en", "web", 7),
    ]
    items = [
        (1, item),
        (1, item),
        (10, item),
        (9, "short ITEM here"),
        (2, "lone"),
        (3, "a " * 5),
    ]
    turns = [(1, turn, "abc"[turn % 3], generate_prose(turn, 5)) for turn in range(40)]
    turns += [(2, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    turns += [
        (3, None, None, None),
        (3, 0, " ", "b"),
        (3, 0, "Jo Doe\n<x>", "a"),
        (3, 0, " ", "a"),
    ]
    turns += [
        (4, 0, "system", "Be brief."),
        (5, 0, "user", generate_prose(4, 20_000)),
        (None, 0, "a", ""),
    ]
    return {
        "documents": documents,
        "benchmark": [
            *items,
            (None, "two words"),
            (4, None),
            (5, "?!"),
            (6, generate_prose(38, 2000)),
        ],
        "labels": [(i, 1, i % 3 or None) for i in range(30)]
        + [(None, 1, 1), (1, None, 0)],
        "conversations": turns + turns[:2],
    }


def write_corpus(folder: Path, **rows: list[tuple]) -> "Corpus":
    """Write the corpus tables as Parquet, appending ``COLLIDING_COLUMNS`` to each."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(rows.get(name, []), schema)
        for column in COLLIDING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return Corpus(folder)


class Corpus:
    """A folder of corpus tables loaded into DuckDB."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self.connection = duckdb.connect()
        for name, schema in SCHEMAS.items():
            columns = ", ".join(field.split()[0] for field in schema.split(","))
            self.connection.read_parquet(f"{folder}/{name}.parquet").select(
                columns
            ).create(name)

    def rows(self, sql: str) -> list[tuple]:
        return self.connection.sql(sql).fetchall()

    def arrow(self, sql: str) -> pa.Table:
        return self.connection.sql(sql).to_arrow_table()

    @property
    def texts(self) -> list[tuple[int | None, str]]:
        """Each document's ``(doc_id, text)``, with null text coalesced to an empty string."""
        return self.rows("SELECT doc_id, coalesce(text, '') FROM documents")
