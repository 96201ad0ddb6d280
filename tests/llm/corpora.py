"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from cabinpulse.sources.scratch import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "n",
    "host",
    "digest",
    "spans",
    "kept",
    "n_words",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "no\u00a0break\u2003spaces\u0085stay\x1cinside \u00a0 \u3000  words\u2028 \n",
    "Éé e\u0301 İßΣ 中文 \U0001f600\U0001f600 \x00 nul",
    "it's they'll 12,345.6 <|endoftext|> a#b*c$ %&|<>   \n\n\n  end  ",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_unique_text(seed, n_words):
    """Generate random text that shares no n-grams with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, source]) rows, with extra conflicting columns."""
    df = create_local_dataframe(
        spark, [(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(df).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows(first_id=1000):
    """Build rows with edge-case texts, a long text, a duplicate row, a reused id and null ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, make_unique_text("long", 30_000)], first_id)
    )
    duplicate = (first_id + 100, make_unique_text("twice", 60))
    same_id_rows = [
        (-5, make_unique_text("first", 50)),
        (-5, make_unique_text("second", 50)),
    ]
    return [
        *rows,
        duplicate,
        duplicate,
        *same_id_rows,
        (None, make_unique_text("anonymous", 50)),
        (None, None),
    ]


def read_input_rows(data_dir, table="documents", columns=("doc_id", "text", "source")):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def query_rows(data_dir, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sort_rows(connection.execute(sql).fetchall())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
