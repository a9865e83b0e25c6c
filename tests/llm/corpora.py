"""Small test corpora. All text here is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clearlane.definitions import read_sql_definition
from tests.helpers import assert_same_rows

SYLLABLES = {
    "aa": "ka lo mi nu ra te so vi".split(),
    "bb": "sch ung eit ber tz pf ö ach".split(),
    "cc": "да не то ко ли ра ст ов".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row variant bytes count fingerprint removed kept score lang_pred item hash words length salt rank offset "
    "sequence_id piece start ids block held_out found found_id payload sha1 record_id n_words reject a.b "
    "node root size digest key term group part value total phrase prefix"
).split()


def generate_text(rng, num_words, language="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_texts():
    rng = random.Random(0)
    return [
        *(
            None,
            "",
            " ",
            "\n\t \r\n",
            "x",
            "two words",
            "1234 5678 !!!",
            "\x00 nul \x00",
            "É É É É É",
            "🚧" * 60,
        ),
        *(
            "a" * 3_000,
            "ab " * 700,
            "no break spaces   here\u0085 \x1c too",
            "a  <|endoftext|> b",
        ),
        *(
            "Same line\n" * 30 + "\n\n \n \nother\r\nother\r\n",
            "it's  we'll   they 've \n\n end  ",
        ),
        generate_text(rng, 30_000),
    ]


def documents_table(rows):
    """Build an Arrow table with the full documents schema from rows of doc_id, text and optionally lang and source."""
    texts = pa.array([row[1] for row in rows], pa.string())
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": texts,
            "lang": pa.array(
                [row[2] if len(row) > 2 else None for row in rows], pa.string()
            ),
            "source": pa.array(
                [row[3] if len(row) > 3 else None for row in rows], pa.string()
            ),
            "n_chars": pa.array(
                [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
            ),
        }
    )


def add_conflicting_columns(table):
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def documents(spark, rows):
    """Create a multi-partition documents DataFrame with extra columns that collide with the operators' internal names."""
    return spark.createDataFrame(
        add_conflicting_columns(documents_table(list(rows)))
    ).repartition(3)


def write_corpus(folder, rows, items=(), labels=(), pages=()):
    def build_table(rows, **columns):
        return pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns.items())
        )

    tables = {
        "documents": documents_table(list(rows)),
        "benchmark": build_table(items, item_id=pa.int64(), text=pa.string()),
        "labels": build_table(
            labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
        ),
        "pages": build_table(
            pages, page_id=pa.int64(), url=pa.string(), html=pa.string()
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, Path(folder, f"{name}.parquet"))
    return str(folder)


def read_texts(data_dir, name="documents"):
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def read_documents(data_dir):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return list(zip(*table.to_pydict().values()))


def assert_columns_match_sql(result, name, data_dir, **views):
    """Assert that `result` matches the named SQL definition on the columns that the definition returns."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for view, content in views.items():
            connection.register(view, content)
        expected = connection.sql(read_sql_definition(name)).to_arrow_table()
    actual = result.select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
