"""Small synthetic test corpora and brute-force reference helpers."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row count key vertex component text_hash fingerprint length rate draw copies salt rank piece spans "
    "document grade terms word weight total tile side digest vector host path offset"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS \n",
    "ÄÖÜ İ ß ﬁ e\u0301 \u0301 😀 漢字 \x00 \x1c x",
    "a\u00a0 b\u0085 c\u2003 \u3000 d▁ ▁e \u00a0 \u00a0",
    "<s> it's </s><|endoftext|> I'll <unk> <|startoftext|>'s",
    "x" * 3000 + " " * 70 + "\n\n y ",
]


def generate_text(seed, num_words):
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po vé zu an or".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_df(spark, rows, schema, num_partitions=3):
    """Create a DataFrame with ``num_partitions`` partitions from tuples."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def create_documents_df(spark, texts, ids=None, sources=None):
    """Create a DataFrame of documents, with sequential IDs from 0 unless ``ids`` is given."""
    ids = ids or range(len(texts))
    sources = sources or ["web"] * len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    return create_df(
        spark, zip(ids, texts, ["en"] * len(texts), sources, lengths), DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df):
    """Add a column with the literal value "mine" for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def compute_component_ids(ids, has_edge):
    """Return the minimum ID in each vertex's connected component. ``has_edge`` takes two indices into ``ids``."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component, visited = [start], {start}
            for vertex in component:
                neighbors = [
                    other
                    for other in range(len(ids))
                    if other not in visited and has_edge(vertex, other)
                ]
                component += neighbors
                visited.update(neighbors)
            min_id = min(
                (ids[vertex] for vertex in component if ids[vertex] is not None),
                default=None,
            )
            component_ids.update(dict.fromkeys(component, min_id))
    return [component_ids[index] for index in range(len(ids))]
