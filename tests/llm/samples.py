"""Small test corpora and helpers. All text is synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
SYLLABLES = "ka lo mi ren tas vu ore pli sen da qua ber tho nix el ung ña ßo".split()

# Edge cases for tokenization, case folding and offsets.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two WORDS",
    "ÀÉÎ àéî İ ẞ ΟΔΟΣ",
    "no\xa0break em\x85next\x1cfile\x00nul",
    "中文 没有 空格 😀 😀😀 é",
    "  padded \n\n lines \r\n here\n",
]


def prose(seed, words, per_line=12):
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def table(spark, rows, schema, partitions=3):
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(partitions)


def documents(spark, texts, partitions=3):
    """Create a documents DataFrame from a mapping of ids to texts, or from (id, text) pairs."""
    return table(
        spark,
        texts.items() if isinstance(texts, dict) else texts,
        DOCUMENT_SCHEMA,
        partitions,
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' internal and output columns."""
    common_names = (
        "count",
        "row",
        "salt",
        "splits",
        "start",
        "spans",
        "kept",
        "size",
        "a.b",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in dict.fromkeys(common_names + names))
    )


def make_dirty_rows(texts):
    """The documents, with a repeated row, a lesser text under a taken id and a row without an id."""
    doc_id, text = next(
        (doc_id, text) for doc_id, text in texts.items() if text and len(text) > 100
    )
    return [
        *texts.items(),
        (doc_id, text),
        (doc_id, text[:50]),
        (doc_id, None),
        (None, text),
    ]


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def spans_to_tuples(spans):
    return [(span["start"], span["stop"]) for span in spans]


def find_flagged_spans(flags):
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]
