"""Export of several DataFrames as a single JSON document.

Spark serializes each row as one line and writes the lines to sorted, range-partitioned part files. These
are streamed into the output between the lines holding the document's keys and brackets, so a section
can be any size. Small sections take longer to plan than to execute, so each is rendered in its own
concurrent job and collected to the driver alongside the static text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterhouse.files import FileSlice, HadoopFileSystem
from meterhouse.functions.expressions import named_columns
from meterhouse.operators.ordered import with_row_number
from meterhouse.session import run_in_parallel

_SECTION_START_PATTERN = re.compile(r',?("(?:[^"\\]|\\.)*"): [\[{]?')
_SORT_TERM_PATTERN = re.compile(
    r"(.+?)(?:\s+(ASC|DESC))?(?:\s+NULLS\s+(FIRST|LAST))?", re.IGNORECASE | re.DOTALL
)


@dataclass(frozen=True)
class Array:
    """Rows serialized as a JSON array of objects, sorted by the SQL ``order`` and excluding ``hidden`` columns."""

    rows: DataFrame
    order: str
    hidden: tuple[str, ...] = ()


class BoundedArray(Array):
    """An array whose row count does not grow with the data, such as a top ten or the last 30 days."""


@dataclass(frozen=True)
class Object:
    """At most one row, serialized as a JSON object. An empty DataFrame produces ``{}``."""

    rows: DataFrame
    hidden: tuple[str, ...] = ()


Layout = Mapping[str, "Array | Object | str | Layout"]


def write_document(spark: SparkSession, layout: Layout, path: str) -> None:
    """Write ``layout`` as a single UTF-8 file. Readers see the previous document until the new one is complete."""
    fragments = dict(enumerate(_pieces(layout)))
    sections = {
        i: fragment
        for i, fragment in fragments.items()
        if not isinstance(fragment, str)
    }
    parts = {
        i: [f"{text}\n".encode()] for i, text in fragments.items() if i not in sections
    }

    fs = HadoopFileSystem(spark)
    with fs.temporary_folder(fs.parent(path)) as temp_dir:
        render_steps = (
            partial(_render_section, section, fs, f"{temp_dir}/{i}")
            for i, section in sections.items()
        )
        parts.update(zip(sections, run_in_parallel(spark, *render_steps)))
        fs.concatenate(
            (part for i in fragments for part in parts[i]), f"{temp_dir}/document"
        )
        fs.publish(f"{temp_dir}/document", path)


def read_flattened_document(
    spark: SparkSession, path: str, depth: int = 4
) -> DataFrame:
    """Flatten a document of up to ``depth`` levels into one row per section value, for validation or comparison.

    ``entry`` is the location within the section: a 1-based index, a dotted path, or '' for a single object.
    Array entries are parsed line by line, which relies on the format produced by :func:`write_document`.
    """
    children_expr = """coalesce(
        map_entries(try_cast(node AS map<string, variant>)),
        transform(try_cast(node AS array<variant>), (value, i) -> struct(string(i + 1) AS key, value)),
        array(struct(string(NULL) AS key, node AS value)))"""
    order_columns = named_columns(
        block="_metadata.file_block_start", place="monotonically_increasing_id()"
    )
    lines = with_row_number(
        spark.read.text(path).select(*order_columns, "value"), ["block", "place"]
    )
    is_entry = (F.col("position") > 1) & F.col("value").rlike(r"^,?\{.")
    outline_rows = sorted(lines.filter(~is_entry).select("position", "value").collect())
    outline_df = spark.range(1, numPartitions=1).select(
        F.array(), F.lit("\n".join(line for _, line in outline_rows))
    )
    entries = lines.filter(is_entry).select(
        *named_columns(
            steps=_build_entry_path(outline_rows), text="trim(LEADING ',' FROM value)"
        )
    )
    nodes = entries.union(outline_df).selectExpr("steps", "parse_json(text) AS node")
    for _ in range(depth):
        exploded = nodes.selectExpr("steps", f"inline({children_expr})")
        nodes = exploded.selectExpr(
            "if(key IS NULL, steps, concat(steps, array(key))) AS steps",
            "value AS node",
        )
    is_string = "schema_of_variant(node) = 'STRING'"
    return nodes.filter("size(steps) > 1").select(
        *named_columns(
            section="steps[0]",
            entry="array_join(slice(steps, 2, size(steps) - 2), '.')",
            field="element_at(steps, -1)",
            text_value=f"if({is_string}, CAST(node AS string), NULL)",
            number_value=f"if({is_string}, NULL, CAST(node AS double))",
        )
    )


def _build_entry_path(outline_rows: list[Row]) -> Column:
    """Build the JSON path (keys and array index) of the entry at line ``position``, given all non-entry lines."""
    keys = []
    entry_path = F.lit(None).cast("array<string>")
    for position, line in outline_rows:
        if section_match := _SECTION_START_PATTERN.fullmatch(line):
            keys.append(json.loads(section_match[1]))
            if line.endswith("["):
                index = F.col("position") - position
                entry_path = F.when(
                    index > 0, F.array(*map(F.lit, keys), index.cast("string"))
                ).otherwise(entry_path)
        elif line in ("]", "}"):
            keys = keys[:-1]
    return entry_path


def _pieces(layout: Layout) -> Iterator[str | Array | Object]:
    """Yield the static text and the data sections in document order."""
    yield "{"
    for index, (key, value) in enumerate(layout.items()):
        key_prefix = f"{',' if index else ''}{json.dumps(key, ensure_ascii=False)}: "
        if isinstance(value, Array):
            yield from (key_prefix + "[", value, "]")
        elif isinstance(value, Object):
            yield from (key_prefix + "{", value, "}")
        elif isinstance(value, str):
            yield key_prefix + json.dumps(value, ensure_ascii=False)
        else:
            yield key_prefix
            yield from _pieces(value)
    yield "}"


def _render_section(
    section: Array | Object, files: HadoopFileSystem, folder: str
) -> list[bytes | FileSlice]:
    """Return a small section as bytes, or write an unbounded array to ``folder`` and return its part files in order."""
    output_columns = ", ".join(
        f"`{name}`" for name in section.rows.columns if name not in section.hidden
    )
    json_expr = (
        f"to_json(struct({output_columns}), map('ignoreNullFields', 'false')) AS text"
    )
    if isinstance(section, Object):
        return [
            f"{row.text[1:-1]}\n".encode()
            for row in section.rows.selectExpr(json_expr).collect()
        ]
    if isinstance(section, BoundedArray):
        rows = section.rows.selectExpr(
            f"row_number() OVER (ORDER BY {section.order})", json_expr
        ).collect()
        return [("\n,".join(row.text for row in sorted(rows)) + "\n").encode()]
    # Prefix every entry with a comma and skip the first byte when concatenating, to avoid numbering the rows.
    key_exprs, sort_columns = zip(*_parse_sort_keys(section.order))
    lines = (
        section.rows.selectExpr(*key_exprs, json_expr)
        .orderBy(*sort_columns)
        .selectExpr("',' || text")
    )
    lines.write.option("maxRecordsPerFile", 0).text(folder, compression="none")
    part_files = [name for name, (_, size) in files.extents(folder).items() if size]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    return [
        FileSlice(f"{folder}/{name}", start=0 if i else 1)
        for i, name in enumerate(part_files)
    ]


def _parse_sort_keys(order_by: str) -> Iterator[tuple[str, Column]]:
    """Yield an aliased expression and the matching sort column for each term of a SQL ORDER BY clause."""
    term = ""
    for i, part in enumerate(order_by.split(",")):
        term += part
        if term.count("(") > term.count(")"):
            term += ","
            continue
        expr, direction, null_order = _SORT_TERM_PATTERN.fullmatch(
            term.strip()
        ).groups()
        sort_fn = getattr(
            F,
            f"{direction or 'asc'}{f'_nulls_{null_order}' if null_order else ''}".lower(),
        )
        yield f"{expr} AS key_{i}", sort_fn(f"key_{i}")
        term = ""
