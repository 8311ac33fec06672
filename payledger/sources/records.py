"""Cutting large delimited text files into records, many tasks to a file.

A quoted value may hold line breaks, so a line alone doesn't tell whether it
begins a record: that depends on all quotes before it. A first pass over the
pieces of a file finds, for each piece, how it ends if it begins between
records and how it ends if it begins inside a quoted value. From these few
flags follows where every piece really begins, and a second pass cuts all of
them at once. Only records torn between pieces are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a file that one task reads.
PIECE_BYTES = 64 << 20


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at ``path``, a file or a folder of files; contents are not read."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def quote_rule(sep: str) -> Callable[[str, bool], bool]:
    """A test whether a quoted value is open at the end of a line, given whether one is at its start."""
    mark = re.escape(sep)
    rest = rf"(?:(?!{mark}).)*+"
    quoted = r'"[^"]*+(?:""[^"]*+)*+'
    opened = re.compile(rf'(?:(?:{quoted}"{rest}|(?!"){rest}){mark})*+{quoted}', re.DOTALL)

    def is_open(line: str, inside: bool) -> bool:
        if '"' not in line:
            return inside
        return opened.fullmatch('"' + line if inside else line) is not None

    return is_open


def _pieces(spark: SparkSession, path: str, line_end: str, piece_bytes: int) -> RDD:
    """Lines with their offsets; each partition is one piece of one file, in the order of the text."""
    return spark.sparkContext.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={
            "mapreduce.input.fileinputformat.inputdir": path.replace("\\", "\\\\").replace(",", "\\,"),
            "mapreduce.input.fileinputformat.split.minsize": str(piece_bytes),
            "mapreduce.input.fileinputformat.split.maxsize": str(piece_bytes),
            "textinputformat.record.delimiter": line_end,
        })


def _torn_from(outlines: Iterable[tuple[bool, bool, bool, bool]]) -> list[int | None]:
    """For each outlined piece, the piece in which the record that it begins inside of began, or None."""
    begun: list[int | None] = []
    owner = None
    for index, (begins_file, outside, inside, closes) in enumerate(outlines):
        owner = None if begins_file else owner
        begun.append(owner)
        if owner is None or closes:
            owner = index if (outside if owner is None else inside) else None
    return begun


def read_records(spark: SparkSession, path: str, sep: str, line_end: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Text of each record below the header of each file at ``path``, without its line end; empty lines are left out."""
    is_open = quote_rule(sep)

    # Tasks get these functions whole, so that workers need no copy of this library.
    def outline(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[bool, bool, bool, bool]]:
        """Of a piece: does it begin a file, is a value open at its end (begun between records; begun in a value), does that value end."""
        begins_file = outside = closes = False
        inside = True
        for offset, line in lines:
            begins_file = begins_file or offset == 0
            if '"' in line:
                outside, inside = is_open(line, outside), is_open(line, inside)
                closes = closes or not inside
        yield begins_file, outside, inside, closes

    pieces = _pieces(spark, path, line_end, piece_bytes)
    begun = [*_torn_from(pieces.mapPartitions(outline).collect()), None]

    def cut(index: int, lines: Iterable[tuple[int, str]]) -> Iterator[tuple[int | None, int, str]]:
        """Each record as (None, piece, text), each part of a torn one with the piece it began in."""
        owner, held, header = begun[index], [], False
        inside = owner is not None
        for offset, line in lines:
            header = header or offset == 0
            inside = is_open(line, inside)
            held.append(line)
            if not inside:
                text = line_end.join(held)
                if owner is not None or text and not header:
                    yield owner, index, text
                header = header and not text
                owner, held = None, []
        if held:
            torn = begun[index + 1] is not None
            yield index if torn and owner is None else owner, index, line_end.join(held)

    def whole(index: int, lines: Iterable[tuple[int, str]]) -> Iterator[tuple[str]]:
        return ((text,) for owner, _, text in cut(index, lines) if owner is None)

    def parts(index: int, lines: Iterable[tuple[int, str]]) -> Iterator[tuple[int, tuple[int, str]]]:
        if begun[index] is None and begun[index + 1] is None:
            return iter(())
        return ((owner, (part, text)) for owner, part, text in cut(index, lines) if owner is not None)

    records = pieces.mapPartitionsWithIndex(whole)
    torn = len({owner for owner in begun if owner is not None})
    if torn:
        joined = pieces.mapPartitionsWithIndex(parts).groupByKey(min(torn, pieces.getNumPartitions()))
        records = records.union(joined.map(lambda record: (line_end.join(text for _, text in sorted(record[1])),)))
    return spark.createDataFrame(records, "value string", verifySchema=False)
