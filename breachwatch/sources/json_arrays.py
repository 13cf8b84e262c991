"""Reading the array of a JSON document of any size, element by element.

Spark's JSON reader holds a document that spans several lines as one row.  Here
a document is read in blocks, like plain text, and cut at its opening braces.
Whether a brace starts an element depends on the text before it: on the nesting
depth, and on whether a string is open.  So every block is first summed up, for
both cases of a string that is open where it starts; the few sums of a file then
say where each block stands, and a second read cuts out the elements.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breachwatch.sources.tables import materialize

_ESCAPED = re.compile(r"\\.", re.S)
_STRING = r'"((?:[^"\\]|\\.)*)"'
_OPENS_ARRAY = re.compile(_STRING + r"\s*:\s*\[\s*$", re.S)


def _nesting(text: str) -> tuple[int, int, int]:
    """Number of quotes, and change of depth by the 1st, 3rd, ... and the 2nd, 4th, ... stretch between them."""
    parts = (_ESCAPED.sub("", text) if "\\" in text else text).split('"')
    changes = [marks.count("[") - marks.count("]") - marks.count("}") for marks in ("".join(parts[::2]), "".join(parts[1::2]))]
    return len(parts) - 1, *changes


def _block_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Quotes and change of depth of every block, if it starts outside or inside a string."""
    block, sums = None, [0, 0, 0]
    for batch in batches:
        done = []
        for file, start, text in zip(batch["file"], batch["block"], batch["value"]):
            if (file, start) != block:
                if block:
                    done.append((*block, *sums))
                block, sums = (file, start), [0, 0, 0]
            quotes, *changes = _nesting(text)
            odd = sums[0] % 2
            # The brace before the text counts only outside a string.
            sums = [sums[0] + quotes, sums[1] + changes[odd] + 1 - odd, sums[2] + changes[1 - odd] + odd]
        yield pd.DataFrame(done, columns=["file", "block", "quotes", "outside", "inside"])
    if block:
        yield pd.DataFrame([(*block, *sums)], columns=["file", "block", "quotes", "outside", "inside"])


def _cutter(field: str):
    """Cuts blocks into parts: elements of the document's arrays, the rest of one begun earlier, array names, ``field``."""
    named = re.compile(rf'"{re.escape(field)}"\s*:\s*{_STRING}', re.S)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, at, open_part = None, -1, []
        for batch in batches:
            parts = []

            def close() -> None:
                if open_part:
                    parts.append((*block, at, "rest" if at < 0 else "element", "".join(open_part)))
                    open_part.clear()

            for file, start, text, in_string, level in zip(*[batch[c] for c in ("file", "block", "value", "in_string", "depth")]):
                if (file, start) != block:
                    close()
                    block, at, odd, depth = (file, start), -1, int(in_string), int(level)
                if depth == 2 and not odd:
                    close()
                    at += 1
                    open_part.append("{" + text)
                elif depth > 2:
                    open_part.append("{" + text)
                depth += 1 - odd
                for m in named.finditer(text) if field in text else ():
                    quotes, *changes = _nesting(text[:m.start()])
                    if depth + changes[odd] == 1:
                        parts.append((*block, at, "field", f'"{m[1]}"'))
                quotes, *changes = _nesting(text)
                depth, odd = depth + changes[odd], (odd + quotes) % 2
                if depth == 2 and not odd and (m := _OPENS_ARRAY.search(text)):
                    parts.append((*block, at + 1, "array", m[1]))
            yield pd.DataFrame(parts, columns=["file", "block", "at", "kind", "text"])
        parts = [(*block, at, "rest" if at < 0 else "element", "".join(open_part))] if open_part else []
        yield pd.DataFrame(parts, columns=["file", "block", "at", "kind", "text"])

    return cut


def read_array_elements(spark: SparkSession, paths: str | Sequence[str], array: str, field: str) -> DataFrame:
    """The objects in the top-level ``array`` of JSON documents, one document per file.

    Gives ``file`` (its path), ``position`` in the array, the object's JSON as
    ``element``, which text that follows it may end, and the document's text
    ``field``.  A document that is cut short has no rows.  The elements are
    written once when this function is called.
    """
    pieces = spark.read.text(paths, lineSep="{").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    sums = materialize(pieces.mapInPandas(_block_sums, "file string, block long, quotes long, outside long, inside long"), "json-blocks")
    file, earlier = Window.partitionBy("file"), Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    change = F.when(F.col("in_string") == 0, F.col("outside")).otherwise(F.col("inside"))
    # No brace comes before the first piece of a file, so the depth starts at -1.
    starts = (sums.withColumn("in_string", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
              .select("file", "block", "in_string", (F.coalesce(F.sum(change).over(earlier), F.lit(0)) - 1).alias("depth"),
                      F.sum(change).over(file).alias("closed"), (F.sum("quotes").over(file) % 2).alias("unpaired"))
              .where("closed = 1 and unpaired = 0"))
    # A broadcast join keeps the pieces of a block in their order.
    parts = materialize(pieces.join(F.broadcast(starts), ["file", "block"])
                        .select("file", "block", "value", "in_string", "depth")
                        .mapInPandas(_cutter(field), "file string, block long, at long, kind string, text string"), "json-elements")
    before = (parts.groupBy("file", "block").agg(F.count_if(F.col("kind") == "element").alias("n"))
              .select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    numbered = parts.join(F.broadcast(before), ["file", "block"]).select("file", "block", "kind", "text", (F.col("at") + F.col("before")).alias("n"))
    arrays = (numbered.where("kind = 'array'")
              .select("file", "text", F.col("n").alias("first"), F.lead("n").over(file.orderBy("n")).alias("next"))
              .where(F.col("text") == array).drop("text"))
    rests = (numbered.where("kind = 'rest'").groupBy("file", "n")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))), lambda r: r["text"]), "").alias("rest")))
    fields = numbered.where("kind = 'field'").groupBy("file").agg(F.max_by("text", F.struct("block", "n")).alias("field"))
    # These tables have a few rows per block or file; with broadcasts the elements need no shuffle.
    return (numbered.where("kind = 'element'").join(F.broadcast(arrays), "file").where("n >= first and (next is null or n < next)")
            .join(F.broadcast(rests), ["file", "n"], "left").join(F.broadcast(fields), "file", "left")
            .select("file", (F.col("n") - F.col("first")).alias("position"),
                    F.concat("text", F.coalesce("rest", F.lit(""))).alias("element"),
                    F.from_json(F.concat(F.lit('{"v":'), "field", F.lit("}")), "v string")["v"].alias(field)))
