"""Keep texts as passages, so that what reports repeat is stored once.

A text is cut where a hash of its last characters has a given form. Cuts thus depend on the text around them alone: text
inserted early moves the later passages but leaves them the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerhouse.sinks.tables import append_new
from tickerhouse.warehouse import Warehouse

# Characters that decide about a cut, and the mean length of a passage.
CUT_WINDOW, PASSAGE_LENGTH = 24, 512


def cut_places(text: str) -> list[int]:
    """Where the passages of a text begin, and its end. A character repeated many times causes no cuts."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.arange(CUT_WINDOW, len(points))
    hashes = np.zeros(len(ends), np.uint64)
    for i in range(CUT_WINDOW if len(ends) else 0):
        hashes = hashes * np.uint64(0x100000001B3) + points[i : i + len(ends)] + np.uint64(1)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    cut = hashes % np.uint64(PASSAGE_LENGTH) == 0
    cut[1:] &= hashes[1:] != hashes[:-1]
    return [0, *ends[cut].tolist(), len(text)]


@F.arrow_udf(T.ArrayType(T.StringType()))
def passages(texts: pa.Array) -> pa.Array:
    """The passages of each text, in order; joined they are the text."""
    out = []
    for text in texts.to_pylist():
        places = cut_places(text or "")
        out.append([text[a:b] for a, b in zip(places, places[1:]) if b > a])
    return pa.array(out, pa.list_(pa.string()))


def store_texts(wh: Warehouse, reports: DataFrame) -> None:
    """Add reports (cik, accession, content) to the store: new passages to ``filing_passage``, and each report's list of them.

    Reports that are stored already stay as they are. A passage notes the report that it was first stored for. The lists are written last, so a
    stopped run is finished by running it again.
    """
    named = F.transform("parts", lambda p: F.struct(F.unhex(F.sha2(p, 256)).alias("digest"), p.alias("passage")))
    cut = reports.select("cik", "accession", passages(F.col("content")).alias("parts")).select(
        "cik", "accession", named.alias("parts")
    )
    each = cut.select("cik", "accession", F.explode("parts").alias("p")).select("p.digest", "p.passage", "cik", "accession")
    append_new(wh, "filing_passage", each, ("digest",), first=("cik", "accession"))
    lists = cut.select("cik", "accession", F.col("parts.digest").alias("passages"))
    append_new(wh, "filing_passage_list", lists, ("cik", "accession"))


def stored_texts(wh: Warehouse) -> DataFrame:
    """The reports read back: cik, accession, ``content``, and the ``new_characters`` of passages first stored for each."""
    places = wh.read("filing_passage_list").select("cik", "accession", F.posexplode_outer("passages").alias("place", "digest"))
    known = wh.read("filing_passage").withColumnRenamed("cik", "_cik").withColumnRenamed("accession", "_accession")
    own = (F.col("cik") == F.col("_cik")) & (F.col("accession") == F.col("_accession"))
    parts = F.array_sort(F.collect_list(F.struct("place", "passage")))
    first = F.collect_set(F.when(own, F.struct("digest", F.length("passage").alias("n"))))
    return places.join(known, "digest", "left").groupBy("cik", "accession").agg(parts.alias("parts"), first.alias("first")).select(
        "cik", "accession", F.array_join("parts.passage", "").alias("content"),
        F.aggregate("first", F.lit(0).cast("long"), lambda total, p: total + p["n"]).alias("new_characters"),
    )
