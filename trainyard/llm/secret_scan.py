"""Secrets in texts, judged by how many owners hold the same value.

Every candidate value is hashed and counted over the whole corpus by distinct
repositories and owners; all copies of one text count as one holder. Widely copied values are examples from manuals and
templates; a value that one owner alone holds looks like a live credential.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainyard.session import output_path
from trainyard.sources.tables import read_table

KINDS = ("assign", "access", "hex")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Published shapes of credentials that no assignment need precede.
_SHAPES = (
    ("gh", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}")),
    ("xox", re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}")),
    ("eyJ", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
    # To the END line, or as far as a cut-off key goes.
    ("-----BEGIN", re.compile(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+"
                              r"-----END [A-Z ]{0,30}PRIVATE KEY-----|[A-Za-z0-9+/=\s]+)")),
    ("://", re.compile(r"(?<=://)[^\s/:@]++:[^\s/:@]{3,}+(?=@)")),
)
# A value with fewer different characters is a placeholder such as "xxxxxxxxxxxx".
MIN_DIFFERENT = 6


def find_candidates(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Base spans as (start, place in KINDS, end), and the spans of all candidate values."""
    spans, values = [], set()
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 12:
                spans.append((m.start(), 0, m.end()))
                values.add(m.span(2))
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        for m in pattern.finditer(text):
            spans.append((m.start(), kind, m.end()))
            values.add(m.span())
    for mark, pattern in _SHAPES:
        if mark in text:
            values.update(m.span() for m in pattern.finditer(text))
    return sorted(spans), sorted(v for v in values if len(set(text[slice(*v)])) >= MIN_DIFFERENT)


_SCANNED = ("n_assign long, n_access long, n_hex long, base_sha256 string, "
            "text_sha256 string, base array<struct<start:int,kind:string,end:int>>, "
            "found array<struct<digest:string,start:int,end:int>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    found_type = pa.list_(pa.struct([("digest", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        counts, digests, wholes, base, found = ([], [], []), [], [], [], []
        for cell in batch.column(batch.num_columns - 1):
            text = cell.as_py() or ""
            spans, values = find_candidates(text)
            for kind, column in enumerate(counts):
                column.append(sum(s[1] == kind for s in spans))
            joined = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
            digests.append(hashlib.sha256(joined.encode()).hexdigest())
            wholes.append(hashlib.sha256(text.encode()).hexdigest() if values else None)
            base.append([{"start": a, "kind": KINDS[k], "end": b} for a, k, b in spans])
            found.append([{"digest": hashlib.sha256(text[a:b].encode()).hexdigest(),
                           "start": a, "end": b} for a, b in values])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(c, pa.int64()) for c in counts),
             pa.array(digests, pa.string()), pa.array(wholes, pa.string()), pa.array(base, base_type),
             pa.array(found, found_type)],
            [*batch.schema.names[:-1], "n_assign", "n_access", "n_hex", "base_sha256", "text_sha256", "base", "found"])


def scan_secrets(docs: DataFrame, work_dir: str, id_column: str = "doc_id", text_column: str = "text",
                 repository_column: str = "doc_id", owner_column: str = "source",
                 max_owners: int = 1, max_repositories: int = 20) -> DataFrame:
    """Secrets of every whole text, with each candidate value marked as live or as an example.

    Returns per row: id, counts ``n_assign``, ``n_access``, ``n_hex`` of the base spans, their
    digest ``base_sha256``, ``spans`` (``kind:start:end`` in code points, by start), and
    ``n_live`` and ``n_example``. ``live`` spans are candidate values that at most
    ``max_owners`` owners and ``max_repositories`` repositories hold; other candidates are
    ``example`` spans. Copies of a text have one holder, the least owner and repository. A null owner or repository counts as one of its own kind. A null text counts as
    empty: no spans. Repeated rows and null ids are kept; an empty table gives an empty
    result. ``work_dir`` is a new folder that all executors reach; it keeps the spans found, so
    the texts are read once.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    found_in = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        F.col(text_column))
    (found_in.mapInArrow(_scan, f"row long, id {id_type}, repository string, owner string, {_SCANNED}")
     .write.parquet(work_dir))
    rows = spark.read.parquet(work_dir)

    values = rows.select("row", "text_sha256", "repository", "owner", F.inline("found"))
    holders = (values.groupBy("digest", "text_sha256").agg(F.min(F.struct("owner", "repository")).alias("holder"))
               .groupBy("digest").agg(F.count_distinct("holder.owner").alias("owners"),
                                      F.count_distinct("holder.repository").alias("repositories")))
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = (values.join(holders, "digest").groupBy("row").agg(
        F.collect_list(F.struct("start", F.when(live, "live").otherwise("example").alias("kind"), "end")).alias("judged"),
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_example")))
    # Structs sort by start, then by the kind's place in the list, then by end.
    place = {kind: i for i, kind in enumerate((*KINDS, "live", "example"))}
    ordered = F.array_sort(F.transform(
        F.concat("base", F.coalesce("judged", F.array().cast("array<struct<start:int,kind:string,end:int>>"))),
        lambda s: F.struct(s["start"], F.element_at(F.create_map(
            *[F.lit(x) for pair in place.items() for x in pair]), s["kind"]).alias("place"),
            s["end"], s["kind"])))
    spans = F.array_join(F.transform(
        ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return rows.join(judged, "row", "left").select(
        F.col("id").alias(id_column), "n_assign", "n_access", "n_hex", "base_sha256",
        spans.alias("spans"), F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"),
        F.coalesce("n_example", F.lit(0)).cast("long").alias("n_example"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document; a source is an owner and a document a repository."""
    return scan_secrets(read_table(spark, tables_dir, "documents"),
                        output_path(spark, "secret_scan", uuid.uuid4().hex))
