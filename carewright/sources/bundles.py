"""Patient files: read, parse once, and unroll nested Bundles into leaf resources.

A received file is normally a FHIR ``Bundle`` whose ``entry[].resource`` holds a Patient and
that patient's resources; an entry may itself be a Bundle, to any depth.  Everything here is
computed *within one file row*: the leaves, their depth-first positions, the owning Patient and
the relatives to drop.  No step needs to see two files at once, so parsing is a pure map stage
with no shuffle of the raw text, whatever the data volume.

A leaf keeps its JSON text, to be parsed later with the explicit schema of its type.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS = 500  # files parsed before their leaves are handed on

_LEAF = "struct<pos: array<int>, resource_type: string, resource_id: string, subject_refs: array<string>, json: string>"
_LEAF_ARROW = pa.struct(
    [
        ("pos", pa.list_(pa.int32())),
        ("resource_type", pa.string()),
        ("resource_id", pa.string()),
        ("subject_refs", pa.list_(pa.string())),
        ("json", pa.string()),
    ]
)
# Stands before decimal numbers while they are held as text, so that 5.60 stays 5.60.
_DECIMAL = "\ue000"


def read_patient_bundles(spark: SparkSession, path: str) -> DataFrame:
    """The landing table ``(bundle_id, received_at, json)`` stored as Parquet at ``path``."""
    return spark.read.parquet(path).select("bundle_id", "received_at", "json")


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def load_json(text: str | None):
    """The parsed file, and whether it is valid JSON: one value, with nothing behind it."""
    try:
        return json.loads(text or "", parse_float=lambda x: _DECIMAL + x, parse_constant=_no_constant), True
    except (ValueError, RecursionError):
        return None, False


def _unicode(text: str) -> str:
    """Replace halves of surrogate pairs, which JSON can escape but UTF-8 can't hold."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def as_text(value) -> str | None:
    """A value as text: strings as they are, anything else as JSON."""
    if value is None:
        return None
    if not isinstance(value, str):
        value = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        return _unicode(re.sub(f'"{_DECIMAL}([^"]*)"', r"\1", value))
    return _unicode(value.removeprefix(_DECIMAL))


def _leaf(pos: tuple[int, ...], node, text: str | None = None) -> dict:
    fields = node if isinstance(node, dict) else {}
    patients = [fields.get(name) for name in ("subject", "patient", "beneficiary")]
    references = [as_text(p.get("reference")) for p in patients if isinstance(p, dict)]
    return {
        "pos": pos,
        "resource_type": as_text(fields.get("resourceType")),
        "resource_id": as_text(fields.get("id")),
        "subject_refs": [r for r in references if r is not None],
        "json": text or as_text(node),
    }


def _is_bundle(node) -> bool:
    return isinstance(node, dict) and node.get("resourceType") == "Bundle"


def _leaves(document, text: str) -> tuple[list[dict], int | None]:
    """Leaf resources in depth-first order and the depth of the deepest, 0 for a bare resource."""
    if not isinstance(document, dict):
        return [], None
    if not _is_bundle(document):
        return [_leaf((), document, text)], 0
    found, open_ = [], [((), document)]
    while open_:
        pos, node = open_.pop()
        if not _is_bundle(node):
            found.append(_leaf(pos, node))
            continue
        entries = node.get("entry")
        inner = [(pos + (i,), e.get("resource")) for i, e in enumerate(entries if isinstance(entries, list) else []) if isinstance(e, dict)]
        open_.extend((p, r) for p, r in reversed(inner) if r is not None)
    return found, max((len(leaf["pos"]) for leaf in found), default=1)


def parse_bundles(raw: DataFrame) -> DataFrame:
    """One row per input row with the parsed envelope and every leaf resource.

    Adds ``valid`` (the text is JSON), ``last_updated`` (top-level ``meta.lastUpdated``),
    ``leaves`` (depth-first ordered array of leaf structs) and ``depth``.  A field of an
    unexpected type is ignored where it stands and costs nothing else.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                valid, updated, leaves, depths = [], [], [], []
                for text in batch.column(2).to_pylist():
                    document, ok = load_json(text)
                    meta = document.get("meta") if isinstance(document, dict) else None
                    found, depth = _leaves(document, text)
                    valid.append(ok)
                    updated.append(as_text(meta.get("lastUpdated")) if isinstance(meta, dict) else None)
                    leaves.append(found)
                    depths.append(depth)
                arrays = [pa.array(valid), pa.array(updated, pa.string()), pa.array(leaves, pa.list_(_LEAF_ARROW)), pa.array(depths, pa.int32())]
                names = ["bundle_id", "received_at", "valid", "last_updated", "leaves", "depth"]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *arrays], names=names)

    received = raw.schema["received_at"].dataType.simpleString()
    schema = f"bundle_id string, received_at {received}, valid boolean, last_updated string, leaves array<{_LEAF}>, depth int"
    return raw.select("bundle_id", "received_at", "json").mapInArrow(parse, schema)


def with_ownership(parsed: DataFrame) -> DataFrame:
    """Add the owner (first Patient in depth-first order) and the distinct Patient ids."""
    patients = F.filter("leaves", lambda x: x["resource_type"] == "Patient")
    ids = F.array_distinct(F.transform(patients, lambda x: x["resource_id"]))
    return parsed.select(
        "*",
        F.get(patients, 0)["resource_id"].alias("owner_id"),
        F.size(patients).alias("patient_resources"),
        ids.alias("patient_ids"),
        F.size(F.array_compact(ids)).alias("patient_count"),
    )


def kept_leaves(owned: DataFrame) -> DataFrame:
    """Leaves an owned file contributes: other Patients and their resources removed.

    A resource is a relative's when its subject, patient or beneficiary reference, any of them,
    ends with the id of a Patient other than the owner.
    """
    others = F.filter("patient_ids", lambda p: p.isNotNull() & (p != F.col("owner_id")))

    def keep(x: Column) -> Column:
        is_other_patient = (x["resource_type"] == "Patient") & ~F.coalesce(x["resource_id"] == F.col("owner_id"), F.lit(False))
        claims_other = F.exists(others, lambda o: F.exists(x["subject_refs"], lambda r: F.endswith(r, o)))
        return ~(is_other_patient | claims_other)

    return (
        owned.where(F.col("valid") & F.col("owner_id").isNotNull())
        .select(
            F.col("owner_id").alias("patient_id"),
            "bundle_id",
            "received_at",
            "last_updated",
            F.explode(F.filter("leaves", keep)).alias("leaf"),
        )
        .select(
            "patient_id",
            "bundle_id",
            "received_at",
            "last_updated",
            F.col("leaf.pos").alias("pos"),
            F.col("leaf.resource_type").alias("resource_type"),
            F.col("leaf.resource_id").alias("resource_id"),
            F.col("leaf.json").alias("json"),
        )
    )


def position_text(pos: Column) -> Column:
    """Dot-separated zero-based position, '' for a bare resource."""
    return F.array_join(F.transform(pos, lambda i: i.cast("string")), ".")
