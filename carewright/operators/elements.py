"""Look up elements anywhere inside resources: extensions and references, with their places.

Resources nest to any depth, so each one's JSON is walked as a whole, one row at a time.  Only resources that
hold such an element at all leave the JVM.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.sources.bundles import as_text

# Where extensions of the base standard and of its quality profile are defined; their names go without it.
EXTENSION_HOMES = ("http://hl7.org/fhir/us/qicore/StructureDefinition/", "http://hl7.org/fhir/StructureDefinition/")

KEY = ["patient_id", "resource_type", "resource_id"]


def members(document) -> Iterator[tuple[str, str, object]]:
    """Place, name and value of every object member, outer ones first.

    A place joins member names by dots, with positions in lists in brackets: ``name[0].given``.
    """
    open_ = [("", document)]
    while open_:
        place, node = open_.pop()
        inner = []
        if isinstance(node, dict):
            for name, value in node.items():
                at = f"{place}.{name}" if place else name
                yield at, name, value
                inner.append((at, value))
        elif isinstance(node, list):
            inner = [(f"{place}[{i}]", value) for i, value in enumerate(node)]
        open_.extend(reversed(inner))


def _extensions(document) -> Iterator[tuple]:
    for place, name, value in members(document):
        if name != "extension" or not isinstance(value, list):
            continue
        for i, extension in enumerate(value):
            if not isinstance(extension, dict):
                continue
            kind = next((k for k in extension if re.match("value[A-Z]", k)), None)
            held = extension.get(kind) if kind else None
            coding = held if kind == "valueCoding" and isinstance(held, dict) else {}
            text = as_text(held) if isinstance(held, str) else None
            url = as_text(extension.get("url"))
            yield f"{place}[{i}]", url, kind and kind.removeprefix("value"), text, as_text(coding.get("system")), as_text(coding.get("code"))


def _references(document) -> Iterator[tuple]:
    for place, name, value in members(document):
        if name == "reference" and isinstance(value, str):
            yield place, as_text(value)


def _elements(current: DataFrame, name: str, find: Callable[[object], Iterator[tuple]], columns: list[str]) -> DataFrame:
    """A row of text columns for everything that ``find`` yields, with the resource's key."""
    names = [*KEY, *columns]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(*key, *found) for found in find(json.loads(text))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names=names)

    # Names can be escaped in JSON, so a resource with escapes is looked at too.
    may_hold = F.contains("json", F.lit(f'"{name}"')) | F.contains("json", F.lit("\\u"))
    return current.where(may_hold).select(*KEY, "json").mapInArrow(walk, ", ".join(f"{c} string" for c in names))


def resource_extensions(current: DataFrame) -> DataFrame:
    """Every extension of the current resources, those within others included.

    ``name`` is the ``url`` without the address of the standard; ``value_type`` tells what kind of value it has.
    """
    found = _elements(current, "extension", _extensions, ["path", "url", "value_type", "text", "system", "code"])
    name = F.col("url")
    for home in reversed(EXTENSION_HOMES):
        name = F.when(F.startswith("url", F.lit(home)), F.expr(f"substring(url, {len(home) + 1})")).otherwise(name)
    return found.select(*KEY, "path", "url", name.alias("name"), "value_type", "text", "system", "code")


def unresolved_references(current: DataFrame) -> DataFrame:
    """References that lead to none of the same patient's resources, and why.

    A reference ends with a type and an id.  ``no_slash``: it has no type; ``other_type``: the patient has the
    id, but for another type of resource; ``missing``: the patient doesn't have it.
    """
    found = _elements(current, "reference", _references, ["path", "reference"])
    last = F.substring_index("reference", "/", -2)
    asked = found.withColumn("_type", F.substring_index(last, "/", 1)).withColumn("_target", F.substring_index(last, "/", -1))
    there = current.where("resource_id is not null").groupBy("patient_id", F.col("resource_id").alias("_target")).agg(F.collect_set("resource_type").alias("_types"))
    slash = F.contains("reference", F.lit("/"))
    resolved = slash & F.coalesce(F.array_contains("_types", F.col("_type")), F.lit(False))
    reason = F.when(~slash, "no_slash").when(F.col("_types").isNotNull(), "other_type").otherwise("missing")
    return asked.join(there, ["patient_id", "_target"], "left").where(~resolved).select(*KEY, "path", "reference", reason.alias("reason"))
