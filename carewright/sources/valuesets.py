"""Value-set files into one terminology table ``(url, name, system, code, display)``.

Each file is a FHIR ``ValueSet`` with ``compose.include[].concept[]``.  The same set often ships
twice (an OID-named and a title-named file) and one code may sit in several sets, so the table is
deduplicated on ``(url, system, code)``; otherwise every membership join would double rows.
Files that are not JSON, or not a ValueSet, are reported by :func:`valueset_file_audit`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewright.schemas import CORRUPT, JSON_OPTIONS, VALUESET
from carewright.sources.bundles import as_text, load_json
from carewright.storage import write_once


# The terminology table stated in SQL over ``valueset_files`` (DuckDB JSON functions); where
# files disagree on a display, the smallest is taken.
VALUESET_LOAD_SQL = """
WITH readable AS (
  SELECT json::JSON AS j FROM valueset_files
  WHERE json_valid(json)
    AND json_extract_string(json, '$.resourceType') = 'ValueSet'
    AND json_extract_string(json, '$.url') IS NOT NULL
), includes AS (
  SELECT json_extract_string(j, '$.url') AS url, unnest(json_extract(j, '$.compose.include[*]')) AS inc
  FROM readable
), concepts AS (
  SELECT url, json_extract_string(inc, '$.system') AS system,
         unnest(json_extract(inc, '$.concept[*]')) AS c
  FROM includes
)
SELECT url, regexp_extract(url, '[^/]*$') AS name, system, json_extract_string(c, '$.code') AS code,
       min(json_extract_string(c, '$.display')) AS display
FROM concepts
WHERE json_extract_string(c, '$.code') IS NOT NULL
GROUP BY url, system, json_extract_string(c, '$.code')
"""


def read_valueset_files(spark: SparkSession, path: str) -> DataFrame:
    """The shipped value-set files ``(file_name, json)`` stored as Parquet at ``path``."""
    return spark.read.parquet(path).select("file_name", "json")


def _parsed(files: DataFrame) -> DataFrame:
    vs = F.from_json(F.col("json"), VALUESET, JSON_OPTIONS)
    return files.select("file_name", vs.alias("vs")).select(
        "file_name",
        "vs",
        F.when(F.col("vs").isNull() | F.col(f"vs.{CORRUPT}").isNotNull(), F.lit("not_json"))
        .when(F.coalesce(F.col("vs.resourceType"), F.lit("")) != "ValueSet", F.lit("not_valueset"))
        .when(F.col("vs.url").isNull(), F.lit("no_url"))
        .alias("skip_reason"),
    )


def load_valuesets(files: DataFrame) -> DataFrame:
    """Terminology table, one row per distinct ``(url, system, code)``; versions ignored."""
    good = _parsed(files).where(F.col("skip_reason").isNull())
    concepts = (
        good.select(F.col("vs.url").alias("url"), F.explode("vs.compose.include").alias("inc"))
        .select("url", F.col("inc.system").alias("system"), F.explode("inc.concept").alias("c"))
        .select("url", "system", F.col("c.code").alias("code"), F.col("c.display").alias("display"))
        .where(F.col("code").isNotNull())
    )
    return (
        concepts.groupBy("url", "system", "code")
        .agg(F.min("display").alias("display"))
        .select(
            "url",
            F.substring_index("url", "/", -1).alias("name"),
            "system",
            "code",
            "display",
        )
    )


def _listed(value) -> list:
    return [v for v in value if isinstance(v, dict)] if isinstance(value, list) else []


def _audited(text: str | None) -> tuple[str, str | None, list[dict] | None, bool | None]:
    """Status of a file, and the address, codes and unread content of the value set it holds."""
    document, valid = load_json(text)
    if not valid:
        return "bad_json", None, None, None
    if not isinstance(document, dict) or document.get("resourceType") != "ValueSet":
        return "not_valueset", None, None, None
    compose = document.get("compose")
    compose = compose if isinstance(compose, dict) else {}
    includes = _listed(compose.get("include"))
    codes = {(as_text(i.get("system")), as_text(c.get("code"))) for i in includes for c in _listed(i.get("concept")) if c.get("code") is not None}
    ignored = bool(compose.get("exclude")) or any(i.get("filter") or i.get("valueSet") or not i.get("concept") for i in includes)
    return "loaded", as_text(document.get("url")), [{"system": s, "code": c} for s, c in codes], ignored


def valueset_file_audit(files: DataFrame) -> DataFrame:
    """What loading each file skips or leaves out, and how many codes only other files of its set have.

    ``ignored_content``: the set excludes codes, or takes them from filters, other sets or whole code systems,
    none of which is read.
    """
    codings = pa.list_(pa.struct([("system", pa.string()), ("code", pa.string())]))
    types = [pa.string(), pa.string(), pa.string(), codings, pa.bool_()]
    names = ["file_name", "status", "url", "codes", "ignored_content"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(name, *_audited(text)) for name, text in zip(*(c.to_pylist() for c in batch.columns))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    schema = "file_name string, status string, url string, codes array<struct<system: string, code: string>>, ignored_content boolean"
    read_files = write_once(files.select("file_name", "json").mapInArrow(read, schema), "valueset-files")
    # A file's codes are among those of its set, so the rest of these is what it lacks.
    sets = read_files.where("url is not null").select("url", F.explode("codes").alias("c")).groupBy("url").agg(F.count_distinct(F.struct("c.system", "c.code")).alias("_all"))
    count = F.when(F.col("status") == "loaded", F.size("codes")).cast("long")
    missing = F.when(count.isNotNull(), F.coalesce(F.col("_all") - count, F.lit(0)))
    return read_files.join(sets, "url", "left").select("file_name", "status", "url", count.alias("code_count"), missing.cast("long").alias("missing_count"), "ignored_content")
