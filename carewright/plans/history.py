"""How screening results changed as patient files arrived.

A version of a resource counts from the file that brought it until a newer version replaces it.  In the
tables of :class:`VersionsOverTime` a row's ``id`` carries this span, so the measure's own definitions
find every version that ever met them.  Results then follow from counts that rise when a span starts and fall when
it ends.  No past state is evaluated by itself: the work grows with the versions, not with versions times files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewright.period import DEFAULT_PERIOD, Period
from carewright.plans import cervical, common
from carewright.schemas import JSON_OPTIONS
from carewright.store import ClinicalStore

RESOURCE = ["patient_id", "resource_type", "resource_id"]
MEASURED_TYPES = ("Patient", "Encounter", "ServiceRequest", "Procedure", "Condition", "Observation")
# What a patient's spans can say, each counted by itself.
FACTS = ("eligible", "unclear", "ineligible", "visit", "excluded", "screened")


def _changes(deliveries: DataFrame, group: list[str]) -> DataFrame:
    """The version that wins at each instant, where it differs from the one before it in the group."""
    order = Window.partitionBy(*group).orderBy("received_at", "bundle_id", "pos", "last_updated", "json")
    following = F.lead("received_at").over(order)
    winners = deliveries.withColumn("_next", following).where("_next is null or _next > received_at").drop("_next")
    return winners.withColumn("_before", F.lag("json").over(order)).where("_before is null or _before != json").drop("_before")


def version_spans(deliveries: DataFrame) -> DataFrame:
    """``(patient_id, resource_type, resource_id, since, until, json)`` of every version, ``until`` null for the current one.

    Unchanged repeats are dropped within each month first, so that a resource sent with every file is spread
    over many tasks.
    """
    month = F.trunc(F.col("received_at").cast("date"), "month")
    changed = _changes(_changes(deliveries.withColumn("_month", month), [*RESOURCE, "_month"]), RESOURCE)
    until = F.lead("received_at").over(Window.partitionBy(*RESOURCE).orderBy("received_at"))
    return changed.select(*RESOURCE, F.col("received_at").alias("since"), until.alias("until"), "json")


class VersionsOverTime(ClinicalStore):
    """The typed tables of the measured types with a row for every version.

    ``patient_id`` is a struct of the patient and the start of a span in which gender and birth date stay the same, as ages
    depend on them; ``id`` is a struct of the resource's id and the version's span within it.
    """

    def __init__(self, store: ClinicalStore):
        folder = store.current_path and os.path.join(os.path.dirname(store.current_path), "over-time", "current")
        super().__init__(store.spark, None, store.valueset_files, current_path=folder, kept=store.kept)
        self.codes_key = store.codes_key

    @property
    def deliveries(self) -> DataFrame:
        """Every delivered version; of a Patient only what the measures compare."""
        patient = F.from_json("json", "gender string, birthDate string", JSON_OPTIONS)
        json = F.when(F.col("resource_type") == "Patient", F.to_json(patient)).otherwise(F.col("json"))
        measured = F.col("resource_type").isin(*MEASURED_TYPES)
        return self._materialized("deliveries", lambda: self.kept.where(measured).withColumn("json", json))

    @property
    def current(self) -> DataFrame:
        return self._materialized("current", self._versions, partition_by="resource_type")

    def _versions(self) -> DataFrame:
        spans = version_spans(self.deliveries)
        people = version_spans(self.deliveries.where("resource_type = 'Patient'")).select(
            "patient_id", F.col("since").alias("_since"), F.col("until").alias("_until")
        )
        # least and greatest skip nulls, which stand for an open end.
        since, until = F.greatest("since", "_since"), F.least("until", "_until")
        return (
            spans.join(people, "patient_id")
            .where(until.isNull() | (since < until))
            .select(
                F.struct(F.col("patient_id").alias("patient"), F.col("_since").alias("since")).alias("patient_id"),
                "resource_type",
                F.struct(F.col("resource_id").alias("id"), since.alias("since"), until.alias("until")).alias("resource_id"),
                F.lit(None).cast("string").alias("bundle_id"),
                since.alias("received_at"),
                "json",
            )
        )


def _facts(versions: VersionsOverTime, mp: Period) -> DataFrame:
    """``(patient_id, fact, since, until)``: what each version says, while it counts."""
    woman = cervical.eligible(mp)
    people = versions.patient.select(
        "patient_id", "id", F.when(woman, F.lit("eligible")).when(woman.isNull(), F.lit("unclear")).otherwise(F.lit("ineligible")).alias("fact")
    )
    found = (
        ("visit", common.qualifying_encounters(versions, mp), "encounter_id"),
        ("excluded", common.hospice_care(versions, mp), "resource_id"),
        ("excluded", cervical.absence_of_cervix(versions, mp), "condition_id"),
        ("excluded", cervical.surgical_absence_of_cervix(versions, mp), "procedure_id"),
        ("screened", cervical.pap_within_3_years(versions, mp), "observation_id"),
    )
    single = [people] + [rows.select("patient_id", F.col(key).alias("id"), F.lit(fact).alias("fact")) for fact, rows, key in found]
    spans = reduce(DataFrame.unionByName, single).select(F.col("patient_id.patient").alias("patient_id"), "fact", "id.since", "id.until")
    # A pair counts while both of its tests do.
    since, until = F.greatest("observation_id.since", "hpv_id.since"), F.least("observation_id.until", "hpv_id.until")
    pairs = cervical.cotests(versions, mp).where(until.isNull() | (since < until))
    return spans.unionByName(
        pairs.select(F.col("patient_id.patient").alias("patient_id"), F.lit("screened").alias("fact"), since.alias("since"), until.alias("until"))
    )


def _state(count) -> dict:
    """The measure's populations by the number of spans that hold."""
    woman = F.when(count("eligible") > 0, F.lit(True)).when(count("ineligible") > 0, F.lit(False))
    return {
        "initial_population": woman & (count("visit") > 0),
        "denominator_exclusion": count("excluded") > 0,
        "numerator": count("screened") > 0,
    }


def cervical_status_history(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """One row per patient and longest span of time with the same screening result.

    ``valid_to`` is null in the row that still holds.  ``bundle_id`` is the patient's file that arrived at
    ``valid_from``, the greatest if several did; files of one instant take effect together.
    """
    versions = VersionsOverTime(store)
    steps = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))))
    moves = _facts(versions, mp).select("patient_id", "fact", steps.alias("s")).select("patient_id", "fact", "s.*").where("at is not null")
    files = versions.deliveries.where("resource_type = 'Patient'").select("patient_id", F.col("received_at").alias("at"), "bundle_id")
    by_fact = [F.coalesce(F.sum(F.when(F.col("fact") == f, F.col("step"))), F.lit(0)).alias(f) for f in FACTS]
    instants = moves.unionByName(files, allowMissingColumns=True).groupBy("patient_id", "at").agg(F.max("bundle_id").alias("bundle_id"), *by_fact)
    instants = instants.where(reduce(lambda a, b: a | b, [F.col(f) != 0 for f in FACTS])).withColumn("_month", F.trunc(F.col("at").cast("date"), "month"))

    # Counts are summed up over months, then within each, so that one patient's files spread over many tasks.
    month = ["patient_id", "_month"]
    earlier = Window.partitionBy("patient_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy(*month).agg(*[F.sum(f).alias(f) for f in FACTS]).select(
        *month, *[F.coalesce(F.sum(f).over(earlier), F.lit(0)).alias(f"_{f}") for f in FACTS]
    )
    so_far = Window.partitionBy(*month).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = instants.join(carried, month).select(
        "patient_id", "at", "bundle_id", *FACTS, *[(F.col(f"_{f}") + F.sum(f).over(so_far)).alias(f"_{f}") for f in FACTS]
    )

    now, before = _state(lambda f: F.col(f"_{f}")), _state(lambda f: F.col(f"_{f}") - F.col(f))
    people_before = reduce(lambda a, b: a + b, [F.col(f"_{f}") - F.col(f) for f in FACTS[:3]])
    changed = reduce(lambda a, b: a | b, [~now[c].eqNullSafe(before[c]) for c in now], people_before == 0)
    rows = counted.where(changed).select("patient_id", F.col("at").alias("valid_from"), "bundle_id", *[value.alias(c) for c, value in now.items()])
    valid_to = F.lead("valid_from").over(Window.partitionBy("patient_id").orderBy("valid_from"))
    return rows.select("patient_id", "valid_from", valid_to.alias("valid_to"), "bundle_id", *now)
