"""Population summaries, and results as text lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewright.period import DEFAULT_PERIOD, Period
from carewright.plans import cervical, common, frailty, hospitalization, statin
from carewright.results import ResultTables
from carewright.storage import write_once
from carewright.store import ClinicalStore


def _summary(df: DataFrame, measure: str, den: str, with_exceptions: bool, by: list[str]) -> DataFrame:
    """Counts and rate of the rows of a measure, for each value of the columns ``by``."""
    d = F.coalesce(F.col(den), F.lit(False))
    x = d & F.coalesce(F.col("denominator_exclusion"), F.lit(False))
    kept = d & ~x
    n = kept & F.coalesce(F.col("numerator"), F.lit(False))
    e = (kept & ~n & F.coalesce(F.col("denominator_exception"), F.lit(False))) if with_exceptions else F.lit(False)
    agg = df.select(*by, d.alias("d"), x.alias("x"), n.alias("n"), e.alias("e")).groupBy(*by).agg(
        F.count_if("d").alias("denominator"),
        F.count_if("x").alias("exclusions"),
        F.count_if("n").alias("numerator"),
        F.count_if("e").alias("exceptions"),
    )
    base = F.col("denominator") - F.col("exclusions") - F.col("exceptions")
    return agg.select(
        F.lit(measure).alias("measure"),
        *by,
        "denominator",
        "exclusions",
        "numerator",
        "exceptions",
        F.when(base != 0, F.col("numerator") / base).cast("double").alias("rate"),
    )


def _both(cervical_rows: DataFrame, statin_rows: DataFrame, by: list[str]) -> DataFrame:
    return _summary(cervical_rows, "cervical", "initial_population", False, by).unionByName(
        _summary(statin_rows, "statin", "denominator", True, by)
    )


def summary_by_sex(cervical_rows: DataFrame, statin_rows: DataFrame) -> DataFrame:
    """Counts and performance rate per measure and sex stratum, nesting applied: numerator only
    among non-excluded denominator members, exceptions only outside the numerator."""
    strata = F.explode(F.array(F.coalesce("sde_sex", F.lit("unknown")), F.lit("all"))).alias("stratum")
    return _both(cervical_rows.select("*", strata), statin_rows.select("*", strata), ["stratum"])


def measure_summary(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    return summary_by_sex(cervical.cervical_flags(store, mp), statin.statin_discharge(store, mp))


def measure_summary_by_race(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Counts and rate of each measure in every race and ethnicity that a patient states.

    A patient with several counts in each, one with none as ``unknown``.
    """
    code = F.concat(F.coalesce("system", F.lit("")), F.lit("|"), F.coalesce("code", F.lit(""))).alias("stratum")
    stated = common.sde_race(store).select("patient_id", F.lit("race").alias("dimension"), code).unionByName(
        common.sde_ethnicity(store).select("patient_id", F.lit("ethnicity").alias("dimension"), code)
    )
    both = F.explode(F.array(F.lit("race"), F.lit("ethnicity"))).alias("dimension")
    strata = write_once(
        store.patient.select("patient_id", both)
        .join(stated.distinct(), ["patient_id", "dimension"], "left")
        .select("patient_id", "dimension", F.coalesce("stratum", F.lit("unknown")).alias("stratum")),
        "strata",
    )
    rows = [cervical.cervical_flags(store, mp), statin.statin_discharge(store, mp)]
    return _both(*[r.join(strata, "patient_id") for r in rows], ["dimension", "stratum"])


def publish_measure_results(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    """Evaluate all measures and replace their result tables together; returns the rows of each.

    Later jobs open them by name: ``ResultTables(spark, "measures").table("cervical_screening")``.
    """
    results = ResultTables(store.spark, "measures")
    with results.replaced() as new:
        screened = new.write("cervical_screening", cervical.cervical_screening(store, mp))
        treated = new.write("statin_discharge", statin.statin_discharge(store, mp))
        new.write("frailty_exclusion", frailty.frailty_exclusion(store, mp))
        new.write("vte_icu_windows", hospitalization.vte_icu_windows(store))
        new.write("measure_summary", summary_by_sex(screened, treated))
    names = ("cervical_screening", "statin_discharge", "frailty_exclusion", "vte_icu_windows", "measure_summary")
    counts = [results.table(name).agg(F.lit(name).alias("result_name"), F.count("*").alias("row_count")) for name in names]
    return reduce(DataFrame.unionByName, counts)


# Definition names of the cervical screening library, in library order, with their columns.
RESULT_LINES = (
    ("SDE Ethnicity", "sde_ethnicity", "codes"),
    ("SDE Payer", "sde_payer", "codes"),
    ("SDE Race", "sde_race", "codes"),
    ("SDE Sex", "sde_sex", "scalar"),
    ("Numerator", "numerator", "scalar"),
    ("Denominator", "denominator", "scalar"),
    ("Pap Test with Results", "pap_with_results", "Observation"),
    ("Pap Test Within 3 Years", "pap_within_3_years", "Observation"),
    ("PapTest Within 5 Years", "pap_within_5_years", "Observation"),
    ("Pap Test With HPV Within 5 Years", "pap_with_hpv_within_5_years", "Observation"),
    ("Denominator Exclusion", "denominator_exclusion", "scalar"),
    ("Absence of Cervix", "absence_of_cervix", "Condition"),
    ("Surgical Absence of Cervix", "surgical_absence_of_cervix", "Procedure"),
    ("Initial Population", "initial_population", "scalar"),
)


def render_measure_results(store: ClinicalStore, mp: Period = DEFAULT_PERIOD) -> DataFrame:
    return render_results(store, write_once(cervical.cervical_screening(store, mp), "cervical-screening"))


def render_results(store: ClinicalStore, res: DataFrame) -> DataFrame:
    """``Name: value`` lines for each row of ``cervical_screening``: booleans as true/false, null as null,
    lists in brackets in id order, resources as their JSON."""
    resource_cols = [(col, how) for _, col, how in RESULT_LINES if how not in ("codes", "scalar")]
    # The ids of all lists find their resources in one join keyed by patient.
    listed = reduce(
        DataFrame.unionByName,
        [res.select("patient_id", F.lit(col).alias("list"), F.lit(rtype).alias("resource_type"), F.posexplode(col).alias("i", "resource_id")) for col, rtype in resource_cols],
    )
    texts = store.current.select("patient_id", "resource_type", "resource_id", "json")
    rendered = (
        listed.join(texts, ["patient_id", "resource_type", "resource_id"], "left")
        .groupBy("patient_id")
        .agg(*[F.array_sort(F.collect_list(F.when(F.col("list") == c, F.struct("i", "json")))).alias(f"_{c}") for c, _ in resource_cols])
    )
    out = res.join(rendered, "patient_id", "left")

    def value(col: str, how: str):
        if how == "scalar":
            return F.coalesce(F.col(col).cast("string"), F.lit("null"))
        if how == "codes":
            return F.concat(F.lit("["), F.array_join(F.col(col), ", "), F.lit("]"))
        items = F.transform(F.coalesce(F.col(f"_{col}"), F.array()), lambda x: F.coalesce(x["json"], F.lit("null")))
        return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))

    lines = [F.concat(F.lit(f"{name}: "), value(col, how), F.lit("\n")) for name, col, how in RESULT_LINES]
    return out.select(
        "patient_id",
        F.concat(*lines).alias("text"),
        F.lit(len(RESULT_LINES)).alias("line_count"),
        F.concat(F.lit("Numerator: "), F.coalesce(F.col("numerator").cast("string"), F.lit("null"))).alias("numerator_line"),
    )


def write_text_results(rendered: DataFrame, path: str) -> None:
    """Write rendered results as text files to a new folder, one block per patient."""
    rendered.select("text").write.text(path)
