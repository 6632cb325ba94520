"""Runnable jobs: each takes a Spark session and the folder holding the landing
extracts (``<folder>/<table>.parquet``) and returns the job's result frame.

Jobs that write tables put them in a warehouse under the session's
``stellata.warehouse.dir`` setting, else under ``spark.sql.warehouse.dir``,
in a fresh folder per call so that runs never overwrite each other.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stellata.operators.audit import probe_non_empty, table_counts
from stellata.operators.dimensions import stack_dimensions
from stellata.plans import calls as calls_plan
from stellata.plans import convictions as conv_plan
from stellata.plans import geography, opinions, overviews, plausibility, profiling, reports as rep_plan, survey, survey_odds, survey_release
from stellata.sources.extracts import LANDING_TABLES, Landing
from stellata.sources.scratch import shared_folder
from stellata.sources.warehouse import Warehouse


def _base_dir(spark: SparkSession) -> str:
    return (spark.conf.get("stellata.warehouse.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def open_landing(spark: SparkSession, folder: str) -> Landing:
    """Landing tables of ``folder``; fails at once when intermediate data would have no shared home."""
    shared_folder(spark)
    return Landing(spark, folder)


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    """A new warehouse folder and database prefix for one run."""
    tag = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S") + "_" + uuid.uuid4().hex[:8]
    return Warehouse(spark, f"{_base_dir(spark)}/run_{tag}", prefix=f"r{tag}_")


def now() -> datetime:
    return datetime.now(timezone.utc)


# ---------------------------------------------------------------- geography


def dim_region_whitelist(spark: SparkSession, folder: str) -> DataFrame:
    """Regions present in the calls extract under an official region name, keyed in name order."""
    lt = open_landing(spark, folder)
    return geography.region_dimension(lt["calls_extract"], lt["provinces"]).frame


def dim_province_region(spark: SparkSession, folder: str) -> DataFrame:
    """Every official province with its code and the key of its region, looked up by region name."""
    lt = open_landing(spark, folder)
    regions = geography.region_dimension(lt["calls_extract"], lt["provinces"])
    return geography.province_region_dimension(lt["provinces"], regions, now()).frame


def dim_macro_area(spark: SparkSession, folder: str) -> DataFrame:
    """The listed macro-areas present in the calls extract, with audit columns."""
    lt = open_landing(spark, folder)
    return geography.macro_area_dimension(lt["calls_extract"], now()).frame


# ---------------------------------------------------------------- calls


def calls_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Territory, sex, call-reason and year dimensions of the calls extract, stacked."""
    lt = open_landing(spark, folder)
    return stack_dimensions(calls_plan.calls_dimensions(lt["calls_extract"]))


def fact_victims(spark: SparkSession, folder: str) -> DataFrame:
    """Calls fact over every territorial level: four keys and the number of calls."""
    lt = open_landing(spark, folder)
    calls = lt["calls_extract"]
    return calls_plan.fact_victims(calls, calls_plan.calls_dimensions(calls))


def fact_calls_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Calls fact at region level only, with audit columns."""
    lt = open_landing(spark, folder)
    calls = lt["calls_extract"]
    regions = geography.region_dimension(calls, lt["provinces"])
    return calls_plan.fact_calls_by_region(calls, regions, calls_plan.calls_dimensions(calls), now())


# ---------------------------------------------------------------- reports


class _ReportsInputs:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        lt = open_landing(spark, folder)
        self.reports = lt["reports_extract"]
        calls = lt["calls_extract"]
        self.regions = geography.region_dimension(calls, lt["provinces"])
        self.provinces = geography.province_region_dimension(lt["provinces"], self.regions, now())
        self.rdims = rep_plan.reports_dimensions(self.reports)
        self.cdims = calls_plan.calls_dimensions(calls)

    def by_region(self, with_ids: bool = False) -> DataFrame:
        return rep_plan.fact_crime_reports_by_region(
            self.reports, self.rdims, self.cdims, self.provinces, self.regions, now(), with_ids
        )

    def stored(self, with_ids: bool = False) -> DataFrame:
        return rep_plan.fact_crime_reports(self.reports, self.rdims, self.cdims, self.provinces, with_ids)


def reports_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Age, indicator and offence dimensions of the police-report extract, stacked."""
    lt = open_landing(spark, folder)
    return stack_dimensions(rep_plan.reports_dimensions(lt["reports_extract"]))


def reports_detail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Police-report rows without any spelling of the sex subtotal, blank or missing sex."""
    return rep_plan.detail_rows(open_landing(spark, folder)["reports_extract"])


def territory_to_region(spark: SparkSession, folder: str) -> DataFrame:
    """Police-report rows with the key of their region, province names matched first."""
    lt = open_landing(spark, folder)
    regions = geography.region_dimension(lt["calls_extract"], lt["provinces"])
    provinces = geography.province_region_dimension(lt["provinces"], regions, now())
    return rep_plan.territory_to_region(lt["reports_extract"], provinces, regions)


def fact_crime_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Police-report fact of province rows, keyed to their region through the province mapping."""
    return _ReportsInputs(spark, folder).stored(with_ids=True)


def fact_crime_reports_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Region-level police-report fact with loose territory and sex matching and audit columns."""
    return _ReportsInputs(spark, folder).by_region(with_ids=True)


def reports_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows of the report extract beside the rows of the region-level fact."""
    inputs = _ReportsInputs(spark, folder)
    return rep_plan.count_reconciliation(inputs.reports, inputs.by_region())


def crime_reports_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 200 region-level report rows that the stored report fact lacks."""
    inputs = _ReportsInputs(spark, folder)
    return rep_plan.reports_missing_rows(inputs.by_region(), inputs.stored())


def fact_non_empty_probe(spark: SparkSession, folder: str) -> DataFrame:
    """One row when the region-level report fact holds any row."""
    return probe_non_empty(_ReportsInputs(spark, folder).by_region())


def reports_duplicate_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Report label combinations held by several rows, and how many values they carry."""
    return rep_plan.duplicate_cells(open_landing(spark, folder)["reports_extract"])


# ---------------------------------------------------------------- convictions


class _ConvictionInputs:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        lt = open_landing(spark, folder)
        self.spark = spark
        self.convictions = lt["convictions_extract"]
        self.calls = lt["calls_extract"]
        ts = now()
        dims = conv_plan.conviction_dimensions(self.convictions, ts)
        self.offences, self.sexes = dims["dim_tipo_reato"], dims["dim_sesso"]
        self.years = conv_plan.year_dimension(self.calls, self.convictions, ts)

    def national(self, with_ids: bool = False) -> DataFrame:
        return conv_plan.fact_convictions(
            self.convictions, geography.nation_seed(self.spark), self.offences, self.sexes, self.years, with_ids
        )


def dim_offence_type(spark: SparkSession, folder: str) -> DataFrame:
    """Offence types of the convictions extract, keyed in label order, with audit columns."""
    return conv_plan.offence_dimension(open_landing(spark, folder)["convictions_extract"], now()).frame


def dim_year_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Years of the calls and convictions extracts together, keyed in year order."""
    lt = open_landing(spark, folder)
    return conv_plan.year_dimension(lt["calls_extract"], lt["convictions_extract"], now()).frame


def dim_conviction_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Sexes of the convictions extract without the subtotal, with audit columns."""
    return conv_plan.sex_dimension(open_landing(spark, folder)["convictions_extract"], now()).frame


def dim_offender_age(spark: SparkSession, folder: str) -> DataFrame:
    """Offender ages of the convictions extract without the subtotal, with audit columns."""
    return conv_plan.offender_age_dimension(open_landing(spark, folder)["convictions_extract"], now()).frame


def fact_convictions(spark: SparkSession, folder: str) -> DataFrame:
    """Convictions fact for the country and abroad, without the sex subtotal."""
    return _ConvictionInputs(spark, folder).national(with_ids=True)


def fact_convictions_all_territories(spark: SparkSession, folder: str) -> DataFrame:
    """Convictions fact over every territory, without territory key or sex subtotal."""
    c = _ConvictionInputs(spark, folder)
    return conv_plan.fact_convictions_all_territories(c.convictions, c.offences, c.sexes, c.years)


def convictions_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the national convictions fact beside landing rows without the sex subtotal."""
    c = _ConvictionInputs(spark, folder)
    return conv_plan.count_reconciliation(c.national(), c.convictions)


def national_convictions_control_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of all convictions recorded for the whole country."""
    return conv_plan.national_control_total(open_landing(spark, folder)["convictions_extract"])


def convictions_summary_by_offence(spark: SparkSession, folder: str) -> DataFrame:
    """The summary, stored split by offence type in a fresh warehouse and read back."""
    from stellata.plans import builds

    lt = open_landing(spark, folder)
    wh = fresh_warehouse(spark)
    return builds.store_conviction_summary(wh, lt["convictions_extract"])


# ---------------------------------------------------------------- opinions


def _opinion_extracts(lt: Landing) -> dict[str, DataFrame]:
    names = {f.extract for f in opinions.OPINION_FACTS}
    return {n: lt[n] for n in names}


def opinion_shared_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The four dimensions shared by the opinion facts, from the stereotype extract."""
    lt = open_landing(spark, folder)
    return stack_dimensions(opinions.shared_dimensions(lt["stereotype_acceptance"]))


def opinion_header_conform(spark: SparkSession, folder: str) -> DataFrame:
    """The causes extract under the column names shared by all opinion extracts."""
    return opinions.conform_causes(open_landing(spark, folder)["violence_causes"])


def _opinion_fact(spark: SparkSession, folder: str, name: str) -> DataFrame:
    lt = open_landing(spark, folder)
    dims = opinions.shared_dimensions(lt["stereotype_acceptance"])
    return opinions.build_opinion_fact(opinions.FACTS_BY_NAME[name], _opinion_extracts(lt), dims)


def fact_stereotype_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Fact of agreement with gender-role stereotypes."""
    return _opinion_fact(spark, folder, "fact_stereotype_acceptance")


def fact_partner_violence_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Fact of how acceptable behaviours in a couple are judged."""
    return _opinion_fact(spark, folder, "fact_partner_violence_acceptance")


def fact_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Fact of the advice people would give to a woman in a violent relationship."""
    return _opinion_fact(spark, folder, "fact_advice")


def fact_perceived_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Fact of the perceived causes of violence in a couple."""
    return _opinion_fact(spark, folder, "fact_perceived_causes")


def fact_traditional_role_opinions(spark: SparkSession, folder: str) -> DataFrame:
    """Fact of agreement with traditional gender-role statements."""
    return _opinion_fact(spark, folder, "fact_traditional_role_opinions")


def fact_sexual_violence_opinions(spark: SparkSession, folder: str) -> DataFrame:
    """Fact of agreement with statements about sexual violence."""
    return _opinion_fact(spark, folder, "fact_sexual_violence_opinions")


def fact_perceived_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Fact of how widespread people think violence in a couple is."""
    return _opinion_fact(spark, folder, "fact_perceived_prevalence")


def opinion_fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the seven opinion facts that are missing from the shared dimensions."""
    lt = open_landing(spark, folder)
    dims = opinions.shared_dimensions(lt["stereotype_acceptance"])
    extracts = _opinion_extracts(lt)
    facts = {f.table: opinions.build_opinion_fact(f, extracts, dims, with_ids=False) for f in opinions.OPINION_FACTS}
    return opinions.orphan_keys(facts, dims)


def opinion_shift_between_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """How each opinion share changed from one survey year to the next."""
    lt = open_landing(spark, folder)
    return opinions.shifts_between_surveys({name: lt[name] for name in opinions.SURVEYED})


# ---------------------------------------------------------------- survey


def _survey_inputs(spark: SparkSession, folder: str) -> tuple[Landing, int]:
    lt = open_landing(spark, folder)
    return lt, lt["provinces"].count()


def survey_answer_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The six single-choice answer dimensions, raw distinct answers keyed in label order."""
    lt = open_landing(spark, folder)
    return stack_dimensions(survey.answer_dimensions(lt["survey_responses"]))


def _dim(spark: SparkSession, folder: str, name: str) -> DataFrame:
    responses = open_landing(spark, folder)["survey_responses"]
    if name in survey.DEFAULTED:
        return survey.defaulted_dimensions(responses)[name].frame
    return survey.multi_select_dimensions(responses)[name].frame


def dim_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure dimension: trimmed answers with blanks merged into one label."""
    return _dim(spark, folder, "dim_durata_lavoro_in_azienda")


def dim_policy_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Anti-discrimination policy dimension: trimmed answers with blanks merged."""
    return _dim(spark, folder, "dim_presenza_regolamenti_antidiscriminazione")


def dim_discrimination_types(spark: SparkSession, folder: str) -> DataFrame:
    """One member per distinct discrimination type named in the multi-select answer."""
    return _dim(spark, folder, "dim_tipo_discriminazione")


def dim_violence_types(spark: SparkSession, folder: str) -> DataFrame:
    """One member per distinct violence type named in the multi-select answer."""
    return _dim(spark, folder, "dim_tipo_violenza")


def place_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Both place answers, folded and checked against official names, then codes."""
    lt, rows = _survey_inputs(spark, folder)
    return survey.place_validation(lt["survey_responses"], lt["provinces"], rows)


def _province_dim(lt: Landing, rows: int):
    validated = survey.place_validation(lt["survey_responses"], lt["provinces"], rows)
    return validated, survey.province_dimension(validated, lt["place_corrections"])


def dim_survey_province(spark: SparkSession, folder: str) -> DataFrame:
    """Valid province names and corrected invalid ones, keyed in name order, plus -1."""
    lt, rows = _survey_inputs(spark, folder)
    return _province_dim(lt, rows)[1].frame


def place_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """One message per invalid place value that no hand correction fixes."""
    lt, rows = _survey_inputs(spark, folder)
    validated = survey.place_validation(lt["survey_responses"], lt["provinces"], rows)
    return survey.place_rejects(validated, lt["place_corrections"])


def survey_code_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Responses with trimmed places and codes replaced by names, each distinct row once."""
    lt, rows = _survey_inputs(spark, folder)
    return survey.code_expansion(lt["survey_responses"], lt["provinces"], rows)


def survey_place_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Province key of every cleansed place answer: direct, through a correction, else -1."""
    lt, rows = _survey_inputs(spark, folder)
    cleansed = survey.code_expansion(lt["survey_responses"], lt["provinces"], rows)
    return survey.place_keys(cleansed, _province_dim(lt, rows)[1], lt["place_corrections"])


def response_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed responses with ids 1..n in the order of all their columns."""
    lt, rows = _survey_inputs(spark, folder)
    return survey.response_row_ids(survey.expanded_places(lt["survey_responses"], lt["provinces"], rows))


def _star(spark: SparkSession, folder: str, fact_ids: bool = True) -> survey.SurveyStar:
    lt, rows = _survey_inputs(spark, folder)
    return survey.build_survey(lt["survey_responses"], lt["provinces"], rows, lt["place_corrections"], fact_ids)


def fact_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Factless survey fact: one row per cleansed response with its 12 answer keys."""
    return _star(spark, folder).fact


def survey_fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Survey fact keys missing from the dimensions they were looked up in."""
    star = _star(spark, folder, fact_ids=False)
    return survey.fact_orphan_keys(star.fact, star.dims)


def dims_with_unknown_member(spark: SparkSession, folder: str) -> DataFrame:
    """All survey dimensions, each with a -1 member."""
    lt, rows = _survey_inputs(spark, folder)
    dims = survey.survey_dimensions(lt["survey_responses"])
    dims[survey.PROVINCE_DIMENSION] = _province_dim(lt, rows)[1]
    return stack_dimensions(survey.with_unknown_members(dims))


def dimension_label_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Survey dimension members whose labels differ only in case or outer spaces."""
    return survey.label_collisions(dims_with_unknown_member(spark, folder))


def corrections_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Hand corrections whose lower-cased original occurs more than once."""
    return survey.corrections_conflicts(open_landing(spark, folder)["place_corrections"])


def multiselect_answer_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge from each raw multi-select answer to the keys of its tokens."""
    responses = open_landing(spark, folder)["survey_responses"]
    return survey.multiselect_answer_tokens(responses, survey.multi_select_dimensions(responses))


def place_correction_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The official provinces nearest to each rejected place answer, for a person to choose from."""
    lt, rows = _survey_inputs(spark, folder)
    return survey.correction_suggestions(lt["survey_responses"], lt["provinces"], rows, lt["place_corrections"])


def survey_types_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that name each type of discrimination and violence, by gender."""
    lt, rows = _survey_inputs(spark, folder)
    return survey.types_by_gender(survey.code_expansion(lt["survey_responses"], lt["provinces"], rows))


def survey_incident_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Which circumstances go with more or less discrimination and violence, the others held equal."""
    lt, rows = _survey_inputs(spark, folder)
    return survey_odds.incident_odds(survey.code_expansion(lt["survey_responses"], lt["provinces"], rows))


def survey_public_release(spark: SparkSession, folder: str) -> DataFrame:
    """Questionnaire answers for public use, without small groups of respondents."""
    lt, rows = _survey_inputs(spark, folder)
    cleansed = survey.code_expansion(lt["survey_responses"], lt["provinces"], rows)
    return survey_release.public_release(cleansed, lt["provinces"], lt["place_corrections"])


# ---------------------------------------------------------------- overviews


def territory_year_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Helpline calls, police reports and convictions side by side per territory and year."""
    lt = open_landing(spark, folder)
    return overviews.territory_years(lt["calls_extract"], lt["reports_extract"], lt["convictions_extract"])


def figures_above_their_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of the statistical extracts that exceed a subtotal or a territory which contains them."""
    lt = open_landing(spark, folder)
    return plausibility.figures_above_totals(lt["calls_extract"], lt["reports_extract"], lt["convictions_extract"], lt["provinces"])


# ---------------------------------------------------------------- profiling


def landing_table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of all landing tables in one row."""
    lt = open_landing(spark, folder)
    return table_counts(spark, {t: lt[t] for t in LANDING_TABLES})


def extract_member_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of every text column of the statistical extracts, with its rows."""
    lt = open_landing(spark, folder)
    return profiling.member_profile({t: lt[t] for t in ("calls_extract", "reports_extract", "convictions_extract")})


def answer_member_count_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct answers per questionnaire column."""
    return profiling.distinct_estimates(open_landing(spark, folder)["survey_responses"])


def fact_build_row_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Landing, kept and dropped rows of every strict fact build."""
    return profiling.fact_row_loss(open_landing(spark, folder))


# ---------------------------------------------------------------- builds


def _build(spark: SparkSession, folder: str, job: str) -> DataFrame:
    from stellata.plans import builds

    lt = open_landing(spark, folder)
    return getattr(builds, job)(fresh_warehouse(spark), lt, now())


def geography_seed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nation seed, region dimension and province hierarchy."""
    return _build(spark, folder, "geography_seed_load")


def calls_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calls star: dimensions, both calls facts, nation and region lookups."""
    return _build(spark, folder, "calls_star_build")


def crime_reports_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the police-report star and its reconciliation tables."""
    return _build(spark, folder, "crime_reports_star_build")


def convictions_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the convictions star, the per-offence summary and the count check."""
    return _build(spark, folder, "convictions_star_build")


def stereotype_constellation_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the opinion layer: four shared dimensions and seven facts, checked."""
    return _build(spark, folder, "stereotype_constellation_build")


def survey_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the checked survey star, keeping the hand corrections table."""
    return _build(spark, folder, "survey_star_build")


def warehouse_refresh_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh every subject in order and report the tables written."""
    return _build(spark, folder, "warehouse_refresh")


def statistics_stars_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of the geography, calls, reports and convictions tables break each of their keys."""
    return _build(spark, folder, "statistics_key_check")


def extract_landing_import(spark: SparkSession, folder: str) -> DataFrame:
    """Load every extract into the landing layer with its declared schema."""
    from stellata.plans import builds

    open_landing(spark, folder)
    return builds.extract_landing_import(fresh_warehouse(spark), spark, folder)




# ---------------------------------------------------------------- survey reporting


def survey_province_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Survey province members with the region and macro-area of their official name."""
    lt, rows = _survey_inputs(spark, folder)
    return survey.province_regions(_province_dim(lt, rows)[1], lt["provinces"], rows)


def survey_witness_by_macro_area(spark: SparkSession, folder: str) -> DataFrame:
    """Survey star rows per home macro-area and violence-witness answer."""
    lt, rows = _survey_inputs(spark, folder)
    star = survey.build_survey(lt["survey_responses"], lt["provinces"], rows, lt["place_corrections"], fact_ids=False)
    return survey.witness_by_macro_area(star.fact, survey.with_unknown_members(star.dims), lt["provinces"], rows)
