"""Dataset definitions: schemas, keys, data quality rules and source files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintagelake.functions.times import utc_date_sql
from vintagelake.operators.curation import Dataset, Field
from vintagelake.operators.history import HistorySpec
from vintagelake.operators.quality import WARN, Rule, not_null

QUARTERS = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_AVERAGE = "Q05"

FIRST_PLAUSIBLE_YEAR = 1900
# Maximum number of years an observation may be ahead of its snapshot year.
PLAUSIBLE_YEARS_AHEAD = 2

SERIES_KEY = ("series_id",)
OBSERVATION_KEY = (*SERIES_KEY, "year", "period")

_SERIES_PREFIX_RULE = Rule(
    "series_id_looks_like_pr", "startswith(series_id, 'PR')", WARN
)

OBSERVATIONS = Dataset(
    "observations",
    fields=(
        Field("series_id"),
        Field("year", "int"),
        Field("period", "upper"),
        Field("value", "double"),
        Field("footnote_codes"),
    ),
    keys=OBSERVATION_KEY,
    rules=(
        *not_null(*OBSERVATION_KEY),
        Rule("value_is_numeric", "value IS NOT NULL"),
        _SERIES_PREFIX_RULE,
        Rule(
            "year_in_plausible_range",
            f"year BETWEEN {FIRST_PLAUSIBLE_YEAR} "
            f"AND year({utc_date_sql('snapshot_ts')}) + {PLAUSIBLE_YEARS_AHEAD}",
            WARN,
        ),
        Rule("period_code_well_formed", r"period RLIKE r'\AQ[0-9]{2}\z'", WARN),
    ),
    scope=("snapshot_ts",),
)

OBSERVATION_HISTORY = HistorySpec(
    OBSERVATION_KEY, ("value", "footnote_codes"), "snapshot_ts", together=SERIES_KEY
)

SERIES = Dataset(
    "series",
    fields=(
        Field("series_id"),
        Field("sector_code"),
        Field("class_code"),
        Field("measure_code"),
        Field("duration_code"),
        Field("seasonal_code", source="seasonal"),
        Field("base_year", "int"),
        Field("footnote_codes"),
        Field("begin_year", "int"),
        Field("begin_period", "upper"),
        Field("end_year", "int"),
        Field("end_period", "upper"),
    ),
    keys=("series_id",),
    rules=(*not_null("series_id", "sector_code", "measure_code"), _SERIES_PREFIX_RULE),
)

PERIODS = Dataset(
    "period",
    fields=(Field("period", "upper"), Field("period_abbr"), Field("period_name")),
    keys=("period",),
    rules=(
        *not_null("period", "period_name"),
        Rule("period_code_well_formed", r"period RLIKE r'\A[A-Z][0-9]{2}\z'", WARN),
    ),
)

POPULATION = Dataset(
    "population",
    fields=(
        Field("nation"),
        Field("nation_id"),
        Field("year", "int"),
        Field("population", "bigint"),
    ),
    keys=("nation", "year"),
    rules=(
        *not_null("nation", "year", "population"),
        Rule("population_positive", "population > 0"),
    ),
    prefer=("population",),
)

# Maps each of the six code lists to the description column in its source file.
CODE_TEXT_COLUMNS = {
    "footnote": "footnote_text",
    "sector": "sector_name",
    "measure": "measure_text",
    "class": "class_text",
    "duration": "duration_text",
    "seasonal": "seasonal_text",
}

CODE_LISTS = {
    name: Dataset(
        name,
        fields=(Field(f"{name}_code"), Field(text_column)),
        keys=(f"{name}_code",),
        rules=not_null(f"{name}_code"),
    )
    for name, text_column in CODE_TEXT_COLUMNS.items()
}

# The union of all code lists.
CODES = Dataset(
    "codes",
    fields=(Field("code"), Field("code_text")),
    keys=("code",),
    rules=not_null("code"),
    scope=("code_list",),
)

# Published source files for the datasets, followed by the free-text files.
OBSERVATIONS_FILE = "pr.data.1.AllData"
SERIES_FILE = "pr.series"
MODELLED_FILES = {
    OBSERVATIONS_FILE: OBSERVATIONS,
    SERIES_FILE: SERIES,
    "pr.period": PERIODS,
    **{f"pr.{name}": dataset for name, dataset in CODE_LISTS.items()},
}
FREE_TEXT_FILES = ("pr.contacts", "pr.txt")


def silver_datasets(run_year: int) -> dict[str, Dataset]:
    """Return the ten silver datasets by name. Population years after ``run_year + 1`` warn."""
    year_condition = f"year BETWEEN {FIRST_PLAUSIBLE_YEAR} AND {run_year + 1}"
    rules = (*POPULATION.rules, Rule("year_in_plausible_range", year_condition, WARN))
    datasets = (*MODELLED_FILES.values(), replace(POPULATION, rules=rules))
    return {dataset.name: dataset for dataset in datasets}


def is_tabular_object() -> Column:
    """Return whether ``source_object`` is a delimited file rather than free text or a JSON feed."""
    name = F.col("source_object")
    return ~name.isin(*FREE_TEXT_FILES) & ~name.endswith(".json")


def is_observation_file() -> Column:
    """Return whether ``source_object`` is an observation data file."""
    return F.col("source_object").startswith("pr.data.")


def is_quarterly() -> Column:
    """Return whether ``period`` is a quarter rather than the annual average or an unknown code."""
    return F.col("period").isin(*QUARTERS)


def quarter_index() -> Column:
    """Return quarters since year 0 for a quarterly row, so Q04 and the next Q01 are consecutive."""
    quarter = F.array_position(F.lit(list(QUARTERS)), F.col("period")) - 1
    return F.col("year").cast("long") * len(QUARTERS) + quarter
