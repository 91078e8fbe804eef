"""Catalog of input tables and their schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.sources.datasets import Dataset
from tabfit.sources.lines import LINE_TYPES

BANK_CONTACTS = Dataset(
    "bank_contacts",
    {
        "contact_id": "bigint",
        "branch_id": "bigint",
        "age": "int",
        "job": "string",
        "marital": "string",
        "education": "string",
        "in_default": "boolean",
        "balance": "int",
        "housing": "boolean",
        "loan": "boolean",
        "contact": "string",
        "contact_day": "int",
        "contact_month": "string",
        "duration": "int",
        "campaign": "int",
        "pdays": "int",
        "previous": "int",
        "poutcome": "string",
        "y": "int",
    },
    aliases={"default": "in_default", "day": "contact_day", "month": "contact_month"},
)

PASSENGERS = Dataset(
    "passengers",
    {
        "passenger_id": "bigint",
        "survived": "int",
        "pclass": "int",
        "full_name": "string",
        "sex": "string",
        "age": "double",
        "sibsp": "int",
        "parch": "int",
        "ticket": "string",
        "fare": "double",
        "cabin": "string",
        "embarked": "string",
    },
    aliases={"passengerid": "passenger_id", "name": "full_name"},
)

HOUSING_TRACTS = Dataset(
    "housing_tracts",
    {
        "tract_id": "bigint",
        "crim": "double",
        "zn": "double",
        "indus": "double",
        "chas": "int",
        "nox": "double",
        "rm": "double",
        "age": "double",
        "dis": "double",
        "rad": "double",
        "tax": "double",
        "ptratio": "double",
        "area_index": "double",
        "lstat": "double",
        "medv": "double",
    },
)

HOME_PRICES = Dataset(
    "home_prices",
    {
        "listing_id": "bigint",
        "avg_area_income": "double",
        "avg_area_house_age": "double",
        "avg_area_rooms": "double",
        "avg_area_bedrooms": "double",
        "area_population": "double",
        "price": "double",
    },
    aliases={
        "avg_area_number_of_rooms": "avg_area_rooms",
        "avg_area_number_of_bedrooms": "avg_area_bedrooms",
    },
)

SHOP_MEMBERS = Dataset(
    "shop_members",
    {
        "member_id": "bigint",
        "avg_session_length": "double",
        "time_on_app": "double",
        "time_on_website": "double",
        "length_of_membership": "double",
        "yearly_amount_spent": "double",
    },
)

# Each tissue sample trait has three measurements: mean, error and worst value.
_CELL_TRAITS = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
CELL_MEASUREMENTS = tuple(
    template.format(trait)
    for template in ("mean_{}", "{}_error", "worst_{}")
    for trait in _CELL_TRAITS
)
CELL_SAMPLES = Dataset(
    "cell_samples",
    {"sample_id": "bigint", **dict.fromkeys(CELL_MEASUREMENTS, "double")},
)

TYPED_DATASETS = (
    BANK_CONTACTS,
    PASSENGERS,
    HOUSING_TRACTS,
    HOME_PRICES,
    SHOP_MEMBERS,
    CELL_SAMPLES,
)

EMBEDDINGS = Dataset(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)

CELL_LINES = Dataset("cell_lines", LINE_TYPES)
FINDOC_LINES = Dataset("findoc_lines", LINE_TYPES)
EXPORT_LINES = Dataset("export_lines", {**LINE_TYPES, "dataset": "string"})
SPARSE_LINES = Dataset("sparse_lines", {"line_id": "bigint", "raw_line": "string"})

SCORE_REQUESTS = Dataset(
    "score_requests",
    {
        "request_id": "bigint",
        "session_id": "bigint",
        "sent_at": "timestamp_ntz",
        "model_name": "string",
        "raw_line": "string",
    },
)


def filter_export_lines(export_lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the export lines that belong to ``dataset``."""
    return export_lines.filter(F.col("dataset") == dataset.name).drop("dataset")
