"""The survival, travel class and fare problems, and the passenger scoring request schema."""

from dataclasses import replace

from tabfit.models.problem import Problem
from tabfit.operators.encoding import FeatureColumns
from tabfit.sources.forms import RequestSchema

SURVIVAL_PROBLEM = Problem(
    key="passenger_id",
    label="survived",
    features=FeatureColumns(
        ("sex", "embarked"), ("pclass", "age", "sibsp", "parch", "fare")
    ),
    classes=(0, 1),
)
# The same problem on complete cases only. Requiring a cabin alone drops over half the rows.
COMPLETE_CASE_SURVIVAL_PROBLEM = replace(
    SURVIVAL_PROBLEM, also_required=("full_name", "ticket", "cabin")
)

TRAVEL_CLASS_PROBLEM = Problem(
    key="passenger_id",
    label="pclass",
    features=FeatureColumns(("sex", "embarked"), ("age", "sibsp", "parch", "fare")),
    classes=(1, 2, 3),
)

FARE_PROBLEM = Problem(
    key="passenger_id",
    label="fare",
    features=FeatureColumns(("pclass", "sex", "embarked"), ("age", "sibsp", "parch")),
)
# The same problem with an additional one-hot feature per cabin.
FARE_BY_CABIN_PROBLEM = replace(
    FARE_PROBLEM,
    features=replace(
        FARE_PROBLEM.features, categorical=("cabin", *FARE_PROBLEM.features.categorical)
    ),
)

PASSENGER_REQUEST_SCHEMA = RequestSchema(
    "passenger",
    {
        "pclass": "int",
        "sex": "string",
        "age": "int",
        "sibsp": "int",
        "parch": "int",
        "fare": "double",
        "embarked": "string",
    },
)
