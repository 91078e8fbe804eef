"""The home value regression problem and its scoring request schema."""

from tabfit.models.problem import Problem
from tabfit.operators.encoding import FeatureColumns
from tabfit.plans.catalog import HOUSING_TRACTS
from tabfit.sources.forms import RequestSchema

# The 13 features in table order: every column between the id and the label.
FEATURES = FeatureColumns(numeric=HOUSING_TRACTS.value_columns[:-1])
HOME_VALUE_PROBLEM = Problem(key="tract_id", label="medv", features=FEATURES)

HOUSING_REQUEST_SCHEMA = RequestSchema(
    "housing", HOUSING_TRACTS.types_of(FEATURES.numeric)
)
