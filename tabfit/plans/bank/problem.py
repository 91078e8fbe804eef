"""Problem definition and scoring request schemas for subscription prediction."""

from tabfit.models.problem import Problem
from tabfit.operators.encoding import FeatureColumns
from tabfit.plans.catalog import BANK_CONTACTS
from tabfit.sources.forms import RequestSchema

# The 16 features in schema order: all columns except the two leading IDs and the trailing label.
FEATURE_COLUMNS = tuple(BANK_CONTACTS.types)[2:-1]

FEATURES = FeatureColumns(
    categorical=tuple(
        name for name in FEATURE_COLUMNS if BANK_CONTACTS.types[name] == "string"
    ),
    numeric=tuple(
        name for name in FEATURE_COLUMNS if BANK_CONTACTS.types[name] != "string"
    ),
)
SUBSCRIPTION_PROBLEM = Problem(
    key="contact_id", label="y", features=FEATURES, classes=(0, 1)
)

FULL_REQUEST_SCHEMA = RequestSchema(
    "bank", BANK_CONTACTS.types_of(FEATURE_COLUMNS), too_short_status="missing_fields"
)

SHORT_REQUEST_SCHEMA = RequestSchema(
    "bank", BANK_CONTACTS.types_of(("age", "job", "education", "marital"))
)
SHORT_FEATURES = FeatureColumns(
    categorical=("job", "education", "marital"), numeric=("age",)
)
