"""DuckDB reference SQL for the passenger queries."""

from tabfit.plans.catalog import PASSENGERS
from tabfit.plans.passengers.problems import PASSENGER_REQUEST_SCHEMA
from tabfit.plans.sql import (
    format_each,
    loaded_export_query,
    train_or_test,
    typed_fields,
    union_all,
)

SCHEMA_REPORT = union_all(
    """SELECT '{0}' AS column_name, {1} AS column_no,
              CASE typeof(first({0})) WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                   ELSE lower(typeof(first({0}))) END AS data_type,
              count({0}) < count(*) AS has_nulls
       FROM passengers""",
    PASSENGERS.types,
)

TEXT_PROFILE = union_all(
    """SELECT '{0}' AS column_name, count({0}) AS n, count(*) FILTER ({0} = '') AS n_empty,
              min({0}) AS min_value, max({0}) AS max_value
       FROM passengers""",
    PASSENGERS.text_columns,
)

ROW_LOSS = f"""
WITH nan_as_null AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM passengers),
counted AS (
    SELECT *, {format_each("({0} IS NULL)::INT", PASSENGERS.value_columns, " + ")} AS gaps
    FROM nan_as_null)
{union_all(
    '''SELECT '{0}' AS column_name, count(*) - count({0}) AS n_missing,
              count(*) FILTER ({0} IS NULL AND gaps = 1) AS n_only_missing,
              count(*) FILTER (gaps = 0) AS n_complete
       FROM counted''',
    PASSENGERS.value_columns,
)}
"""

COMPLETE_ROWS = """
SELECT passenger_id, survived AS label, pclass, sex, age, sibsp, parch, fare, cabin, embarked
FROM passengers
WHERE COLUMNS('^(survived|pclass|sex|sibsp|parch|embarked)$') IS NOT NULL
  AND NOT isnan(age) AND NOT isnan(fare)
"""

ONE_HOT = f"""
WITH kept AS (FROM passengers WHERE sex IS NOT NULL AND embarked IS NOT NULL),
{format_each(
    '''{0}_order AS (
        SELECT {0}, (row_number() OVER (ORDER BY count(*) DESC, {0}) - 1)::INT AS {0}_index,
               count(*) OVER () - 1 AS {0}_slots
        FROM kept GROUP BY {0})''',
    ("sex", "embarked"),
)}
SELECT passenger_id, sex_index, embarked_index,
       [(slot = sex_index)::DOUBLE FOR slot IN range(sex_slots)] AS sex_vec,
       [(slot = embarked_index)::DOUBLE FOR slot IN range(embarked_slots)] AS embarked_vec
FROM kept JOIN sex_order USING (sex) JOIN embarked_order USING (embarked)
"""

TICKET_INDEX = f"""
WITH assigned AS (SELECT *, {train_or_test("passenger_id")} AS split FROM passengers),
tickets AS (
    SELECT ticket, row_number() OVER (ORDER BY count(*) DESC, ticket) - 1 AS place
    FROM assigned WHERE split = 'train' AND ticket IS NOT NULL GROUP BY ticket)
SELECT passenger_id, split, coalesce(place, (SELECT count(*) FROM tickets)) AS ticket_index
FROM assigned LEFT JOIN tickets USING (ticket)
"""

REQUEST_TABLE = f"""
WITH requests AS (
    SELECT DISTINCT request_id, string_split(raw_line, ';') AS fields
    FROM score_requests WHERE model_name = 'passenger'),
typed (request_id, {", ".join(PASSENGER_REQUEST_SCHEMA.types)}) AS (
    SELECT request_id, {", ".join(typed_fields(PASSENGER_REQUEST_SCHEMA.types).values())} FROM requests)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
"""

LOADED_EXPORT = loaded_export_query(
    PASSENGERS.name, PASSENGERS.types, non_finite=["NaN"]
)
