"""Read all inbox files of the same kind into a single typed DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyflow.functions.text import calendar_date, parse_long
from tallyflow.plans.inbox.validation import IS_USABLE, with_validation_verdicts
from tallyflow.plans.population.inputs import drop_missing_continent
from tallyflow.sources.raw_files import good_lines
from tallyflow.sources.tables import read_table
from tallyflow.vocabulary import LOCATIONS_FILE, LOCATIONS_HEADERS

_OPTIONAL_LOCATION_HEADERS = {
    "code": "location_code",
    "inhabitants": "inhabitants",
    "updated": "updated_on",
}


def locations_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid locations files, resolving columns by name and dropping rows without a continent."""
    lines = read_table(spark, data_dir, "inbound_lines")
    location_files = read_table(spark, data_dir, "inbound_files").filter(
        col("file_name") == LOCATIONS_FILE
    )
    valid_files = (
        with_validation_verdicts(location_files, lines)
        .filter(IS_USABLE)
        .select("file_id", "run_id", "header")
    )
    column_mapping = LOCATIONS_HEADERS | _OPTIONAL_LOCATION_HEADERS
    typed_columns = {
        "inhabitants": parse_long(col("inhabitants")),
        "updated_on": calendar_date(col("updated_on")),
    }
    locations = drop_missing_continent(good_lines(valid_files, lines, column_mapping))
    return locations.withColumns(typed_columns).select(
        "file_id", "run_id", "line_no", *column_mapping.values()
    )
