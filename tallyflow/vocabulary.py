"""Categories, file names and CSV headers shared by all jobs."""

# Allowed values for person attributes, in report order.
STATUSES = ("Affected", "Dead", "Recovered")
BRANDS = ("Covaxin", "Covishield", "Sputnik")
DOSES = ("0", "1", "2")
GENDERS = ("FEMALE", "MALE")
NOT_VACCINATED, VACCINATED = VACCINE_STATUSES = ("Not Vaccinated", "Vaccinated")
MIN_AGE, MAX_AGE = 5, 85
AGES = tuple(str(age) for age in range(MIN_AGE, MAX_AGE + 1))

# The fraction of (location, name) pairs sampled into the population, and the default random seed.
POPULATION_FRACTION = 0.2
DEFAULT_SEED = 42

# The count columns of a country report.
STATUS_COUNTS = ("affected", "dead", "recovered")
VACCINATION_COUNTS = ("not_vaccinated", "vaccinated")
REPORT_COUNTS = STATUS_COUNTS + VACCINATION_COUNTS

# Input and output file names, and their mappings from CSV header to column name.
NAMES_FILE = "names.csv"
LOCATIONS_FILE = "locations.csv"
REPORT_FILE = "report.csv"
NAME_HEADER = "Child's First Name"
NAMES_HEADERS = {"Gender": "gender", NAME_HEADER: "user_name"}
LOCATIONS_HEADERS = {"continent": "continent", "location": "country"}
REPORT_HEADERS = {
    "continent": "continent",
    "country": "country",
    "Affected": "affected",
    "Dead": "dead",
    "Recovered": "recovered",
    "Not Vaccinated": "not_vaccinated",
    "Vaccinated": "vaccinated",
}
