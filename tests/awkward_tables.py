"""Small input tables covering edge cases. All names and corrupted text are synthetic test data."""

import random
from datetime import date, datetime, timedelta

EDGE_CASE_STRINGS = [
    "NA",
    "null",
    "007",
    "#0042",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "\ttab",
    '"',
]
COUNTRIES = ["Alba"] * 9 + [
    "Brill",
    "ALBA",
    " Alba",
    "Cap d'Or, (isle)",
    "Éire",
    "𝔘topia",
    "ﬁord",
    "",
    None,
]
COUNTRIES += EDGE_CASE_STRINGS[:7]
CONTINENTS = ["North", "North", "South", "East", "", None]
NAMES = ["Robin"] * 5 + [
    "ROBIN",
    "robin ",
    "Marlowe",
    "Marlow",
    "Zoé",
    "Zoe\u0301",
    "Дана",
    " ",
    "",
    None,
    *EDGE_CASE_STRINGS,
]
GENDERS = ["FEMALE", "MALE"] * 3 + ["F", "male", "", None]
STATUSES = ["Affected", "Dead", "Recovered"] * 3 + ["dead", "Dead ", "", None]
BRANDS = ["Covaxin", "Covishield", "Sputnik"] * 3 + [
    "covaxin",
    "Trial B.2",
    "`x`",
    "null",
    "",
    None,
]
INVALID_NUMBERS = [
    "x",
    "0.5",
    "-1",
    "+1",
    "1\n",
    "\t1",
    "１",
    "1 1",
    "1000000000",
    "",
    None,
]
DOSES = ["0", "1", "2"] * 7 + [" 1", "02 ", "000", "999999999", *INVALID_NUMBERS]
AGES = [str(age) for age in range(4, 87, 3)] + [
    "5",
    "85",
    "86",
    "05",
    " 40",
    *INVALID_NUMBERS[:4],
    None,
]
# Falls in the daylight saving time gap of the test session's time zone.
BASE_TIME = datetime(2024, 3, 10, 2, 30)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
ARRIVAL_DELAYS = [
    timedelta(0),
    MICROSECOND,
    -MICROSECOND,
    HOUR / 7,
    HOUR,
    72 * HOUR,
    72 * HOUR + MICROSECOND,
    900 * HOUR,
    -5 * HOUR,
]

_NAME_LINES = [
    [
        "Gender,Child's First Name",
        "MALE,Robin",
        "MALE,Robin",
        ",",
        '"",""',
        "",
        "FEMALE,NA",
    ]
    + ['F,"a ""b"", c"', "x", 'a,b"'],
    [
        '"Child\'s First Name",Year,"Gender",Gender',
        '"Zoé",2020,FEMALE,no',
        " 007 ,-1,,x",
        '"a"b,1,2,3',
        "1,2,3,4,5",
    ],
    ["Gender,Child's First Name"],
    ["gender,Child's First Name", "MALE,Robin"],
    ["\"Gender,Child's First Name", "MALE,Robin"],
    ["", "MALE,Robin"],
    [],
]
_LOCATION_LINES = [
    [
        "code,continent,location,inhabitants,updated",
        "007,North,NA,12,2024-02-29",
        '1,North,"Cap d\'Or, (isle)",999999999999999999,2023-02-29',
        "2,,World,1,2024-01-01",
        "3,South,,1000000000000000000,2024-1-1",
        ",South,Brill, 5,0000-01-01",
        '4,"""",Brill,-5,2024-01-01 ',
    ],
    ["location,,continent", "Alba,x,North", "Alba,x,North", "Alba,North"],
    ["location,land mass", "Alba,North"],
]
_REPORT_LINES = [
    [
        "continent,country,Dead,dead,,Dead",
        "North,Alba,1,2,3,4",
        "North,Brill,,2,3,4",
        "South,Alba,5,,7,8",
        "cut",
    ],
    ["country,null,country", 'Alba,"a ""b""",x', "Corve,,x"],
    ["country,Dead", "Brill,9", ",9"],
    ["nation,Dead", "Brill,9"],
    ["country"],
]
_TYPE_INFERENCE_LINES = [
    "int,big,huge,real,day,time,flag,mixed,nothing,,dot,bad day,bad time,wide digit",
    "007,2147483648,9223372036854775808,1e5,2024-02-29,2024-01-01,TRUE,1,,x,1.,2023-02-29,2024-01-01 24:00:00,１",
    '"-2147483648",+1,1,-0.5E-3,0001-01-01,2024-03-10 02:30:00,false,true,"",y,.5,2024-01-01,2024-01-01,1',
    "+00000000000000000000001,-9223372036854775808,,3,,,,,,,,,,",
]


def generate_edge_case_tables(seed=7):
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    files, lines = _inbox(rng)
    uploads, markers = _generate_uploads(rng)
    stored_countries = [name for name in dict.fromkeys(COUNTRIES) if name][::2] + [
        "Gone"
    ]
    return {
        "locations": [_random_location_row(rng) for _ in range(30)]
        + [("Alba", "North", "007", 900, 30.5, date.min, None)] * 3,
        "first_names": [_random_name_row(rng) for _ in range(90)],
        "person_records": _add_duplicates(
            rng, [_random_record(rng, index) for index in range(600)]
        ),
        "inbound_files": files,
        "inbound_lines": lines,
        "report_lines": uploads,
        "ready_markers": _add_duplicates(rng, markers),
        "country_store": [
            (name, *_random_report_values(rng), rng.choice(EDGE_CASE_STRINGS))
            for name in [*stored_countries, ""]
        ],
        "store_commits": [
            _commit(rng, table_id, commit_no)
            for table_id in range(8)
            for commit_no in rng.sample(range(30), table_id)
        ],
        "store_parts": [
            _random_part_row(rng, table_id, part_no)
            for table_id in range(8)
            for part_no in range(12)
        ],
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng):
    return BASE_TIME + timedelta(
        days=rng.choice([-70, -10, -1, 0, 0, 0, 1, 21]),
        hours=rng.choice([0, 0, 1, 21.5]),
    )


def _random_location_row(rng):
    inhabitants = rng.choice([None, 0, -5, 100, 700, 2**40])
    return (
        rng.choice([*COUNTRIES, "Unvisited"]),
        rng.choice(CONTINENTS),
        "01",
        inhabitants,
        None,
        None,
        None,
    )


def _random_name_row(rng):
    return (
        rng.choice(NAMES[:-3]),
        rng.choice(GENDERS),
        rng.choice([2020, None]),
        rng.choice(EDGE_CASE_STRINGS),
        5,
    )


def _random_record(rng, index):
    arrived_at = _random_timestamp(rng) - rng.choice([0, 1]) * MICROSECOND
    recorded_at = rng.choice(
        [None, datetime(1970, 1, 1), *(arrived_at - delay for delay in ARRIVAL_DELAYS)]
    )
    column_choices = (
        CONTINENTS,
        COUNTRIES,
        GENDERS,
        [*NAMES, "MARLOWE"],
        AGES,
        STATUSES,
        BRANDS,
        DOSES,
    )
    remark = rng.choice([None, "", "long " * 900, '\ufeff\x00",', *EDGE_CASE_STRINGS])
    return (
        (index - 300) * 2**53,
        *map(rng.choice, column_choices),
        recorded_at,
        arrived_at,
        remark,
    )


def _inbox(rng):
    contents_by_name = {
        "names.csv": _NAME_LINES,
        "locations.csv": _LOCATION_LINES,
        "report.csv": _REPORT_LINES,
    }
    csv_files = [
        (name, content)
        for name, contents in contents_by_name.items()
        for content in contents * 3
    ]
    csv_files += [("Names.CSV", _NAME_LINES[0]), ("types.csv", _TYPE_INFERENCE_LINES)]
    files = [
        (file_id, rng.randrange(9), name, _random_timestamp(rng), None)
        for file_id, (name, _) in enumerate(csv_files)
    ]
    lines = [
        (file_id, *line)
        for file_id, (_, content) in enumerate(csv_files)
        for line in enumerate(content, 1)
    ]
    return files, [
        *lines,
        (999, 1, "Gender,Child's First Name"),
        (999, 2, "MALE,Unlisted"),
        (998, 2, "headless"),
    ]


def _random_report_values(rng):
    counts = [(5, 2, 3, 2, 8)] * 4 + [
        (None,) * 5,
        (9, None, 1, 0, 10),
        (0, 400, 0, 1, 1),
        (900, 7, 1, -1, 3),
    ]
    counts += [(2**62,) * 5, tuple(rng.randrange(300) for _ in range(5))]
    return (rng.choice(["North"] * 6 + ["", None]), *rng.choice(counts))


def _generate_uploads(rng):
    lines, markers = [], []
    for batch_id in range(40):
        published_at = _random_timestamp(rng)
        countries = (
            COUNTRIES if batch_id % 7 == 0 else [name for name in COUNTRIES if name]
        )
        n_lines = rng.choice([0, 1, 5, 12])
        for line_no in range(1, n_lines + 1):
            values = (
                ("North", 5, 2, 3, 2, 8)
                if batch_id % 5 == 0
                else _random_report_values(rng)
            )
            lines.append(
                (
                    batch_id,
                    line_no,
                    rng.choice(countries),
                    *values,
                    published_at + HOUR * (line_no == 5),
                )
            )
        for _ in range(rng.choice([0, 1, 1, 2])):
            delay = rng.choice([HOUR, HOUR + MICROSECOND, 168 * HOUR, *ARRIVAL_DELAYS])
            markers.append(
                (
                    -len(markers),
                    batch_id,
                    published_at + delay,
                    None,
                    rng.choice([n_lines, n_lines, None, 3]),
                )
            )
    return lines, markers


def _random_timestamp_near_cutoff(rng):
    return BASE_TIME + rng.choice(
        [-900 * HOUR, -HOUR, -MICROSECOND, timedelta(0), MICROSECOND, 168 * HOUR]
    )


def _commit(rng, table_id, commit_no):
    return (
        table_id,
        commit_no,
        _random_timestamp_near_cutoff(rng),
        rng.choices([*range(10), 99, None], k=rng.randrange(5)),
    )


def _random_part_row(rng, table_id, part_no):
    written_at = rng.choice(
        [None, *(_random_timestamp_near_cutoff(rng) for _ in range(5))]
    )
    return (
        table_id,
        part_no,
        rng.choice([None, *EDGE_CASE_STRINGS]),
        rng.choice([None, 0, 7]),
        written_at,
    )
